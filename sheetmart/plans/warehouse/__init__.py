"""Jobs that process the packages stored in the warehouse.

Each job reads the package tables in ``data_dir`` and, if ``out_dir`` is given, any later packages published there.
"""
