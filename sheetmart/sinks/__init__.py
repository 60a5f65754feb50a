"""Output sinks: Parquet or CSV directories, numbered packages and SQL databases."""
