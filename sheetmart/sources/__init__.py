"""Data sources: stored tables, web pages, downloads, workbooks and CSV snapshots."""
