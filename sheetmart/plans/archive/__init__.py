"""Jobs that read the archive of decoded workbooks."""
