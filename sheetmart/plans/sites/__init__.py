"""Jobs that read from the publishers' sites: listing pages and downloaded HTTP responses."""
