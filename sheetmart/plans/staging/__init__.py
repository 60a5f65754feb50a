"""Jobs that process staged records: raw monthly figures from the parsers, before validation."""
