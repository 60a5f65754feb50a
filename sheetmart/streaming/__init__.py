"""Structured Streaming jobs that incrementally update stored tables as records and downloads arrive."""
