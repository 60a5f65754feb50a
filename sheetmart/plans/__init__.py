"""The jobs, grouped by what they read. Each has an entry point that takes a session and a data folder."""
