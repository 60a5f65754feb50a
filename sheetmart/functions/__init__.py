"""Column expressions for the text, numbers, periods and URLs found in reports."""
