"""Column functions: delimited records and UTF-8 handling."""
