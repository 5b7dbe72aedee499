"""Pre-build data quality checks: keys, referential integrity, text widths, dropped clients, size and skew."""
