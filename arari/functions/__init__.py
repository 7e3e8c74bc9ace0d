"""Column expressions: profit and margin, date ranges, display formats."""
