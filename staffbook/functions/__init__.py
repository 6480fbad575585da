"""Column expressions: exact money ratios, dates and periods, names and labels."""
