"""Column expressions: labels, dates, ratios and spreadsheet cells."""
