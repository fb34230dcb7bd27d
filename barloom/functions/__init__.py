"""Column expressions for numeric cleaning, indicators, labels and panel column calculations."""
