"""Column expressions for parsing, money, dates, scoring, masking and deterministic random values."""
