"""Column expressions for money, dates and raw text parsing."""
