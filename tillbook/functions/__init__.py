"""Column expressions for money, dates, stock quantities and JSON payloads."""
