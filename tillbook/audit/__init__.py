"""Data quality checks for the ledger and its downstream reports."""
