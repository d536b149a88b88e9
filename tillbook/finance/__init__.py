"""Balances, settlements, exchange rates and revenue."""
