"""Processing of landed web shop API responses: validation, listings, orders and item history."""
