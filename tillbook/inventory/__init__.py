"""Stock levels, inventory valuation, returns and approximate stock move statistics."""
