"""Steps that import the shops' feed into the ledger and derive the downstream documents.

Each step takes a ``Ledger`` and returns a new one with its changes staged. Nothing is visible to
other readers until the caller publishes, so any sequence of steps is applied atomically.
"""

__all__ = []
