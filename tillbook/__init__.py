"""Retail order, stock, invoice and payment reconciliation on Apache Spark."""

from tillbook.session import build_session
from tillbook.settings import Settings
from tillbook.sources.ledger import Ledger

__all__ = ["Ledger", "Settings", "build_session"]
