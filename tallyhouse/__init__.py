"""Bookkeeping and analytics for a multi-currency spot trading venue, on Apache Spark."""

from tallyhouse.session import build_session
from tallyhouse.sources.books import Books, Ledger, open_books
from tallyhouse.sources.store import Store

__all__ = ["Books", "Ledger", "Store", "build_session", "open_books"]
