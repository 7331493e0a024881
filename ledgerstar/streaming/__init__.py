"""Structured Streaming ingestion of the ledger with incrementally kept results."""

from ledgerstar.streaming.ledger_stream import LedgerStream
from ledgerstar.streaming.missing_cashback import MissingCashbackStream

__all__ = ["LedgerStream", "MissingCashbackStream"]
