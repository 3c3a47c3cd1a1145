"""Readers for the raw ledger feeds, with declared schemas."""

from ledgerstat.sources.ledger import (
    FEED_SCHEMAS,
    LedgerTables,
    read_feed,
    read_feed_stream,
)
