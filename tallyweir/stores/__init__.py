"""Transactional stores that commit job results and offsets atomically."""

from tallyweir.stores.base import (
    ERROR_TOTALS,
    OFFSETS,
    SEEDED,
    Combine,
    PositionConflict,
    Store,
    Table,
    load_offsets,
)
from tallyweir.stores.folder import FolderStore, Transaction, scratch_store

__all__ = [
    "ERROR_TOTALS",
    "OFFSETS",
    "SEEDED",
    "Combine",
    "FolderStore",
    "PositionConflict",
    "Store",
    "Table",
    "Transaction",
    "load_offsets",
    "scratch_store",
]
