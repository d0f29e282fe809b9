"""Incremental loading of new fact files into the month-partitioned store."""

from ledgerspark.streaming.ledger_feed import load_new_files

__all__ = ["load_new_files"]
