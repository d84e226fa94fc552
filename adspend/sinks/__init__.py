"""Replay-safe writers: report documents, registry partitions and the progress ledger."""
