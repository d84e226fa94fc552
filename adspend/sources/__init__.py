"""Readers for log tables, text log folders, message streams and margin snapshots."""
