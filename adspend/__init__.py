"""Spark-native reporting for ad-serving logs.

The package parses comma-separated ad records from files or message
streams, sets malformed records aside with a reason, derives impression,
click, bid and win flags, media cost and advertiser spend (optionally
grossed up by advertiser margins), tracks first-seen audiences across
batches in a registry table, and aggregates hourly reports per
advertiser, order, creative, day and hour.

Every transform is a ``DataFrame -> DataFrame`` function built from
Spark's own column expressions, so batch and streaming jobs share them
and Catalyst plans them end to end.
"""

__all__ = ["schema"]
