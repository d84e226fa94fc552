"""Day and hour buckets sliced from the request time text, and batch labels."""

from __future__ import annotations


def compact_request_date(x: str) -> str:
    """The request time with every '-' and ' ' deleted."""
    return f"translate({x}, '- ', '')"


def req_date(x: str = "RequestDate") -> str:
    """Characters 1-8 of the compacted request time; NULL when it is empty.

    Nothing is parsed and no time zone applies.
    """
    return f"CASE WHEN {x} <> '' THEN substring({compact_request_date(x)}, 1, 8) END"


def req_hour(x: str = "RequestDate") -> str:
    """Characters 9-10 of the compacted request time; NULL when it is empty."""
    return f"CASE WHEN {x} <> '' THEN substring({compact_request_date(x)}, 9, 2) END"


def request_time(x: str = "RequestDate") -> str:
    """The request time as 14 digits ``yyyyMMddHHmmss``; NULL unless they name a real time."""
    t = f"translate({x}, '- :T', '')"
    return (f"CASE WHEN {t} RLIKE '^[0-9]{{14}}\\\\z' AND try_to_timestamp(substring({t}, 1, 8), 'yyyyMMdd') IS NOT NULL "
            f"AND substring({t}, 9, 2) < '24' AND substring({t}, 11, 2) < '60' AND substring({t}, 13, 2) < '60' THEN {t} END")


def request_seconds(t: str) -> str:
    """Seconds since 1970-01-01 UTC of a time from :func:`request_time`."""
    days = f"datediff(try_to_timestamp(substring({t}, 1, 8), 'yyyyMMdd'), DATE'1970-01-01')"
    hours, minutes, seconds = (f"CAST(substring({t}, {k}, 2) AS BIGINT)" for k in (9, 11, 13))
    return f"(({days} * 24L + {hours}) * 60 + {minutes}) * 60 + {seconds}"


def batch_label(ts: str) -> str:
    """A run time written ``yyyyMMddHHmm``, used to label a batch."""
    return f"date_format({ts}, 'yyyyMMddHHmm')"


def hour_index(day: str = "ReqDate", hour: str = "ReqHour") -> str:
    """Hours since 1970-01-01 00:00 UTC of a ``yyyyMMdd`` day and ``HH`` hour.

    NULL unless the ten characters are ASCII digits naming a real day and
    an hour from 00 to 23.
    """
    days = f"datediff(try_to_timestamp({day}, 'yyyyMMdd'), DATE'1970-01-01')"
    return (f"CASE WHEN concat({day}, {hour}) RLIKE '^[0-9]{{10}}$' AND try_cast({hour} AS INT) <= 23 "
            f"THEN CAST({days} AS BIGINT) * 24 + try_cast({hour} AS INT) END")


def epoch_hour(ts: str) -> str:
    """Hours since the epoch of a timestamp, in UTC whatever the session zone."""
    return f"CAST(floor(unix_seconds({ts}) / 3600) AS BIGINT)"
