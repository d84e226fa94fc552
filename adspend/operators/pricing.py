"""Margin lookup and margin-adjusted advertiser spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..sources.margins import BROADCAST_MAX_MEMBERS, MarginHistory, MarginSnapshot

# How an advertiser absent from an object snapshot is priced: "price"
# uses the price itself as the margin, as production does; "zero" treats
# the margin as 0 (opt-in).
MISSING_PRICE, MISSING_ZERO = "price", "zero"


def join_margins(records: DataFrame, snap: MarginSnapshot) -> DataFrame:
    """Attach ``margin`` by exact advertiser id; NULL when absent or empty id.

    The snapshot side is broadcast when its member count, which was
    measured while validating it, is below a fixed bound.
    """
    margins = snap.table.select("AdvertisersID", "margin")
    if snap.entries <= BROADCAST_MAX_MEMBERS:
        margins = F.broadcast(margins)
    return records.join(margins, "AdvertisersID", "left")


def join_margins_in_force(records: DataFrame, history: MarginHistory, at: str) -> DataFrame:
    """Attach the margins in force at the time ``at``: ``margin``, and ``_has_margins``, false where none were.

    Records meet the few snapshots of their own day, so a long history costs no
    more than a short one.  Both sides are broadcast while they are small.
    """
    periods = history.periods
    if history.snapshots <= BROADCAST_MAX_MEMBERS:
        periods = F.broadcast(periods)
    timed = records.withColumn("_day", F.least(F.to_date(at), F.lit(history.last_day).cast("date")))
    in_force = timed.join(periods, (F.col("_day") == periods.day) & (F.col(at) >= periods.since)
                          & (F.col(at) < F.coalesce(periods.until, F.lit("9999-12-31").cast("timestamp"))), "left")
    margins = history.margins
    if history.members <= BROADCAST_MAX_MEMBERS:
        margins = F.broadcast(margins)
    return (in_force.withColumn("_has_margins", F.coalesce("is_object", F.lit(False)))
            .join(margins, ["snapshot_id", "AdvertisersID"], "left")
            .drop("_day", "day", "since", "until", "is_object", "snapshot_id"))


def margin_payment(is_object: bool | str, missing: str = MISSING_PRICE, gate: str = "_billable") -> str:
    """SQL for spend grossed up by the margin; the first matching rule wins.

    ``is_object`` says whether there are margins at all, or names the column that does.
    A zero divisor (margin 1, or an absent advertiser at WinPrice 1000
    under "price") gives NULL.
    """
    p = rules.price()
    absent = f"try_divide({p}, 1 - {p})" if missing == MISSING_PRICE else p
    obj = is_object if isinstance(is_object, str) else "true" if is_object else "false"
    return (f"CASE WHEN NOT coalesce({gate}, false) THEN 0D WHEN _price <= 0 THEN 0D "
            f"WHEN AdvertisersID = '' THEN {p} WHEN NOT {obj} THEN {p} "
            f"WHEN margin IS NOT NULL THEN try_divide({p}, 1 - margin) ELSE {absent} END")
