"""Derive the per-record columns of the enriched fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions import rules
from ..functions.buckets import req_date, req_hour
from ..schema import DERIVED_NAMES, RAW_FIELDS


def derive(records: DataFrame, payment: str | None = None) -> DataFrame:
    """All derived columns but the first-seen flags.

    ``records`` are accepted records with their typed helper columns.
    ``payment`` is SQL for margin-adjusted spend that may read
    ``_billable``; by default spend is the plain price on billable records
    with a positive win price.
    """
    gated = records.selectExpr("*", f"{rules.billable()} AS _billable")
    return gated.selectExpr(
        "*",
        f"{rules.flag(rules.is_impression())} AS IsShow",
        f"{rules.flag(rules.is_click())} AS IsClick",
        f"{rules.flag(rules.took_bid())} AS IsTakeBid",
        f"{rules.flag(rules.won_bid())} AS IsSuccessBid",
        f"{req_date('RequestDate')} AS ReqDate",
        f"{req_hour('RequestDate')} AS ReqHour",
        f"{rules.flag(rules.is_impression_audience())} AS IndependentAudience",
        f"{rules.flag(rules.is_click_audience())} AS IndependentAudienceclickAudience",
        f"CAST({payment or rules.plain_payment('_billable')} AS DOUBLE) AS Payment",
        f"{rules.media_cost('_billable')} AS cost",
    )


def enriched_columns(prefix: list[str]) -> list[str]:
    """Column order of the enriched table after the given identity columns."""
    return [*prefix, *RAW_FIELDS, *DERIVED_NAMES]
