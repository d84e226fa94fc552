"""Per-record business rules as Spark SQL expressions over the trimmed fields.

The rules read the typed helper columns that parsing adds once per
record (``_mode_i``, ``_prov_i``, ``_order_i``, ``_creative_i`` and
``_price``), so each number is read one time however many rules use it.
Thresholds are parameters with the production defaults: the platform
provider threshold is inclusive, the order and creative thresholds strict.
An empty or unreadable number is NULL, which makes its test false.
"""

from __future__ import annotations

from .buckets import compact_request_date
from .text import finite, to_double, to_int

# Platform providers from this id upward take part in auctions.
PROVIDER_MIN = 100000
# Orders and creatives above these ids are real, billable campaigns.
ORDER_FLOOR = 200000
CREATIVE_FLOOR = 200000
# Win prices are quoted per thousand impressions.
PRICE_DIVISOR = 1000
# Request modes: 2 is an impression, 3 a click.
MODE_IMPRESSION = 2
MODE_CLICK = 3

# Typed helper columns read once per record, by name.
TYPED_HELPERS = {
    "_mode_i": to_int("RequestMode"),
    "_prov_i": to_int("ADPlatformProviderID"),
    "_order_i": to_int("ADOrderID"),
    "_creative_i": to_int("ADCreativeID"),
    "_price_raw": to_double("WinPrice"),
}
PRICE_HELPER = {"_price": finite("_price_raw")}
HELPER_NAMES = [*TYPED_HELPERS, *PRICE_HELPER]


def flag(cond: str) -> str:
    """1 when the condition holds, 0 when it is false or NULL."""
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"


EFFECTIVE = "IsEffective = '1'"


def is_impression() -> str:
    """Request mode read as an integer is 2 and the record is effective."""
    return f"(_mode_i = {MODE_IMPRESSION} AND {EFFECTIVE})"


def is_click() -> str:
    """Request mode read as an integer is 3 and the record is effective."""
    return f"(_mode_i = {MODE_CLICK} AND {EFFECTIVE})"


def is_impression_audience() -> str:
    """Request mode is exactly the text '2' and the record is effective."""
    return f"(RequestMode = '{MODE_IMPRESSION}' AND {EFFECTIVE})"


def is_click_audience() -> str:
    """Request mode is exactly the text '3' and the record is effective."""
    return f"(RequestMode = '{MODE_CLICK}' AND {EFFECTIVE})"


def auction(provider_min: int = PROVIDER_MIN) -> str:
    """Eligible platform, effective and billing."""
    return f"(_prov_i >= {provider_min} AND {EFFECTIVE} AND IsBilling = '1')"


def took_bid(provider_min: int = PROVIDER_MIN) -> str:
    return f"({auction(provider_min)} AND IsBid = '1')"


def won_bid(provider_min: int = PROVIDER_MIN) -> str:
    """Wins do not require the bid flag, so they can outnumber bids."""
    return f"({auction(provider_min)} AND IsWin = '1')"


def billable(provider_min: int = PROVIDER_MIN, order_floor: int = ORDER_FLOOR,
             creative_floor: int = CREATIVE_FLOOR) -> str:
    """The spend gate: an auction bid on a real order and creative."""
    return (f"({took_bid(provider_min)} AND _order_i > {order_floor} "
            f"AND _creative_i > {creative_floor})")


def price() -> str:
    """The win price per impression, ``WinPrice / 1000``."""
    return f"(_price / {PRICE_DIVISOR})"


def media_cost(gate: str | None = None) -> str:
    """Win price / 1000 on billable records, else 0.0; may be negative."""
    return f"CAST(CASE WHEN {gate or billable()} THEN {price()} ELSE 0D END AS DOUBLE)"


def plain_payment(gate: str | None = None) -> str:
    """Advertiser spend with no margins: the price when billable and positive."""
    return f"CAST(CASE WHEN {gate or billable()} AND _price > 0 THEN {price()} ELSE 0D END AS DOUBLE)"


def reject_reason(n_fields: str, n_required: int,
                  provider_min: int = PROVIDER_MIN, order_floor: int = ORDER_FLOOR,
                  creative_floor: int = CREATIVE_FLOOR) -> str:
    """The first reason, in a fixed order, why a record cannot be used; NULL if none.

    A number is checked only where the business rules would need to read it.
    """
    eligible_ids = f"(_prov_i >= {provider_min} AND ADOrderID <> '' AND ADCreativeID <> '')"
    gate = billable(provider_min, order_floor, creative_floor)
    return (
        f"CASE WHEN {n_fields} < {n_required} THEN 'short_record' "
        f"WHEN RequestMode <> '' AND _mode_i IS NULL THEN 'bad_request_mode' "
        f"WHEN ADPlatformProviderID <> '' AND _prov_i IS NULL THEN 'bad_provider_id' "
        f"WHEN RequestDate <> '' AND length({compact_request_date('RequestDate')}) < 10 "
        f"THEN 'bad_request_date' "
        f"WHEN {eligible_ids} AND _order_i IS NULL THEN 'bad_order_id' "
        f"WHEN {eligible_ids} AND _order_i > {order_floor} AND _creative_i IS NULL "
        f"THEN 'bad_creative_id' "
        f"WHEN {gate} AND _price IS NULL THEN 'bad_win_price' END"
    )
