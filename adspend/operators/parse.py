"""Split raw lines into the 46 named fields and set malformed records aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import HELPER_NAMES, PRICE_HELPER, TYPED_HELPERS, reject_reason
from ..functions.text import ctl_trim, split_record, split_trimmed_record
from ..schema import AUDIENCE_KEY, N_FIELDS, RAW_FIELDS


def parse_records(lines: DataFrame, keep: list[str], value_col: str = "value",
                  only: list[str] | None = None) -> DataFrame:
    """Split and trim every line and attach its first reject reason.

    Output: the ``keep`` columns, the original ``value``, the 46 trimmed
    string fields (NULL past the end of a short line), the typed helper
    columns the rules read, and ``reason``, NULL for accepted records.

    The parsed row passes through a one-row generator (``inline`` of a
    one-element array).  Catalyst does not push filters below a generator,
    so the filters that split accepted from rejected records read the
    finished ``reason`` instead of re-deriving every field and number
    inside the predicate.

    With ``only``, which must name the fields that the rules read, the other
    fields are left out.  Lines are then split at plain commas and the few
    fields trimmed one by one, which takes less time.
    """
    split = split_trimmed_record(value_col) if only is None else split_record(value_col)
    split = lines.selectExpr(*keep, f"{value_col} AS value", f"{split} AS _parts")
    fields = [f"{f'get(_parts, {i})' if only is None else ctl_trim(f'get(_parts, {i})')} AS {name}"
              for i, name in enumerate(RAW_FIELDS) if only is None or name in only]
    parsed = split.selectExpr(*keep, "value", "size(_parts) AS _n_fields", *fields)
    typed = parsed.selectExpr("*", *[f"{e} AS {n}" for n, e in TYPED_HELPERS.items()])
    typed = typed.selectExpr("*", *[f"{e} AS {n}" for n, e in PRICE_HELPER.items()])
    classified = typed.selectExpr("*", f"{reject_reason('_n_fields', N_FIELDS)} AS reason").drop("_n_fields")
    cols = ", ".join(f"`{c}`" for c in classified.columns)
    return classified.selectExpr(f"inline(array(struct({cols})))")


def accepted(parsed: DataFrame) -> DataFrame:
    """Records without a reject reason, with the raw line dropped.

    The typed helper columns stay, for the rules that derive columns.
    """
    return parsed.where(F.col("reason").isNull()).drop("reason", "value", "_price_raw")


def rejected(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected records: the ``keep`` columns, the raw line and its reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


# Fields that flags, money, reports and first-seen audiences read.
REPORT_FIELDS = [*AUDIENCE_KEY, "SessionID", "RequestMode", "RequestDate", "IsEffective", "IsBilling", "IsBid", "IsWin"]


def parse_for_reports(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Only what reports and rejects need of parsed records, to be cached: a quarter of the fields, no accepted lines."""
    parsed = parse_records(lines, keep, only=[*REPORT_FIELDS, "ADPlatformProviderID", "WinPrice"])
    line = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return parsed.select(*keep, line, *REPORT_FIELDS, *HELPER_NAMES, "reason")


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*HELPER_NAMES)
