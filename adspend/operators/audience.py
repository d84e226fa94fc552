"""First-seen audiences and the audience registry.

The audience key is (AdvertisersID, ADOrderID, ADCreativeID, Uuid),
compared exactly.  A key is *new* in a namespace ('show' or 'click') when
the registry does not hold it there; its first record in a fixed order
then carries the flag.

The first record per key is found with a partial ``min`` aggregation of
an ordering struct rather than a window: a hot key (an empty Uuid on a
big advertiser can hold a third of all rows) is pre-aggregated map-side
instead of being sorted in one task.  The winners are joined back on the
unique line identity, which carries no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.keys import legacy_key
from ..schema import AUDIENCE_KEY, CLICK, LINE_ID, REGISTRY_COLUMNS, SHOW

# Order in which the records of a batch are taken when deciding which one
# is first: request day, hour, full request time, session, then position.
FIRST_SEEN_ORDER = ["ReqDate", "ReqHour", "RequestDate", "SessionID", "file_path", "line_no"]


def order_struct(order: list[str], carry: list[str]) -> Column:
    """A struct whose ``min`` is the first row by ``order``, NULLs last.

    Each order column is preceded by its NULL test so that NULLs sort
    after every value; ``carry`` columns ride along to identify the row.
    """
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    fields += [F.col(c).alias(f"_id_{c}") for c in carry]
    return F.struct(*fields)


def registry_membership(registry: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per key held by the registry, with whether each namespace has it.

    With ``keys`` (the distinct keys of a batch) the registry is first
    semi-joined to them, so only the batch's keys are aggregated; when the
    batch's keys are few, adaptive execution broadcasts them and the
    registry is filtered as it is scanned instead of being shuffled whole.
    """
    if keys is not None:
        registry = registry.join(keys.select(*AUDIENCE_KEY), AUDIENCE_KEY, "left_semi")
    return registry.groupBy(*AUDIENCE_KEY).agg(
        F.bool_or(F.col("kind") == SHOW).alias("seen_show"),
        F.bool_or(F.col("kind") == CLICK).alias("seen_click"),
    )


def first_struct_aggs(order: list[str], carry: list[str], gated: bool) -> list[Column]:
    """Aggregates of the first record per group: ``w_show`` and ``w_click``.

    Without ``gated`` both are the first record of any kind (one aggregate,
    returned as ``w_show``; callers copy it).  They are ``min`` aggregates,
    so they can be applied again to partial results.
    """
    ordered = order_struct(order, carry)
    if gated:
        return [F.min(F.when(F.col("IsShow") == 1, ordered)).alias("w_show"),
                F.min(F.when(F.col("IsClick") == 1, ordered)).alias("w_click")]
    return [F.min(ordered).alias("w_show")]


def new_key_winners(firsts: DataFrame, registry: DataFrame | None, gated: bool) -> DataFrame:
    """Per key, the first record in each namespace where the key is new.

    ``firsts`` holds the key columns and ``w_show`` (and ``w_click`` when
    gated); the result adds ``show_w`` and ``click_w``, NULL where the
    registry already holds the key in that namespace.
    """
    if not gated:
        firsts = firsts.withColumn("w_click", F.col("w_show"))
    if registry is not None:
        firsts = firsts.join(registry_membership(registry), AUDIENCE_KEY, "left")
        show_w = F.when(~F.coalesce(F.col("seen_show"), F.lit(False)), F.col("w_show"))
        click_w = F.when(~F.coalesce(F.col("seen_click"), F.lit(False)), F.col("w_click"))
    else:
        show_w, click_w = F.col("w_show"), F.col("w_click")
    return firsts.select(*AUDIENCE_KEY, show_w.alias("show_w"), click_w.alias("click_w"))


# A batch of up to so many records has few keys: they are sent to the registry's rows, which are filtered as they are
# read.  The keys of a larger one meet the registry in a shuffle.
SMALL_BATCH = 200_000


def first_groups(records: DataFrame, registry: DataFrame, group: list[str], *, order: list[str] = FIRST_SEEN_ORDER,
                 small: bool = False) -> DataFrame:
    """The audience keys that are new in a namespace, each with the group of records in which it was first seen.

    ``group`` are columns of ``order``, such as the request hour.  The result has
    one row per key: the key, its group, ``NewAudience`` and ``NewclickAudience``
    (0/1).  Reports and the registry's new rows both follow from it.  ``small``
    says that the records have few keys (see ``SMALL_BATCH``).
    """
    order = order[:1 + max(order.index(c) for c in group)]  # later columns only choose among records of one group
    firsts = records.groupBy(*AUDIENCE_KEY).agg(*first_struct_aggs(order, [], gated=False))
    keys = records.select(*AUDIENCE_KEY).distinct() if small else None
    unseen = {"NewAudience": "seen_show", "NewclickAudience": "seen_click"}
    return (firsts.join(registry_membership(registry, keys), AUDIENCE_KEY, "left")
            .select(*AUDIENCE_KEY, *[F.col(f"w_show._v{order.index(c)}").alias(c) for c in group],
                    *[F.when(F.col(seen), 0).otherwise(1).alias(new) for new, seen in unseen.items()])
            .where("NewAudience = 1 OR NewclickAudience = 1"))


def registry_rows(firsts: DataFrame, batch_id: int) -> DataFrame:
    """The registry rows of a batch whose new keys are ``firsts`` (see :func:`first_groups`)."""
    kinds = F.array_compact(F.array(F.when(F.col("NewAudience") == 1, SHOW), F.when(F.col("NewclickAudience") == 1, CLICK)))
    return (firsts.select(F.explode(kinds).alias("kind"), *AUDIENCE_KEY)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint")))


def first_seen_winners(records: DataFrame, registry: DataFrame | None = None, *,
                       gated: bool = False, order: list[str] = FIRST_SEEN_ORDER,
                       line_id: list[str] = LINE_ID) -> DataFrame:
    """The records that carry a new-audience flag.

    Returns one row per winning line: the ``line_id`` and key columns, ``new_show``
    and ``new_click`` (0/1).  With ``gated`` only impressions (``IsShow``)
    can win in 'show' and only clicks (``IsClick``) in 'click'; otherwise
    any record of the key can.
    """
    firsts = records.groupBy(*AUDIENCE_KEY).agg(*first_struct_aggs(order, line_id, gated))
    firsts = new_key_winners(firsts, registry, gated)
    show_w, click_w = F.col("show_w"), F.col("click_w")

    def pick(w: Column, s: int, c: int) -> Column:
        return F.struct(*[w.getField(f"_id_{k}").alias(k) for k in line_id],
                        *[F.col(k) for k in AUDIENCE_KEY],
                        F.lit(s).alias("new_show"), F.lit(c).alias("new_click"))

    picks = firsts.select(F.explode(F.array(pick(show_w, 1, 0), pick(click_w, 0, 1))).alias("p"))
    picks = picks.select("p.*").where(F.col(line_id[0]).isNotNull())
    return picks.groupBy(*line_id, *AUDIENCE_KEY).agg(F.max("new_show").alias("new_show"),
                                                       F.max("new_click").alias("new_click"))


def with_first_seen(records: DataFrame, registry: DataFrame | None = None, *,
                    gated: bool = False, order: list[str] = FIRST_SEEN_ORDER,
                    line_id: list[str] = LINE_ID, unique_lines: bool = True) -> DataFrame:
    """Add ``NewAudience`` and ``NewclickAudience`` (0/1) to every record.

    Winners are matched on line identity and key.  A log holds each line
    once, so by default nothing more is needed and the join can run as a
    broadcast of the winners when they are few.  With ``unique_lines=False``
    exact copies of one line, which would both match, are told apart by a
    window over the line identity so that each new key counts once.
    """
    winners = first_seen_winners(records, registry, gated=gated, order=order, line_id=line_id)
    match = [*line_id, *AUDIENCE_KEY]
    joined = records.join(winners, match, "left")
    show = F.coalesce(F.col("new_show"), F.lit(0))
    click = F.coalesce(F.col("new_click"), F.lit(0))
    if not unique_lines:
        first_copy = F.row_number().over(Window.partitionBy(*match).orderBy(*match)) == 1
        joined = joined.withColumn("_first_copy", first_copy)
        show = F.when(F.col("_first_copy"), show).otherwise(0)
        click = F.when(F.col("_first_copy"), click).otherwise(0)
    return (joined.withColumn("NewAudience", show.cast("int"))
            .withColumn("NewclickAudience", click.cast("int"))
            .drop("new_show", "new_click", "_first_copy"))


# A key with this share of all records is hot; there can be no more than a thousand of them.
HOT_SHARE = 0.001
KEY_HASH = f"xxhash64({', '.join(AUDIENCE_KEY)})"


def hot_keys(sample: DataFrame) -> list[int]:
    """Hashes of the keys that hold ``HOT_SHARE`` or more of a sample of records, by a sketch of frequent items."""
    count, top = sample.agg(F.count("*"), F.expr(f"approx_top_k({KEY_HASH}, 1000, 100000)")).first()
    return [row.item for row in top or [] if row["count"] >= max(2, HOT_SHARE * count)]


def spread_hot_keys(records: DataFrame, hot: list[int], line_id: list[str] = LINE_ID) -> DataFrame:
    """Add ``_spread``: 0, but for records of hot keys a number that deals them over all tasks."""
    dealt = f"1 + pmod(xxhash64({', '.join(line_id)}), 1000000)"
    return records.withColumn("_spread", F.when(F.expr(KEY_HASH).isin(hot), F.expr(dealt)).otherwise(F.lit(0)))


def audience_lookup(records: DataFrame, registry: DataFrame, line_id: list[str] = LINE_ID,
                    hot: list[int] = ()) -> DataFrame:
    """Whether each record's key is already in the registry, per namespace.

    Records meet the registry's keys in a shuffle.  Those of the ``hot`` keys
    (see :func:`hot_keys`) would all land in one task; their few registry rows
    are broadcast instead, and the records dealt evenly.  The list changes only
    the way, not the result.
    """
    member = registry_membership(registry)
    records = records.select(*line_id, *AUDIENCE_KEY)
    flags = ["seen_show", "seen_click"]
    if hot:
        known = member.where(F.expr(KEY_HASH).isin(list(hot))).withColumnsRenamed({f: f"_{f}" for f in flags})
        records = spread_hot_keys(records, list(hot), line_id).join(F.broadcast(known), AUDIENCE_KEY, "left")
        joined = records.join(member.withColumn("_spread", F.lit(0)), [*AUDIENCE_KEY, "_spread"], "left")
    else:
        joined = records.join(member, AUDIENCE_KEY, "left")
    found = {f: F.coalesce(f, f"_{f}", F.lit(False)) if hot else F.coalesce(f, F.lit(False)) for f in flags}
    return joined.select(*line_id, *(c.alias(f) for f, c in found.items()))


def candidate_keys(records: DataFrame, gated: bool = False) -> DataFrame:
    """Every distinct audience key of the records, per namespace.

    By default each key is a candidate in both namespaces; with ``gated``
    only keys of impressions (``IsShow``) in 'show' and of clicks
    (``IsClick``) in 'click'.
    """
    if not gated:
        keys = records.select(*AUDIENCE_KEY).distinct()
        return keys.select(F.explode(F.array(F.lit(SHOW), F.lit(CLICK))).alias("kind"), *AUDIENCE_KEY)
    kinds = F.filter(F.array(F.when(F.col("IsShow") == 1, F.lit(SHOW)), F.when(F.col("IsClick") == 1, F.lit(CLICK))),
                     lambda k: k.isNotNull())
    return records.select(F.explode(kinds).alias("kind"), *AUDIENCE_KEY).distinct()


def new_registry_rows(records: DataFrame, registry: DataFrame, batch_id: Column | int,
                      gated: bool = False) -> DataFrame:
    """Keys of the records absent from the registry, per namespace, tagged with the batch."""
    bid = F.lit(batch_id) if isinstance(batch_id, int) else batch_id
    return (candidate_keys(records, gated)
            .join(registry.select("kind", *AUDIENCE_KEY), ["kind", *AUDIENCE_KEY], "left_anti")
            .withColumn("batch_id", bid.cast("bigint"))
            .select(*REGISTRY_COLUMNS))


def compact_registry(registry: DataFrame) -> DataFrame:
    """One row per namespace and key with the earliest batch that recorded it."""
    key = ["kind", *AUDIENCE_KEY]
    first = F.min(F.struct("batch_id", "seen_at", "row_key")).alias("f")
    return registry.groupBy(*key).agg(first).select(
        *key, F.col("f.batch_id").alias("batch_id"), F.col("f.seen_at").alias("seen_at"),
        F.col("f.row_key").alias("row_key"))


def key_collisions(candidates: DataFrame) -> DataFrame:
    """Legacy key strings shared by at least two distinct (kind, key) candidates."""
    distinct = candidates.select("kind", *AUDIENCE_KEY).distinct()
    return (distinct.withColumn("row_key", F.expr(legacy_key("kind")))
            .groupBy("row_key").agg(F.min("kind").alias("kind"), F.count(F.lit(1)).alias("keys"))
            .where(F.col("keys") >= 2))
