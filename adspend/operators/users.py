"""What single users saw and did: clicks traced to impressions, and how often an order reached them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.buckets import request_seconds, request_time
from ..schema import AUDIENCE_KEY, LINE_ID


def attribute_clicks(derived: DataFrame, line_id: list[str] = LINE_ID) -> DataFrame:
    """Each click with the latest impression of the same creative to the same user not after it.

    An empty user id can hold a large share of all rows, so no task takes a
    user's whole history: events are ordered within an hour, and each hour
    starts with the latest impression of the hours before it, found over one
    row per user and hour.  Clicks without a readable time stay, with no
    impression; they are dealt by line, as they need no order.
    """
    events = (derived.where("IsShow = 1 OR IsClick = 1")
              .selectExpr(*line_id, *AUDIENCE_KEY, "IsClick", f"{request_time()} AS t")
              .withColumn("shown", F.when(F.col("IsClick") == 0, F.col("t")))
              .withColumn("hour", F.coalesce(F.substring("t", 1, 10), F.concat_ws(":", *line_id))))
    before = Window.partitionBy(*AUDIENCE_KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.where("t IS NOT NULL").groupBy(*AUDIENCE_KEY, "hour").agg(F.max("shown").alias("shown"))
               .withColumn("shown", F.max("shown").over(before)).where("shown IS NOT NULL")
               .withColumns({"t": F.col("shown"), "IsClick": F.lit(0)}))
    # rows of equal time share a frame, so an impression in the click's own second counts
    so_far = Window.partitionBy(*AUDIENCE_KEY, "hour").orderBy("t")
    return (events.unionByName(carried, allowMissingColumns=True)
            .withColumn("impression_time", F.max("shown").over(so_far)).where("IsClick = 1")
            .selectExpr(*line_id, *AUDIENCE_KEY, "impression_time",
                        f"{request_seconds('t')} - ({request_seconds('impression_time')}) AS seconds"))


def reach_by_frequency(derived: DataFrame) -> DataFrame:
    """Per order, how many users had each number of impressions, and how often they clicked.

    Users who only clicked have frequency 0.  Records are summed per user
    before the shuffle, so a user id that many records share is no hot key.
    """
    users = (derived.where("IsShow = 1 OR IsClick = 1").groupBy("AdvertisersID", "ADOrderID", "Uuid")
             .agg(F.sum("IsShow").cast("bigint").alias("frequency"), F.sum("IsClick").alias("clicks")))
    return users.groupBy("AdvertisersID", "ADOrderID", "frequency").agg(
        F.count(F.lit(1)).alias("users"), F.sum("clicks").cast("bigint").alias("clicks"))
