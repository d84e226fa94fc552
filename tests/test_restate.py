"""Restated days against the rules in SQL over lines and messages together, and the old store's key strings."""

import pyarrow as pa
import pyarrow.parquet as pq

from adspend.plans import legacy


def test_key_strings_with_several_readings_stay_unclear(spark):
    campaigns = spark.createDataFrame([("1", "23", "4"), ("12", "3", "4"), ("7", "8", "9"), ("", "8", "9")],
                                      "AdvertisersID string, ADOrderID string, ADCreativeID string")
    keys = spark.createDataFrame([(k,) for k in ["ASS1234u", "ASS789", "ASS789", "ASSClick789Ab", "ASS", "ass789x", "ASS89x"]], "row_key string")
    got = {r.row_key: tuple(r)[1:] for r in legacy.read_key_strings(keys, campaigns).collect()}
    none = (None,) * 5
    assert got == {"ASS1234u": (2, *none), "ASS789": (1, "show", "7", "8", "9", ""), "ASS": (0, *none), "ass789x": (0, *none),
                   "ASSClick789Ab": (1, "click", "7", "8", "9", "Ab"), "ASS89x": (0, *none)}
