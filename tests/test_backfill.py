"""The registry backfill over made-up log files."""

from pathlib import Path

from adspend.plans.audiences import audience_backfill_by_file
from adspend.schema import AUDIENCE_KEY, RAW_FIELDS
from adspend.session import fresh_run_dir
from tests.test_golden import line


def test_each_file_is_a_batch_written_once(spark):
    tables, store = fresh_run_dir(spark, "tables"), fresh_run_dir(spark, "store")
    rows = [(f"f{n}.log", i, line(Uuid=f"u{n * 20 + i}")) for n in range(5) for i in range(40)]
    rows += [("f5.log", 0, line(Uuid="u3")), ("f6.log", 0, "short"), ("f7.log", 0, line(Uuid="held"))]
    record = dict(zip(RAW_FIELDS, line(Uuid="held").split(",")))
    held = {k: record[k] for k in AUDIENCE_KEY}
    spark.createDataFrame(rows, "file_path string, line_no bigint, value string").repartition(6).write.parquet(f"{tables}/adlog_lines.parquet")
    spark.createDataFrame([("show", *held.values(), 9)], f"kind string, {', '.join(f'{k} string' for k in held)}, batch_id bigint"
                          ).write.parquet(f"{tables}/seen_audiences.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if there were much data
    try:
        got = {r.file_path: (r.new_show, r.new_click) for r in audience_backfill_by_file(spark, tables, store).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {"f0.log": (40, 40), **{f"f{n}.log": (20, 20) for n in range(1, 5)}, "f5.log": (0, 0), "f7.log": (0, 1)}
    written = {d.name: len(list(d.glob("*.parquet"))) for d in Path(store.removeprefix("file://")).glob("batch_id=*")}
    assert written == {f"batch_id={b}": 1 for b in (10, 11, 12, 13, 14, 17)}
