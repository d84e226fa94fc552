"""The record archive: any order of files, repeated and stopped batches, merged days, single days."""

import pytest

from adspend.operators.parse import parse_records
from adspend.plans import archive
from adspend.session import fresh_run_dir
from adspend.sources.tables import log_lines
from tests.test_golden import line


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def at_once(spark, odd):
    root = fresh_run_dir(spark, "archive")
    archive.archive_files(spark, log_lines(spark, odd), root)
    return rows(archive.read_archive(spark, root))


def test_lines_are_parsed_once_for_records_and_rejects(spark, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            parsed.add(b.num_rows)
            yield b

    def parse(lines, keep):
        return parse_records(lines.mapInArrow(counted, lines.schema), keep)

    monkeypatch.setattr(archive, "parse_records", parse)
    values = [line(SessionID="a"), line(SessionID=" a "), line(SessionID="b", Uuid=""), "short, ,"]
    lines = spark.createDataFrame([("f.log", i, v) for i, v in enumerate(values)], "file_path string, line_no bigint, value string")
    root = fresh_run_dir(spark, "archive")
    archive.archive_files(spark, lines, root)
    assert parsed.value == len(values)
    got = archive.read_archive(spark, root).select("line_no", "copies", "SessionID", "Uuid").collect()
    assert sorted(map(tuple, got)) == [(0, 2, "a", "u1"), (2, 1, "b", "")]
    assert [r.value for r in spark.read.parquet(f"{root}/rejects").collect()] == ["short, ,"]
