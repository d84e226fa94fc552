import base64
import hashlib

from adspend.llm import warc
from tests.llm.odd_texts import ODD_TEXTS


def round_trip(spark, folder, rows, min_bytes=0):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, original string").repartition(3)
    warc.write_archives(df, f"{folder}/files", min_bytes).write.parquet(f"{folder}/written")
    return warc.read_archives(spark.read.parquet(f"{folder}/written"), f"{folder}/files").collect()


def test_records_come_back_with_revisits_resolved(spark, tmp_path):
    texts = [*ODD_TEXTS, None, "<p>twin\r\n\r\nWARC/1.1</p>", "<p>twin\r\n\r\nWARC/1.1</p>", *["hot"] * 50]
    rows = [(100 - i, "http://a/ b\r\nX: 1" if i % 2 else None, t, "x") for i, t in enumerate(texts)]
    got = {r.page_id: tuple(r) for r in round_trip(spark, tmp_path, rows)}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        first = min(p for p, _, h, _ in rows if (h or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page_id] == (page_id, len(payload), digest, *(
            ("response", None) if page_id == first else ("revisit", first)))


def test_small_payloads_are_not_shared(spark, tmp_path):
    got = round_trip(spark, tmp_path, [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")], 3)
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: None, 4: 3}


def test_pages_without_id_and_empty_tables(spark, tmp_path):
    got = round_trip(spark, tmp_path / "a", [(None, None, "same", None), (None, None, "same", None)])
    assert [r.record_type for r in got] == ["response", "response"]
    assert round_trip(spark, tmp_path / "b", []) == []


def test_repeated_page_ids_keep_every_record(spark, tmp_path):
    rows = [(5, "u", "same", ""), (5, "u", "same", ""), (5, "u", "other", ""), (7, "u", "same", ""), (7, "u", "same", ""),
            (None, "u", "same", ""), (7, "u", "other", "")]
    got = sorted((r.page_id or 0, r.payload_bytes, r.refers_to or 0) for r in round_trip(spark, tmp_path, rows))
    assert got == [(0, 4, 5), (5, 4, 0), (5, 4, 0), (5, 5, 0), (7, 4, 5), (7, 4, 5), (7, 5, 5)]


def test_pages_with_a_shared_digest_name_the_first(spark):
    headers = spark.createDataFrame([(k, b"hot" if k % 3 else bytes([k]), 10) for k in range(1, 100)],
                                    "page_id bigint, digest binary, n_bytes int")
    found = {r.page_id: r.original for r in warc.resolve_revisits(headers).collect()}
    assert found == {k: 1 for k in range(2, 100) if k % 3}
