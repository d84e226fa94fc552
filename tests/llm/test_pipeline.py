import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_the_rest(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sequences = corpus_pipeline.run(spark, sf0001)
    kept = {r.doc_id for r in sequences.select("doc_id").distinct().collect()}
    assert 0.6 * docs.count() < len(kept) < docs.count()
    assert sequences.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_stages_take_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns and out.schema == docs.schema, name
        assert out.count() > 0.5 * docs.count(), name


def test_near_copies_from_four_fifths_are_dropped(spark):
    words = [f"w{k}" for k in range(200)]
    copy = [f"e{k}" if k in (20, 60, 100, 140) else w for k, w in enumerate(words)]  # 176 of 216 runs of words in common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy)), (3, "another text")], "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a text"), (1, "a text"), (2, "a text"), (None, "no id"), (None, "no id"), (None, "other"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, "a text"), (None, "no id"), (None, "other"), (3, None)], key=str)
