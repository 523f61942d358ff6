"""The corpus pipeline over small tables of texts made up for the tests."""

import random

import pytest

import corpus_pipeline

ITEM = "It was the best of times, it was the worst of times, it was the age of wisdom"
DOCS = "doc_id LONG, text STRING, source STRING, row STRING, _kept LONG, _copies INT"


def run_stages(spark, folder, rows):
    """What each stage keeps, without labels: then every document is good."""
    docs = spark.createDataFrame(rows, DOCS)
    spark.createDataFrame([], "doc_id LONG, quality INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id LONG, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        assert docs.columns[: len(columns)] == columns
        kept.append(docs.collect())
    return kept


def test_stages_drop_copies_and_leaks_only(spark, scratch_dir):
    rnd = random.Random(5)
    texts = [" ".join(f"w{rnd.randrange(10**6)}" for _ in range(60)) for _ in range(20)]
    texts += [texts[0], texts[1] + " end", f"{texts[2][:90]} {ITEM} more", None, "", "one"]
    rows = [(i, t, [None, "a", "b"][i % 3], "x", i, 2) for i, t in enumerate(texts)]
    good, apart, clean, mixed, dealt = run_stages(spark, scratch_dir, rows)
    assert sorted(r.doc_id for r in good) == list(range(26))
    assert {r.doc_id for r in apart} == set(range(26)) - {20, 21}
    assert {r.doc_id for r in clean} == set(range(26)) - {20, 21, 22}
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in clean}
    assert len(dealt) == len(mixed) and all(0 <= r.shard < 40 for r in dealt)


def test_stages_take_an_empty_table(spark, scratch_dir):
    assert all(not rows for rows in run_stages(spark, scratch_dir, []))


def test_a_stopped_run_goes_on_and_a_rerun_leaves_one_copy(spark, scratch_dir, monkeypatch):
    spark.createDataFrame([(k, f"text {k}", "a") for k in range(30)], "doc_id LONG, text STRING, source STRING").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id LONG, quality INT").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], "item_id LONG, text STRING").write.parquet(f"{scratch_dir}/benchmark.parquet")
    ran = []

    def stage(number, stops=False):
        def work(spark, docs, sf_dir):
            if stops:
                raise RuntimeError("stopped")
            ran.append(number)
            return docs.where(f"doc_id % 7 != {number}")
        return str(number), work

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(0), stage(1), stage(2, stops=True)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, scratch_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(0), stage(1), stage(2)])
    for expected in ([0, 1, 2], [0, 1, 2, 0, 1, 2]):
        assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()) == [k for k in range(30) if k % 7 > 2]
        assert ran == expected
