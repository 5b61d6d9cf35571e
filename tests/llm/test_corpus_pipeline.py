"""The corpus pipeline's stages on made-up documents whose ids are reused or missing."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def sentence(letters: str, seed: int, count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(count))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    first, second, third = (sentence("abcdefgh", seed) for seed in (1, 2, 3))
    rows = [(1, first), (1, second), (1, second), (2, first), (0, second), (None, first), (None, third), (None, third)]
    docs = spark.createDataFrame([(i, text, "aa", "x") for i, text in rows], SCHEMA)
    left = corpus_pipeline.one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in left.collect() if r.text != third) == sorted([(first, 1), (second, 0)])
    assert left.where("doc_id is null").count() == 1


def test_rows_are_judged_by_their_own_text(spark, tmp_path):
    good = [(i, sentence("abcde", i), "aa", "x") for i in range(100)]
    # Made-up noise that shares an id with a good text, or has none.
    noise = [(5000, "### $$$ %%% " * 30, "aa", "x"), (None, "### $$$ %%% " * 30, "aa", "x")]
    fine = [(5000, sentence("abcde", 500), "aa", "x"), (None, sentence("abcde", 501), "aa", "x")]
    spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(good + noise + fine, SCHEMA)
    for stage in (corpus_pipeline.good_text, corpus_pipeline.known_language):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        assert sorted(r.text for r in left.collect()) == sorted(text for _, text, *_ in good + fine)


def test_empty_tables_pass_every_stage(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
