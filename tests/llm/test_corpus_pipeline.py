"""The corpus pipeline on a small made-up corpus in which every stage has something to do."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_removes_what_it_should_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(8)

    def words(n: int) -> list[str]:
        return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n)]

    clean = {i: words(120) for i in range(20)}
    near = list(clean[2])
    near[60] = "changed"
    question = words(15)
    planted = {100: clean[1], 101: near, 102: words(40), 103: words(60) + question + words(60),
               104: words(60) + clean[3][20:90]}
    texts = {i: " ".join(w) for i, w in (clean | planted).items()} | {105: None, 106: ""}
    rows = [(i, f"s{i % 2}", "en", text, len(text or "")) for i, text in texts.items()]
    tables = {"documents": (rows, "doc_id bigint, source string, lang string, text string, n_chars int"),
              "benchmark": ([("q1", " ".join(question))], "item_id string, text string"),
              "labels": ([], "doc_id bigint, quality int")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).dtypes == docs.dtypes, name

    order = corpus_pipeline.run(spark, str(tmp_path)).where("copy = 0").collect()
    # The passage that 104 shares with an earlier document is cut, and the rest of it stays.
    assert {r.doc_id: r.size for r in order} == {i: 120 for i in clean} | {104: 60}
    assert len(order) == 21
    assert {r.doc_id: r.text for r in order} == {i: " ".join(w) for i, w in clean.items()} | {
        104: " ".join(planted[104][:60])}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_rows_with_repeated_or_null_ids_pass_each_stage(spark, tmp_path, name, stage):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(80)) for _ in range(6)]
    rows = [(i, "s", "en", text, len(text)) for i, text in zip([1, 2, 2, 2, None, None], texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, text string, n_chars int")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", "nothing of this")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = stage(spark, docs, str(tmp_path))
    if name == "mixing":
        left = left.where("copy = 0")
    ids = sorted((r.doc_id for r in left.collect()), key=lambda i: (i is None, i))
    assert ids == ([1, 2, None, None] if name == "near_duplicates" else [1, 2, 2, 2, None, None])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_clashing_names_long_texts_and_empty_tables(spark, tmp_path, name, stage):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)) for n in (90, 60000, 70)]
    rows = [(i, "s", "en", text, len(text), f"v{i}") for i, text in enumerate(texts)]
    columns = "doc_id bigint, source string, lang string, text string, n_chars int, verdict string"
    clashing = ["n_words", "n_hit", "key", "row", "id", "others", "component_id", "_stratum", "left_chars", "block", "number"]
    docs = spark.createDataFrame(rows, columns).select("*", *[F.lit(c).alias(c) for c in clashing])
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", "nothing of this")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, none = stage(spark, docs, str(tmp_path)), stage(spark, docs.limit(0), str(tmp_path))
    if name == "mixing":
        assert {(r.doc_id, r.text) for r in left.collect()} == set(enumerate(texts))
    else:
        assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == sorted(map(tuple, docs.collect()))
    assert none.count() == 0
