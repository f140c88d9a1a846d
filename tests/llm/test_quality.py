"""Cutoffs per language, on labelled texts made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchstats.llm import quality


def _labelled(spark, langs: int):
    """250 texts per language: 200 good ones with short words and 50 bad ones with long words."""
    rows = spark.range(250 * langs).withColumnRenamed("id", "doc_id")
    good = F.col("doc_id") % 5 != 0
    docs = rows.select("doc_id", F.when(good, "one two").otherwise("x" * 50).alias("text"),
                       F.concat(F.lit("l"), F.floor(F.col("doc_id") / 250).cast("string")).alias("lang"))
    return docs, rows.select("doc_id", good.cast("int").alias("quality"))


def test_cutoffs_of_texts_without_language_judge_no_other_language(spark):
    docs, labels = _labelled(spark, 1)
    cutoffs = quality.learn_cutoffs(docs.withColumn("lang", F.lit(None).cast("string")), labels)
    text = " ".join(f"{i:050d}" for i in range(60))
    judged = quality.judge_quality(spark.createDataFrame([(text, None), (text, "zz")], "text string, lang string"), cutoffs)
    assert {r.lang: r.verdict.kept for r in judged.collect()} == {None: False, "zz": True}


def test_each_of_many_languages_has_its_own_cutoff(spark):
    cutoffs = quality.learn_cutoffs(*_labelled(spark, 70))
    assert {lang for lang, signal in cutoffs if signal == "chars_per_word"} == {f"l{i}" for i in range(70)}
