"""Preparing a training corpus: each stage reads what the one before it kept.

``STAGES`` lists the stages in order. Each takes (spark, docs, root), where ``root`` holds
the labels and benchmark tables, and returns a DataFrame; ``run`` stores it and hands it on.
Ids may repeat or be null, and tables may have any further columns. Texts are moved only
where a stage says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchstats.llm import decontamination, mixing, near_duplicates, quality, substring_dedup
from matchstats.session import fresh_folder, stable
from matchstats.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    cutoffs = quality.learn_cutoffs(docs, spark.read.parquet(table_path(root, "labels")))
    judged = quality.judge_quality(docs.select("text", "lang", F.struct("*").alias("row")), cutoffs)
    return judged.where("verdict.kept").select("row.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies.

    Rows with a null id are documents of their own that come after all others. Of rows
    that repeat an id (or a text under null ids) only one takes part. Texts are shuffled
    once at the end, and once more before where ids do repeat or are null.
    """
    after_all = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    keyed = docs.select(F.coalesce("doc_id", after_all).alias("key"), "text", F.struct("*").alias("row"))
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        number = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("text")))
        keyed = stable(keyed.drop("text").withColumn("text", F.col("row.text")).withColumn("number", number).where("number = 1"))
    linked = near_duplicates.link_near_duplicates(keyed, "key")
    kept = linked.where(F.col("component_id") == F.col("key")).select("key")
    return keyed.select("key", "row").join(kept, "key", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All rows without the passages that rows with smaller ids already have; emptied ones go.

    Null ids come last. Rows with equal ids, or with none, keep what they share.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *others).alias("row"))
    left = substring_dedup.remove_repeated_passages(rows, keep=["row"]).where("n_removed = 0 OR n_removed < n_words")
    length = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return left.select("doc_id", "text", length, *[F.col("row")[c].alias(c) for c in others]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Rows without any benchmark passage, each judged by its own text whatever its id."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    found = decontamination.find_benchmark_passages(rows, spark.read.parquet(table_path(root, "benchmark")), keep=["row"])
    return found.where(~decontamination.contaminated()).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that are left in training order, with their texts.

    Columns as in ``mix_sources``, and ``text``. The order is found without the texts,
    which join it at the end.
    """
    # Rows with the same key have the same id and text, so they can share one copy of it.
    key = F.concat_ws("-", "doc_id", F.hex(F.xxhash64("text")))
    keyed = docs.select(key.alias("key"), "doc_id", "text", "source")
    order = mixing.mix_sources(keyed, "key")
    texts = keyed.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"))
    columns = ["doc_id", *[c for c in order.columns if c != "key"], "text"]
    return order.join(texts, "key").select(columns).orderBy("position", "doc_id", "copy")


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_near_copy),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; every result is stored before the next stage."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
