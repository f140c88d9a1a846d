"""The language-model data jobs over whole tables, each taking (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm import (byte_pairs, decontamination, language, licenses, mixing, near_duplicates, page_text, quality,
                            ranked_search, substring_dedup, suffix_dedup, whitening)
from matchstats.sources.tables import table_path

HELD_OUT_OF = 5
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def repeated_bytes_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that repeat 50-byte strings of earlier documents."""
    left = suffix_dedup.remove_repeated_bytes(_read(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes from each document, repeats included."""
    order = mixing.mix_sources(_read(spark, root, "documents"))
    return order.groupBy("doc_id").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"), F.sum("taken").alias("taken"), F.min("position").alias("first_position"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document, and whether the rules keep it."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    cutoffs = quality.learn_cutoffs(docs, _read(spark, root, "labels"))
    return quality.judge_quality(docs, cutoffs).select("doc_id", "verdict.*")


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == 0
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(~held_out))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside benchmark passages, with the items they come from."""
    found = decontamination.find_benchmark_passages(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def repeated_passages_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat 50-word passages of earlier documents."""
    left = substring_dedup.remove_repeated_passages(_read(spark, root, "documents"))
    kept = F.array_join(quality.words_of(F.col("text")), " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_duplicates.link_near_duplicates(_read(spark, root, "documents"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in each document."""
    return licenses.find_licenses(_read(spark, root, "documents"), licenses.train_license_model(spark))


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    found = page_text.extract_main_text(_read(spark, root, "pages"), page_text.train_page_model())
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def token_report(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document as digests, and the digest of the text that they decode to.

    ``tokenizers`` is the folder of vocabulary files, by default that of TOKENIZER_DIR.
    """
    vocabulary = byte_pairs.read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    encoded = byte_pairs.encode_texts(_read(spark, root, "documents"), vocabulary)
    decoded = byte_pairs.decode_tokens(byte_pairs.pack_tokens(encoded), vocabulary)
    return decoded.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.search_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of each embedding, with the fit's size and quality."""
    scaled = whitening.scaled_vectors(_read(spark, root, "embeddings"))
    fitted = whitening.fit_whitening(scaled)
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances]).cast("array<double>")
    return whitening.whiten(scaled, fitted).select(
        F.col("id").alias("vec_id"), "component", F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
