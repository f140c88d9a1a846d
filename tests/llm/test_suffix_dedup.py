"""Strings that share a very common piece, made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from matchstats.llm import blocks, suffix_dedup


def test_many_surroundings_of_one_piece_are_told_apart(spark):
    rng = np.random.default_rng(1)
    letters = rng.integers(97, 123, 100_000, np.uint8)
    # The piece with the smallest hash stands for its string, whatever surrounds it.
    at = int(np.argmin(blocks.window_hashes(blocks.table_of_hashes("byte")[letters], 25)))
    piece = letters[at:at + 25].tobytes().decode()
    docs = spark.range(250_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit(piece), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 25)).alias("text"))
    assert suffix_dedup.remove_repeated_bytes(docs).where("n_removed > 0").count() == 0
