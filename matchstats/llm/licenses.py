"""Finding licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over sparse word 1- to 3-grams names the licence family
of a paragraph. It is trained on known notices with words left out, and on paragraphs that
use the same words without granting a licence. Held-out paragraphs of that unknown class
set the probability that a prediction needs, and a comparison with the family's notices
confirms it. Everything runs on Spark SQL functions and Spark's own feature transformers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Usual wordings of licence notices, by family.
NOTICES = {
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "You may not use this file except in compliance with the License. You may obtain a copy of the Apache License"),
    "mit": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "bsd": ("Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "lgpl": ("This library is licensed under the GNU Lesser General Public License, version 2.1.",),
    "agpl": ("This program is licensed under the GNU Affero General Public License, version 3.",),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "public-domain": ("This work has been released into the public domain under CC0.", "CC0"),
    "reserved": ("Copyright. All rights reserved.", "No part of this publication may be reproduced without prior written permission of the publisher"),
}
# Sentences with the same words that grant nothing.
OTHER_USES = (
    "The driver lost his licence after the accident.", "She asked for permission to leave the room early.",
    "A fishing license costs ten dollars and is valid for a year.", "The warranty covers parts and labour for two years.",
    "Copyright law differs between countries and has changed often.", "The redistribution of wealth was debated in parliament.",
    "The bar applied for a license to sell wine.", "This general statement was published by the foundation.",
    "The court ruled that the license fee was too high.", "Public libraries are free of charge to any person.",
    "His poetic license with the facts was widely noted.", "The apache helicopter returned to its base.",
    "Students at MIT released a new version of the robot.", "The work was published in the public interest.",
)
# Frequent words, which tell a notice from other text only where it has few others.
COMMON = frozenset("a all and any are as be been by has in into is it may no not of or part the this to under use with without work you".split())
# Signs that open a comment line in source files, with the space around them.
COMMENT_SIGNS = r"(?m)^[ \t\r#*/;%<>!|-]+"
PARAGRAPH_WORDS = 60
VARIANTS = 40
FEATURES = 1 << 12
UNKNOWN_ACCEPTED = 0.01
MIN_SIMILARITY = 0.5


@dataclass(frozen=True)
class LicenseModel:
    """The fitted classifier, its families in label order, and the probability a prediction needs."""
    classifier: PipelineModel
    families: tuple[str, ...]
    min_probability: float


def _grams(words: Column) -> Column:
    """The distinct runs of one to three words."""
    def runs(n: int) -> Column:
        at = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.array_distinct(F.concat(runs(1), runs(2), runs(3)))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _telling_words(notice: str) -> set[tuple[str, ...]]:
    """Words and word pairs of a notice of which any text as similar as ``MIN_SIMILARITY`` has at least one.

    Rare words come first, then pairs, and short or common words only where nothing else is left.
    """
    words = re.findall(r"[^\W_]+", notice.lower())
    grams = {tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}
    frequent = {(w,) for w in words if w in COMMON or len(w) < 4}
    told: set[tuple[str, ...]] = set()
    left = grams
    for part in sorted((g for g in grams if len(g) < 3), key=lambda g: (g in frequent, len(g), -len("".join(g)), g)):
        if len(left) < MIN_SIMILARITY * len(grams):
            break
        rest = {g for g in left if all(g[i:i + len(part)] != part for i in range(len(g)))}
        if len(rest) < len(left):
            told.add(part)
            left = rest
    return told


def _may_have_notice(text: Column) -> Column:
    """False only for texts that are too far from every known notice to need a prediction."""
    told = set().union(*(_telling_words(text) for texts in NOTICES.values() for text in texts))
    parts = "|".join(r"[^\p{L}\p{N}]+".join(part) for part in sorted(told))
    return F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{parts})(?![\p{{L}}\p{{N}}])")


def train_license_model(spark: SparkSession, variants: int = VARIANTS) -> LicenseModel:
    """Fit the classifier on ``variants`` copies of each notice with about an eighth of the words left out."""
    families = (UNKNOWN, *NOTICES)
    known = [(text, float(families.index(family))) for family, texts in NOTICES.items() for text in texts]
    examples = spark.createDataFrame(known + [(text, 0.0) for text in OTHER_USES], "text string, label double")
    varied = examples.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(variants - 1)))).withColumn(
        "words", F.filter(_words(F.col("text")), lambda w, i: (F.col("variant") == 0) | (
            F.pmod(F.xxhash64(w, i, F.col("variant")), F.lit(8)) != 0))).where(F.size("words") > 0)
    rows = varied.select("label", "variant", _grams(F.col("words")).alias("grams")).coalesce(1).cache()
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
              LogisticRegression(regParam=0.001, maxIter=40, family="multinomial")]
    held_out = F.col("variant") % 5 == 4
    model = Pipeline(stages=stages).fit(rows.where(~held_out))
    chance = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
    limit = model.transform(rows.where(held_out & (F.col("label") == 0))).agg(
        F.percentile(chance, F.lit(1 - UNKNOWN_ACCEPTED))).first()[0]
    rows.unpersist()
    return LicenseModel(model, families, max(0.5, float(limit or 0)))


def find_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id of ``docs``: the sorted ``families`` found, and the ``notices`` behind them.

    A notice has its family, probability, similarity (the share of words and word pairs of
    the closest known notice that it contains) and text. Lines are judged on their own, and
    paragraphs of several lines also as a whole, as notices are often wrapped; comment signs
    at line starts do not count. Long ones are read in overlapping pieces of
    ``PARAGRAPH_WORDS`` words. A piece of a paragraph is left out if it only repeats a notice
    found on one of its lines. Null and empty texts have none. Rows that repeat an id are
    reported together, and other columns are ignored.
    """
    def pieces(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - PARAGRAPH_WORDS // 2), F.lit(PARAGRAPH_WORDS // 2))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, PARAGRAPH_WORDS), " "))

    def candidates(parts: Column, wrapped: bool) -> Column:
        words = F.transform(F.filter(parts, _may_have_notice), lambda part: F.split(F.trim(part), r"\s+"))
        return F.transform(F.filter(F.flatten(F.transform(words, pieces)), _may_have_notice),
                           lambda piece: F.struct(piece.alias("paragraph"), F.lit(wrapped).alias("wrapped")))

    text = F.col(text_col).cast("string")
    plain = docs.select(F.col(id_col).alias("id"), F.when(_may_have_notice(text), F.regexp_replace(text, COMMENT_SIGNS, "")).alias("plain"))
    plain = plain.withColumn("plain", F.coalesce("plain", F.lit("")))
    paragraphs = F.filter(F.split("plain", r"\n{2,}", -1), lambda p: F.trim(p, F.lit("\n")).contains("\n"))
    found = plain.select("id", F.explode_outer(F.concat(
        candidates(F.split("plain", "\n", -1), False), candidates(paragraphs, True))).alias("part")).select("id", "part.*")
    judged = model.classifier.transform(found.withColumn("grams", _grams(_words(F.coalesce("paragraph", F.lit(""))))))
    chances = F.slice(vector_to_array("probability"), 2, len(model.families))
    best = judged.select("id", "paragraph", "wrapped", "grams", F.array_max(chances).alias("probability"), F.element_at(
        F.array(*map(F.lit, model.families[1:])), F.array_position(chances, F.array_max(chances)).cast("int")).alias("family"))
    similarity = F.lit(0.0)
    for family, texts in NOTICES.items():
        known = [_grams(_words(F.lit(text))) for text in texts]
        shares = [F.size(F.array_intersect("grams", k)) / F.size(k) for k in known]
        similarity = F.when(F.col("family") == family, F.greatest(*shares, F.lit(0.0))).otherwise(similarity)
    sure = (F.col("probability") >= model.min_probability) & (F.col("similarity") >= MIN_SIMILARITY) & F.col("paragraph").isNotNull()
    notice = F.when(sure, F.struct("family", "probability", "similarity", F.col("paragraph").alias("text")))
    on_lines, in_paragraphs = (F.collect_list(F.when(c, notice)) for c in (~F.col("wrapped"), F.col("wrapped")))
    all_found = best.withColumn("similarity", similarity).groupBy("id").agg(on_lines.alias("lines"), in_paragraphs.alias("wrapped"))
    known_lines = F.array_distinct(F.transform("lines", lambda n: F.struct(n["family"], n["text"])))
    new = F.filter("wrapped", lambda n: ~F.exists("known", lambda k: (k["family"] == n["family"]) & n["text"].contains(k["text"])))
    return (all_found.withColumn("known", known_lines).withColumn("notices", F.sort_array(F.concat("lines", new)))
            .select(F.col("id").alias(id_col), F.array_distinct("notices.family").alias("families"), "notices"))
