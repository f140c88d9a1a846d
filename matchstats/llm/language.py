"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of hashed byte n-grams (lengths 1 to 4, over lower-case
letters with word boundaries), normalised to length one. Each language has several
centroids, found by spherical k-means over a bounded training sample, so dialects, noise
and writing styles get their own. The language of the closest centroid by cosine wins,
and a text further from it than nearly all of the language's own training texts is
flagged as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
# Size of the hashed n-gram space, and the most texts per language used for fitting.
DIMENSIONS = 4096
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 4
# Share of a language's own training texts that may lie beyond its rejection distance.
REJECT_SHARE = 0.01

_LETTERS = bytes(range(97, 123)) + bytes(range(128, 256))
_FOLD = bytes(c if c in _LETTERS else 32 for c in range(256))
_PIECE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (rows of ``centroids``, one language each in ``languages``) and n-gram weights."""
    languages: tuple[str, ...]
    centroids: np.ndarray
    idf: np.ndarray
    nearest_allowed: np.ndarray


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       per_language: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit centroids on at most ``per_language`` texts of each language.

    Rows with a null language or a text without letters are not used. The sample is the
    texts with the smallest hash, so reruns fit the same model. Vectors are computed in
    Spark tasks; only the bounded sample of vectors reaches the driver.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Thinning by hash, at a rate per language, leaves about twice the sample to sort. Copies
    # of a text share its hash, so the rate follows from the number of different texts.
    hashed = rows.withColumn("h", F.xxhash64("text"))
    counts = {r["lang"]: r["n"] for r in hashed.select("lang", "h").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    near = F.lit(False)
    for lang, n in counts.items():
        rate = int(np.ceil(min(1.0, 2.0 * per_language / n) * (1 << 20)))
        near = near | ((F.col("lang") == lang) & (F.pmod("h", F.lit(1 << 20)) < rate))
    thinned = hashed.where(near)
    limits = thinned.select("lang", "h").distinct().groupBy("lang").agg(F.array_sort(F.collect_list("h")).alias("hs"))
    cut = {r["lang"]: r["cut"] for r in limits.select(
        "lang", F.element_at("hs", F.least(F.size("hs"), F.lit(per_language))).alias("cut")).collect()}
    if not cut:
        return LanguageModel((), np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros(0))
    wanted = F.lit(False)
    for lang, limit in cut.items():
        wanted = wanted | ((F.col("lang") == lang) & (F.col("h") <= limit))
    sample = (thinned.where(wanted).dropDuplicates(["lang", "h"])
              .mapInArrow(_count_vectors, "lang string, h bigint, counts binary").collect())
    sample.sort(key=lambda r: (r["lang"], r["h"]))
    labels = np.array([r["lang"] for r in sample])
    counts_matrix = np.stack([np.frombuffer(r["counts"], np.float16) for r in sample]).astype(np.float32)
    seen = (counts_matrix > 0).sum(0)
    idf = (np.log((1 + len(sample)) / (1 + seen)) + 0.1).astype(np.float32)
    vectors = _normalise(counts_matrix * idf)
    names, centres, allowed = [], [], []
    for lang in sorted(cut):
        own = vectors[labels == lang]
        found = _spherical_kmeans(own, min(centroids, len(own)))
        floor = float(np.quantile((own @ found.T).max(1), REJECT_SHARE))
        names += [lang] * len(found)
        centres.append(found)
        allowed += [floor] * len(found)
    return LanguageModel(tuple(names), np.concatenate(centres), idf, np.array(allowed))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred``, ``score`` and ``rejected``.

    ``lang_pred`` is the language of the nearest centroid and ``score`` its cosine (0 to
    1). A null text or one without letters gives ``und`` with score 0. ``rejected`` is
    true for those and for texts too far from their nearest centroid. Whole texts are
    read, other columns are ignored, and repeated rows give repeated results.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, rejected = [], [], []
            for value in batch.column(1):
                text = value.as_py()
                if not model.languages or not text or not _has_letter(text):
                    langs.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                    continue
                vector = np.sqrt(ngram_counts(text)) * model.idf
                norm = float(np.sqrt(vector @ vector))
                cosines = model.centroids @ vector / norm if norm else np.zeros(len(model.languages))
                best = int(np.argmax(cosines))
                langs.append(model.languages[best])
                scores.append(float(min(1.0, max(0.0, cosines[best]))))
                rejected.append(bool(cosines[best] < model.nearest_allowed[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(rejected, pa.bool_())], names=schema.names)

    return docs.select(id_col, F.col(text_col).cast("string").alias("_text")).mapInArrow(predict, schema)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte n-grams of the whole text, read in pieces of bounded size."""
    raw = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_FOLD).split()) + b" "
    total = np.zeros(DIMENSIONS, np.float32)
    for start in range(0, len(raw), _PIECE):
        codes = np.frombuffer(raw[start:start + _PIECE + 3], np.uint8).astype(np.uint32)
        last = min(_PIECE, len(raw) - start)
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(1, 5):
            size = len(codes) - n + 1
            if size <= 0:
                break
            mixed = mixed[:size] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
            slots = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(20)
            total += np.bincount(slots[:last], minlength=DIMENSIONS)
    return total


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _count_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.sqrt(ngram_counts(t.as_py())).astype(np.float16).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("h"), pa.array(counts, pa.binary())],
                                         names=["lang", "h", "counts"])


def _normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _spherical_kmeans(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k unit-length centres; the first is the mean, each next the row furthest from those before."""
    centres = _normalise(rows.mean(0, keepdims=True))
    while len(centres) < k:
        centres = np.concatenate([centres, rows[[int(np.argmin((rows @ centres.T).max(1)))]]])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.stack([rows[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(k)])
        centres = _normalise(sums)
    return centres.astype(np.float32)
