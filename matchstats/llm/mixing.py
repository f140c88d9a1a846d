"""Mixing sources to target weights along a curriculum that changes over training.

Each source has a weight that drifts linearly over the training run. Its integral over
the run fixes how many words the source contributes (its target). A source's documents
form one long stream in a fixed pseudo-random order, repeated when the target exceeds the
source's size. A document's offset in that stream is a cumulative token demand; inverting
the source's cumulative schedule at that demand gives the moment of training at which the
document is due, and sorting all documents by that moment gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchstats.operators.scans import dense_order_ids, prefix_scan
from matchstats.session import stable

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# How the sources with those weights drift over the run: 1 + drift at its start, 1 - drift at its end.
DRIFTS = (-0.5, 0.0, 0.5)
EPOCHS = 1.5
MAX_REPEATS = 2
_SCAN_BLOCK = 1 << 12


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, drifts: Sequence[float] = DRIFTS,
                   epochs: float = EPOCHS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sizes`` (source, size): rank, source_size, target and drift.

    Sources rank by code point order with null last, and take the weights in turn.
    Together they get ``epochs`` times all words, by weight. A source stops at
    ``max_repeats`` times its own size, and what it leaves is shared again by weight among
    the others until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = dense_order_ids(totals.withColumn("absent", F.col("source").isNull()), ["absent", "source"], "rank")
    turn = F.pmod(F.col("rank"), F.lit(len(weights))).cast("int")
    table = stable(ranked.select("source", "rank", "source_size", F.array(*map(F.lit, weights))[turn].alias("weight"),
                                 F.array(*map(F.lit, drifts))[turn].alias("drift")))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    share, before = 0.0, -1.0
    while share != before:
        full = cap <= F.col("weight") * share
        state = table.agg(F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        total, taken, free = (float(v or 0) for v in state)
        before, share = share, max(share, (epochs * total - taken) / free) if free else share
    return table.select("source", "rank", "source_size", "drift",
                        F.least(cap, F.col("weight") * F.lit(share)).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, drifts: Sequence[float] = DRIFTS, epochs: float = EPOCHS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The training order: one row per use of a document, sorted by ``position`` (0 to 1).

    Columns: the id, source, size (words), source_size, target (its source's), copy
    (0, 1, ...), taken (words used; the last document of a source may be cut so that the
    target is met exactly) and position. Every document has at least its row for copy 0,
    with taken 0 and a null position when the mix does not reach it. Texts without words
    and null texts have size 0. Repeated rows count as separate documents, and other
    columns are ignored. The order depends only on ids and sizes, so reruns agree.
    """
    sized = stable(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))
    targets = source_targets(sized, weights, drifts, epochs, max_repeats)
    order = sized.withColumn("shuffled", F.xxhash64(F.col("id").cast("string"), F.lit("mix")))
    numbered = dense_order_ids(order, ["source", "shuffled", "id", "size"], "seq")
    keyed = numbered.withColumn("key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))
    scanned = prefix_scan(keyed, ["key"], "seq", sums={"upto": "size"}, block=_SCAN_BLOCK)
    joined = scanned.join(targets.withColumnRenamed("source", "known"), F.col("source").eqNullSafe(F.col("known")))
    copies = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    goal = F.round("target").cast("bigint")
    offset = F.col("copy") * F.col("source_size") + F.col("upto") - F.col("size")
    used = joined.withColumn("copy", copies).withColumn(
        "taken", F.greatest(F.lit(0), F.least(F.col("size"), goal - offset)).cast("bigint"))
    used = used.where((F.col("copy") == 0) | (F.col("taken") > 0)).withColumn(
        "position", F.when(F.col("taken") > 0, due(offset / F.col("target"), F.col("drift"))))
    return (used.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                        F.col("copy").cast("int").alias("copy"), "taken", "position")
            .orderBy("position", id_col, "copy"))


def due(demand: Column, drift: Column) -> Column:
    """The moment t at which a source has delivered the share ``demand`` of its words.

    The source's weight runs as 1 + drift - 2 * drift * t, whose integral from 0 to t is
    (1 + drift) * t - drift * t * t. This inverts it on [0, 1].
    """
    rise = 1 + drift
    root = F.sqrt(F.greatest(F.lit(0.0), rise * rise - 4 * drift * demand))
    return F.least(F.lit(1.0), 2 * demand / (rise + root))
