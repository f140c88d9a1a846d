"""Order-dependent building blocks that stay distributed at any size.

* ``dense_order_ids`` numbers rows 0, 1, 2, ... in a global sort order without a
  single-partition window: rows are range-partitioned, numbered inside each
  partition, and shifted by the running total of the partitions before them (a table
  with one row per partition, so its broadcast is bounded by the partition count).
* ``prefix_scan`` computes running sums and "last non-null so far" values per key.
  A key whose sequence is very long (one game holding a large share of all turns) is
  cut into blocks of ``block`` consecutive sequence numbers: block totals are scanned
  first, then each block is scanned on its own with the carry from the blocks before
  it, so no task ever holds a whole key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchstats.session import stable

# Sequence numbers per block in prefix scans.
SCAN_BLOCK = 1024
# monotonically_increasing_id keeps the row number within a partition in its low 33 bits.
_ROW_BITS = 33


def dense_order_ids(df: DataFrame, order_cols: Sequence[str], out: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out`` (bigint): 0 for the first row in ``order_cols`` order, then consecutive.

    The order columns must identify a row. The numbered rows are checkpointed, so the
    per-partition counts and the rows always agree, even after an executor is lost.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_mono", F.monotonically_increasing_id()))
    numbered = stable(numbered)
    part = F.shiftright(F.col("_mono"), _ROW_BITS)
    local = F.col("_mono").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (numbered.withColumn("_part", part).withColumn("_local", local)
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_mono", "_part", "_local", "_offset"))


def prefix_scan(df: DataFrame, keys: Sequence[str], seq: str,
                sums: Mapping[str, Column | str] | None = None,
                lasts: Mapping[str, Column | str] | None = None,
                block: int = SCAN_BLOCK,
                steps: Sequence[Mapping[str, tuple[str, Column]]] | None = None) -> DataFrame:
    """Add running aggregates over rows of the same ``keys`` ordered by ``seq``.

    ``sums``: output name -> value; the output is the sum of the value over rows with
    sequence up to and including this row's (nulls count 0).
    ``lasts``: output name -> value; the output is the value of the row with the largest
    sequence up to and including this one whose value is not null (null when none).
    ``steps``: further scans run after those, in order, as mappings of output name to
    ``("sum" | "last", value)``; a step's values may use the outputs of earlier steps.
    All steps share one exchange on (keys, block). Rows must be unique per keys + seq,
    and keys must not be null (callers filter null keys first).

    Each step reads its partitioned input twice (rows and block totals).
    """
    first = {n: ("sum", v) for n, v in (sums or {}).items()}
    first.update({n: ("last", v) for n, v in (lasts or {}).items()})
    all_steps = ([first] if first else []) + [dict(s) for s in (steps or [])]
    keys = list(keys)
    base = df.withColumn("_blk", F.floor(F.col(seq) / F.lit(block))).repartition(*keys, "_blk")
    for step in all_steps:
        base = _scan_step(base, keys, seq, step)
    return base.drop("_blk")


def _scan_step(base: DataFrame, keys: list[str], seq: str, step: Mapping[str, tuple[str, Column]]) -> DataFrame:
    sums = [n for n, (kind, _) in step.items() if kind == "sum"]
    lasts = [n for n, (kind, _) in step.items() if kind == "last"]
    staged = base.select("*", *[(F.col(v) if isinstance(v, str) else v).alias(f"_v_{n}")
                                for n, (_, v) in step.items()])
    # Running values inside each block first: the window leaves rows sorted by
    # (keys, block, seq), which the join with the block carries below reuses.
    upto = Window.partitionBy(*keys, "_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(
        "*", *[F.sum(f"_v_{n}").over(upto).alias(f"_ls_{n}") for n in sums],
        *[F.last(f"_v_{n}", ignorenulls=True).over(upto).alias(f"_ll_{n}") for n in lasts])
    block_aggs = [F.sum(F.col(f"_v_{n}")).alias(f"_bs_{n}") for n in sums]
    block_aggs += [F.max(F.when(F.col(f"_v_{n}").isNotNull(),
                                F.struct(F.col(seq).alias("s"), F.col(f"_v_{n}").alias("v"))))["v"]
                   .alias(f"_bl_{n}") for n in lasts]
    blocks = staged.groupBy(*keys, "_blk").agg(*block_aggs)
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = blocks.select(
        *keys, "_blk",
        *[F.coalesce(F.sum(f"_bs_{n}").over(earlier), F.lit(0)).alias(f"_cs_{n}") for n in sums],
        *[F.last(f"_bl_{n}", ignorenulls=True).over(earlier).alias(f"_cl_{n}") for n in lasts])
    joined = local.join(carries, [*keys, "_blk"])
    out_cols = [(F.col(f"_cs_{n}") + F.coalesce(F.col(f"_ls_{n}"), F.lit(0))).alias(n) for n in sums]
    out_cols += [F.coalesce(F.col(f"_ll_{n}"), F.col(f"_cl_{n}")).alias(n) for n in lasts]
    kept = [c for c in base.columns if c not in step]
    return joined.select(*kept, *out_cols)
