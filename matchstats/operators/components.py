"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.session import stable


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (id, component) for every node of ``edges`` (a, b): the smallest id it is linked to.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to
    its larger neighbours, then to its smaller ones. Long chains shrink by a constant
    factor per round, and no node's neighbours are ever gathered in one row.
    """
    current = stable(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        far = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        lowest = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(lowest, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).where("a <> b")
        current = stable(near.union(lowest.select("a", "m")).distinct())
        new = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
