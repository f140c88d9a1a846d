"""How strong a deck is once its pilots and their opponents are allowed for.

A seat's score is its player's value plus its deck's value, and it wins its game with
chance exp(score) / sum of exp(score) over the table. The values maximise the log
likelihood of all results minus half their summed squares, so a rarely seen name stays
near 0. Values, gradients and the search history are columns of one table with a row per
name, so any number of names fits; only dot products of those columns reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchstats.operators.prediction import BROADCAST_ROWS
from matchstats.session import fresh_folder

# Earlier steps from which the search learns how the slope bends.
HISTORY = 10


def _per_name(seats: DataFrame, *sums: Column) -> DataFrame:
    """Sums over the seats of each player and of each deck; seats without a deck count for their player only."""
    return seats.withColumn("id", F.explode(F.array("player", "deck"))).where("id IS NOT NULL").groupBy("id").agg(*sums)


def _numbered(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, set[str]]:
    """Seats (game, player, deck, won) with numbers for names, the names (kind, name, id), and the kinds with few names.

    Every step of the search moves the seats, and numbers are much smaller than names.
    """
    seats = _written(outcomes.where("finished").select("game_key", "player_name", "deck_name", F.col("won").cast("double").alias("won")))
    games = _written(seats.select("game_key").distinct().withColumn("game", F.monotonically_increasing_id()))
    kinds = [F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_name").alias("name")) for kind in ("player", "deck")]
    names = _written(seats.select(F.inline(F.array(*kinds))).where("name IS NOT NULL").distinct()
                     .withColumn("id", F.monotonically_increasing_id()))
    few = {row["kind"] for row in names.groupBy("kind").count().collect() if row["count"] <= BROADCAST_ROWS}
    seats = seats.join(games, "game_key")
    for kind in ("player", "deck"):
        side = names.where(F.col("kind") == kind).select(F.col("name").alias(f"{kind}_name"), F.col("id").alias(kind))
        seats = seats.join(F.broadcast(side) if kind in few else side, f"{kind}_name", "left")
    return _written(seats.select("game", "player", "deck", "won").repartition("game")), names, few


def _surplus(seats: DataFrame, values: DataFrame, few: set[str]) -> DataFrame:
    """Wins above the expected ones of each name, given every name's ``value``."""
    scored = seats
    for kind in ("player", "deck"):
        side = values.where(F.col("kind") == kind).select(F.col("id").alias(kind), F.col("value").alias(f"_{kind}"))
        scored = scored.join(F.broadcast(side) if kind in few else side, kind, "left")
    table = Window.partitionBy("game")
    scored = scored.select("game", "player", "deck", "won", (F.col("_player") + F.coalesce("_deck", F.lit(0.0))).alias("_score"))
    scored = scored.withColumn("_weight", F.exp(F.col("_score") - F.max("_score").over(table)))
    chance = F.col("_weight") / F.sum("_weight").over(table)
    return _per_name(scored.withColumn("_surplus", F.col("won") - chance), F.sum("_surplus").alias("surplus"))


def _direction(dots: np.ndarray, past: int) -> np.ndarray:
    """Weights of the search's columns in the next step (limited-memory BFGS on their dot products).

    The columns are the ``past`` last steps, newest first, then the fall of the gradient
    along each, then the gradient.
    """
    weights = np.zeros(2 * past + 1)
    weights[-1] = 1.0
    bend = [dots[i, past + i] for i in range(past)]
    back = np.zeros(past)
    for i in range(past):
        back[i] = dots[i] @ weights / bend[i]
        weights[past + i] -= back[i]
    if past:
        weights *= bend[0] / dots[past, past]
    for i in reversed(range(past)):
        weights[i] += back[i] - dots[past + i] @ weights / bend[i]
    return weights


def deck_strength(outcomes: DataFrame, tolerance: float = 0.009, max_steps: int = 500) -> DataFrame:
    """Seats, wins and strength of each deck name over finished games; 0 is average.

    Because of the squared penalty, no value is farther from the exact maximum than the
    length of the gradient. The search ends when that is at most ``tolerance``, and raises
    an error if ``max_steps`` do not get there.
    """
    seats, names, few = _numbered(outcomes)
    even = seats.withColumn("_p", 1 / F.count(F.lit(1)).over(Window.partitionBy("game")))
    # Each value is searched in units of its own certainty, so busy and rare names move alike.
    counted = _written(_per_name(even, F.count(F.lit(1)).alias("seats"), F.sum("won").cast("bigint").alias("wins"),
                                 F.sqrt(1 + F.sum(F.col("_p") * (1 - F.col("_p")))).alias("unit"), F.sum(F.col("won") - F.col("_p")).alias("surplus"))
                       .join(names, "id"))
    state = counted.select("kind", "id", "unit", F.lit(0.0).alias("value"), (F.col("surplus") / F.col("unit")).alias("g"))
    steps, length = [], 1.0
    gradient, dots = _measure(state, np.zeros((0, 0)), steps)
    for number in range(max_steps):
        if gradient <= tolerance:
            return (counted.where("kind = 'deck'").join(state.select("id", "value"), "id")
                    .select(F.col("name").alias("deck_name"), "seats", "wins", F.col("value").alias("strength")))
        past = len(steps)
        weights = _direction(dots, past)
        step = F.expr(" + ".join(f"({w * length:.17e}D) * {c}" for c, w in zip(_columns(steps), weights, strict=True)))
        moved = state.withColumn("_step", step).withColumn("value", F.expr("value + _step / unit")).withColumnRenamed("g", "_old")
        kept = min(past, HISTORY - 1)
        slope = (F.col("surplus") - F.col("value")) / F.col("unit")
        # The history only guides the next step, so single precision will do for it.
        new = _written(moved.join(_surplus(seats, moved, few), "id").select(
            "kind", "id", "unit", "value", slope.alias("g"),
            F.col("_step").cast("float").alias(f"s{number}"), (F.col("_old") - slope).cast("float").alias(f"y{number}"), *_columns(steps[:kept])[:-1]))
        older = [*range(kept), *range(past, past + kept)]
        new_gradient, new_dots = _measure(new, dots[np.ix_(older, older)], [number, *steps[:kept]])
        # The slope along the step was s.(g + y) and is now s.g: well below 0, it went too far.
        after, bend = new_dots[0, -1], new_dots[0, kept + 1]
        if after < -0.9 * (after + bend):
            length /= 2
            continue
        state, steps, length, gradient, dots = new, [number, *steps[:kept]], 1.0, new_gradient, new_dots
    raise RuntimeError(f"strengths are still up to {gradient} from the maximum after {max_steps} steps")


def _written(df: DataFrame) -> DataFrame:
    """The rows, stored in a new folder of the shared scratch area.

    A checkpoint would hand down what the optimizer inferred about its columns; over many
    steps that grows until planning takes longer than the work.
    """
    folder = fresh_folder(df.sparkSession, "strengths")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _columns(steps: list[int]) -> list[str]:
    return [f"{c}{number}" for c in "sy" for number in steps] + ["g"]


def _measure(state: DataFrame, known: np.ndarray, steps: list[int]) -> tuple[float, np.ndarray]:
    """Length of the gradient, and dot products of the search's columns.

    ``known`` holds the products among the older steps, so only those with the newest step
    and the gradient are summed.
    """
    columns, past = _columns(steps), len(steps)
    dots = np.zeros((len(columns), len(columns)))
    older = [*range(1, past), *range(past + 1, 2 * past)]
    dots[np.ix_(older, older)] = known
    pairs = [(i, j) for i in range(len(columns)) if i not in older for j in range(len(columns)) if j in older or j <= i]
    row = state.agg(F.expr("sqrt(sum(g * unit * g * unit))"),
                    *[F.expr(f"sum(double({columns[i]}) * {columns[j]})") for i, j in pairs]).first()
    for (i, j), value in zip(pairs, row[1:], strict=True):
        dots[i, j] = dots[j, i] = value or 0.0
    return row[0] or 0.0, dots
