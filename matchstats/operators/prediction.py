"""Chance of each seat winning a game, learned from earlier results.

Model: a seat's strength is the product of three factors, each the ratio of wins to
expected wins (1 / table size per game) shrunk toward 1 with ``prior`` pseudo-games:
the player's, the deck's (by deck name) and the turn position's at that table size.
Within a game the probabilities are the strengths divided by their sum, so they sum
to 1 and a seat with no history gets the table average.

Fitting is a few aggregations over the training seats; with ``rounds`` > 1 each factor
is refitted against the expected wins the other factors predict (backfitting), which
keeps a strong player's wins from being credited to the deck or seat they used.
Prediction joins the factors to each held-out seat and normalizes per game, so no
step holds more than one game's seats together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchstats.session import stable

# Factor tables up to this many rows (a few megabytes) are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 100_000
FACTORS = {"player": ["player_name"], "deck": ["deck_name"], "position": ["pod_size", "order_position"]}


def _stored(factor: DataFrame) -> DataFrame:
    """The factor table, stored, and marked for broadcast if it is small.

    Turn positions have very few distinct values, so a shuffle on them would put most
    seats in a few tasks.
    """
    table = stable(factor)
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def _apply(seats: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    """Add ``_score`` (product of the known factors, 1.0 where unknown) and ``p_win``."""
    scored = seats
    for name, keys in FACTORS.items():
        scored = scored.join(factors[name], keys, "left").withColumn(
            f"_f_{name}", F.coalesce(F.col(f"_r_{name}"), F.lit(1.0))).drop(f"_r_{name}")
    score = F.col("_f_player") * F.col("_f_deck") * F.col("_f_position")
    total = F.sum("_score").over(Window.partitionBy("game_key"))
    return scored.withColumn("_score", score).withColumn("p_win", F.col("_score") / total)


def fit(train: DataFrame, prior: float = 3.0, rounds: int = 1) -> dict[str, DataFrame]:
    """Factor tables fitted on training seats (game_key, player_name, deck_name, pod_size,
    order_position, won)."""
    seats = train.select("game_key", "player_name", "deck_name", "pod_size", "order_position",
                         F.col("won").cast("double").alias("_w"))
    factors = {name: seats.select(*keys).distinct().withColumn(f"_r_{name}", F.lit(1.0)).where(F.lit(False))
               for name, keys in FACTORS.items()}
    for _ in range(rounds):
        for name, keys in FACTORS.items():
            scored = _apply(seats, factors)
            # Expected wins of this factor's level if it had strength 1, given the others.
            own = F.col(f"_f_{name}")
            expected = (F.col("p_win") / own) * (1.0 / (1.0 + F.col("p_win") * (1.0 / own - 1.0)))
            fitted = (scored.where(F.col(keys[0]).isNotNull())
                      .groupBy(*keys).agg(F.sum("_w").alias("_wins"), F.sum(expected).alias("_exp"))
                      .select(*keys, ((F.col("_wins") + prior) / (F.col("_exp") + prior)).alias(f"_r_{name}")))
            # Each refit reads the others' latest tables; checkpointing the small factor
            # table keeps the plan from nesting all earlier rounds.
            factors[name] = _stored(fitted)
    return factors


def win_probability(outcomes: DataFrame, pods: DataFrame, cutoff: str = "2026-01-01",
                    prior: float = 3.0, rounds: int = 1) -> DataFrame:
    """p_win of every seat of finished games on or after ``cutoff``, learned from those before."""
    finished = stable(outcomes.where(F.col("finished")).join(pods.select("game_key", "pod_size"), "game_key").select(
        "game_key", "game_date", "entry_idx", "player_name", "deck_name", "pod_size", "order_position", "won"))
    train = finished.where(F.col("game_date") < F.lit(cutoff).cast("date"))
    held_out = finished.where(F.col("game_date") >= F.lit(cutoff).cast("date"))
    factors = fit(train, prior, rounds)
    return _apply(held_out, factors).select("game_key", "entry_idx", "player_name", "p_win")
