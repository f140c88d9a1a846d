"""Roster ingest: clean the registration form's rows, resolve re-uploads, reject broken games.

Shuffle plan of ``ingest``: one exchange on (game_key, entry_idx) with map-side partial
aggregation, so repeated uploads and exact copies collapse before they move; then one
exchange on game_key over distinct seats only, which feeds every per-game check
(windows partitioned by game_key, or by game_key plus another column, reuse it).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchstats.functions.names import normalize_name, normalize_optional, parse_integer, strip_space
from matchstats.operators.scans import dense_order_ids
from matchstats.session import stable

# Reasons a roster game is rejected, in the order they are tested.
REJECT_REASONS = ["conflict", "blank_player", "repeated_player", "bad_position"]


def normalize_rosters(rosters: DataFrame) -> DataFrame:
    """One cleaned row per raw row, repeats kept: normalized names and a numeric position."""
    return rosters.select(
        "game_key", "entry_idx", "submitted_at",
        normalize_name("player").alias("player_name"),
        normalize_optional("deck").alias("deck_name"),
        parse_integer("pos").alias("position"))


def latest_seats(rosters: DataFrame) -> DataFrame:
    """One row per (game_key, entry_idx): the seat as of its latest upload.

    ``conflict`` is true when the rows of that latest upload disagree after
    normalization (the same row uploaded twice, or spelled differently, is no conflict).
    """
    content = F.struct(normalize_name("player").alias("player_name"),
                       normalize_optional("deck").alias("deck_name"),
                       strip_space("pos").alias("pos_text"))
    newest = F.unix_micros("submitted_at")
    seats = rosters.groupBy("game_key", "entry_idx").agg(
        F.max(F.struct(newest.alias("t"), content.alias("c"))).alias("hi"),
        F.min(F.struct((-newest).alias("t"), content.alias("c"))).alias("lo"),
        F.max(F.struct(newest.alias("t"), F.col("game_date").alias("d"))).alias("day"))
    return seats.select(
        "game_key", "entry_idx",
        F.col("day.d").alias("game_date"),
        F.col("hi.c.player_name").alias("player_name"),
        F.col("hi.c.deck_name").alias("deck_name"),
        parse_integer(F.col("hi.c.pos_text")).alias("order_position"),
        (~F.col("hi.c").eqNullSafe(F.col("lo.c"))).alias("conflict"))


def judge_games(seats: DataFrame) -> DataFrame:
    """Add per-game ``reason`` (null when accepted), ``seats`` and the game's ``game_date``."""
    game = Window.partitionBy("game_key")
    same_player = Window.partitionBy("game_key", "player_name")
    # One exchange on game_key serves both windows (hash on game_key also clusters
    # every (game_key, player_name) group).
    flagged = (seats.repartition("game_key")
               .withColumn("_repeat", F.count(F.lit(1)).over(same_player) > 1)
               .withColumn("_c", F.max(F.col("conflict").cast("int")).over(game))
               .withColumn("_b", F.max((F.col("player_name") == "").cast("int")).over(game))
               .withColumn("_r", F.max(F.col("_repeat").cast("int")).over(game))
               .withColumn("_p", F.max(F.col("order_position").isNull().cast("int")).over(game))
               .withColumn("seats", F.count(F.lit(1)).over(game).cast("int"))
               .withColumn("game_date", F.max("game_date").over(game)))
    reason = (F.when(F.col("_c") == 1, F.lit("conflict"))
              .when(F.col("_b") == 1, F.lit("blank_player"))
              .when(F.col("_r") == 1, F.lit("repeated_player"))
              .when(F.col("_p") == 1, F.lit("bad_position")))
    return flagged.withColumn("reason", reason).drop("_repeat", "_c", "_b", "_r", "_p")


@dataclass
class Ingested:
    """Result of roster ingest: accepted seats and one row per rejected game."""

    accepted: DataFrame
    rejects: DataFrame


def ingest(rosters: DataFrame, once: bool = False) -> Ingested:
    """Accepted seats and rejected games of raw roster rows.

    ``once`` stores the judged seats, for jobs that read the results several times.
    """
    judged = judge_games(latest_seats(rosters))
    judged = stable(judged) if once else judged
    accepted = (judged.where(F.col("reason").isNull())
                .select("game_key", "game_date", "entry_idx", "player_name", "deck_name", "order_position"))
    rejects = (judged.where(F.col("reason").isNotNull())
               .groupBy("game_key").agg(F.max("reason").alias("reason"), F.max("seats").alias("seats")))
    return Ingested(accepted, rejects)


def game_ids(accepted: DataFrame) -> DataFrame:
    """Dense game ids, 0 for the first game by (game_date, game_key): game_key, game_date, game_id."""
    games = accepted.groupBy("game_key").agg(F.max("game_date").alias("game_date"))
    return dense_order_ids(games, ["game_date", "game_key"], "game_id")


def name_variants(rosters: DataFrame) -> DataFrame:
    """Per normalized player name: distinct raw spellings and raw rows (blank names left out)."""
    spelled = (rosters.select(normalize_name("player").alias("player_name"), "player")
               .where(F.col("player_name") != ""))
    per_spelling = spelled.groupBy("player_name", "player").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("rows"))
