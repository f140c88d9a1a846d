"""Packed placement maps of the older tracker: ``A:1,B:4,``, ``A:1,B:4`` and ``{A: 1, B: 4}``.

A map is tokenized with built-in array functions (no per-row Python): braces are
deleted, the text is split on commas, pieces are stripped and empty ones dropped;
a token's ordinal is its 1-based place among the rest and it splits at its first
colon into ``left`` and ``right``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchstats.functions.names import parse_integer, strip_space


def tokens(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """One row per token of ``column``: the ``keep`` columns, ordinal, left and right."""
    pieces = F.transform(F.split(F.regexp_replace(F.col(column), r"[{}]", ""), ","), lambda p: strip_space(p))
    kept = F.filter(pieces, lambda p: p != "")
    exploded = df.select(*keep, F.posexplode(kept).alias("_pos", "_tok"))
    colon = F.locate(":", F.col("_tok"))
    left = F.when(colon > 0, F.substr(F.col("_tok"), F.lit(1), colon - 1)).otherwise(F.col("_tok"))
    right = F.when(colon > 0, F.substr(F.col("_tok"), colon + 1))
    return exploded.select(*keep, (F.col("_pos") + 1).alias("ordinal"),
                           strip_space(left).alias("left"), strip_space(right).alias("right"))


def _is_integer(c: Column) -> Column:
    return parse_integer(c).isNotNull()


def order_names(legacy: DataFrame) -> DataFrame:
    """Names and positions of order_map tokens: the name is the side that is not an integer."""
    toks = tokens(legacy.where(F.col("order_map").isNotNull()), "order_map", ["game_key"])
    left_is_pos = _is_integer(F.col("left")) & ~_is_integer(F.col("right"))
    return toks.select(
        "game_key", "ordinal",
        F.when(left_is_pos, F.col("right")).otherwise(F.col("left")).alias("name"),
        F.when(left_is_pos, parse_integer(F.col("left"))).otherwise(parse_integer(F.col("right"))).alias("position"))


def placement_by_player(legacy: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """For each (game, looked-up name): the whole first finish token whose left side matches."""
    lookups = order_names(legacy).select("game_key", F.col("name").alias("lookup"))
    if extra:
        names = F.array(*[F.lit(n) for n in dict.fromkeys(extra)])
        lookups = lookups.unionByName(legacy.select("game_key", F.explode(names).alias("lookup")))
    lookups = lookups.distinct()
    finish = tokens(legacy, "finish_map", ["game_key"])
    first = (finish.groupBy("game_key", F.col("left").alias("lookup"))
             .agg(F.min(F.struct("ordinal", F.concat_ws(":", "left", "right").alias("t"))).alias("f")))
    return (lookups.join(first, ["game_key", "lookup"], "left")
            .select("game_key", "lookup", F.col("f.t").alias("token")))


def player_by_placement(legacy: DataFrame) -> DataFrame:
    """For each game and place 1..(number of tokens): the first player holding that place."""
    finish = tokens(legacy, "finish_map", ["game_key"])
    counts = finish.groupBy("game_key").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    places = counts.select("game_key", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("place"))
    holders = (finish.withColumn("place", parse_integer(F.col("right"))).where(F.col("place").isNotNull())
               .groupBy("game_key", "place").agg(F.min(F.struct("ordinal", "left")).alias("h")))
    return (places.join(holders, ["game_key", "place"], "left")
            .select("game_key", "place", F.col("h.left").alias("player_name")))


def align_placements(legacy: DataFrame) -> DataFrame:
    """Seats of legacy games rebuilt from the finish, turn-order and deck maps."""
    finish = tokens(legacy, "finish_map", ["game_key"])
    decks = tokens(legacy.where(F.col("deck_map").isNotNull()), "deck_map", ["game_key"]).select(
        "game_key", "ordinal", F.col("left").alias("deck_name"))
    order = (order_names(legacy).groupBy("game_key", "name")
             .agg(F.min(F.struct("ordinal", "position")).alias("o"))
             .select("game_key", F.col("name").alias("player_name"), F.col("o.position").alias("position")))
    repeated = (finish.groupBy("game_key", "left").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
                .select("game_key").distinct())
    seats = (finish.join(repeated, "game_key", "left_anti")
             .select("game_key", "ordinal", F.col("left").alias("player_name"),
                     parse_integer(F.col("right")).alias("finish_place")))
    return (seats.join(decks, ["game_key", "ordinal"], "left").join(order, ["game_key", "player_name"], "left")
            .select("game_key", "ordinal", "player_name", "finish_place", "deck_name", "position"))


def load_legacy_results(aligned: DataFrame, legacy: DataFrame) -> DataFrame:
    """Winner of each legacy game: the last-listed seat in first place."""
    firsts = (aligned.where(F.col("finish_place") == 1).groupBy("game_key")
              .agg(F.max(F.struct("ordinal", "player_name", "deck_name", "position")).alias("w")))
    return (firsts.join(legacy.select("game_key", "played_on"), "game_key")
            .select("game_key", "played_on", F.col("w.player_name").alias("winner"),
                    F.col("w.deck_name").alias("deck_name"), F.col("w.position").alias("position")))


def pack_placements(placed: DataFrame) -> DataFrame:
    """``name:place,`` per seat in entry order, for games where every seat has a place."""
    token = F.concat(F.col("player_name"), F.lit(":"), F.col("finish_place").cast("string"), F.lit(","))
    games = placed.groupBy("game_key").agg(
        F.count(F.lit(1)).alias("_seats"), F.count("finish_place").alias("_placed"),
        F.array_sort(F.collect_list(F.struct("entry_idx", token.alias("t")))).alias("_tokens"))
    return (games.where(F.col("_seats") == F.col("_placed"))
            .select("game_key", F.array_join(F.col("_tokens.t"), "").alias("packed")))
