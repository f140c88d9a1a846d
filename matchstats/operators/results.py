"""Results: who won each game, the end-of-game form, and reports over results.

Every per-game step keys on game_key, so the seat, finish and form tables meet in
sort-merge joins on one key; re-sent rows are collapsed by partial aggregation
before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchstats.functions.names import strip_space, utc_date
from matchstats.functions.vocab import RESULT_STYLE, WIN_CONDITIONS, WIN_DETAILS, in_vocabulary

_SEAT_COLS = ["game_id", "game_key", "entry_idx", "player_name", "deck_name", "order_position"]


def latest_finishes(finishes: DataFrame) -> DataFrame:
    """One finish place per (game_key, entry_idx): the latest entry, then the smallest place.

    A null place loses every tie against a typed one.
    """
    place_key = F.coalesce(-F.col("finish_place").cast("long"), F.lit(-(1 << 62)))
    best = F.max(F.struct(F.col("entered_at").alias("t"), place_key.alias("k"),
                          F.col("finish_place").alias("p")))
    return (finishes.groupBy("game_key", "entry_idx").agg(best.alias("b"))
            .select("game_key", "entry_idx", F.col("b.p").alias("finish_place")))


def placed_seats(seats: DataFrame, finishes: DataFrame) -> DataFrame:
    """Accepted seats with their finish place (null when none was typed)."""
    return seats.join(latest_finishes(finishes), ["game_key", "entry_idx"], "left")


def pick_winners(placed: DataFrame) -> DataFrame:
    """One row per game with a seat placed first: that seat, or the last entered among ties.

    Keeps the seat's columns (game_id among them when the seats carry one).
    """
    carried = [c for c in placed.columns if c not in ("game_key", "entry_idx", "finish_place")]
    firsts = placed.where(F.col("finish_place") == 1)
    best = F.max(F.struct("entry_idx", *carried))
    out = firsts.groupBy("game_key").agg(best.alias("w"))
    cols = [c for c in _SEAT_COLS if c in placed.columns]
    return out.select(*[F.col("game_key") if c == "game_key" else F.col(f"w.{c}").alias(c) for c in cols])


def latest_game_ends(game_ends: DataFrame) -> DataFrame:
    """One end-of-game form per game: the latest save, then the greatest win_con (nulls lowest)."""
    best = F.max(F.struct(F.col("ended_at").alias("t"), F.col("win_con").alias("wc"),
                          F.col("win_details").alias("wd"), F.col("turns").alias("n"),
                          F.col("ended_on").alias("d")))
    return (game_ends.groupBy("game_key").agg(best.alias("b"))
            .select("game_key", F.col("b.n").alias("turns"),
                    F.coalesce(F.col("b.d"), utc_date(F.col("b.t"))).alias("date"),
                    strip_space(F.col("b.wc")).alias("win_con"),
                    strip_space(F.col("b.wd")).alias("win_details")))


def record_results(winners: DataFrame, game_ends: DataFrame) -> DataFrame:
    """One result row per won game: the winning seat joined with its end-of-game form."""
    forms = latest_game_ends(game_ends)
    return (winners.join(forms, "game_key", "left")
            .select("game_id", "game_key", F.col("player_name").alias("winner"), "deck_name",
                    F.col("order_position").alias("position"), F.lit(RESULT_STYLE).alias("style"),
                    "turns", "date", "win_con", "win_details"))


def classify_results(results: DataFrame) -> DataFrame:
    """Each result with flags for a known win condition and a known win detail."""
    return results.select(
        "game_id", "win_con", in_vocabulary("win_con", WIN_CONDITIONS).alias("win_con_known"),
        "win_details", in_vocabulary("win_details", WIN_DETAILS).alias("win_details_known"))


def win_conditions_by_player(results: DataFrame) -> DataFrame:
    """Results per winner and win condition, unknown conditions grouped as 'OTHER'."""
    condition = F.when(in_vocabulary("win_con", WIN_CONDITIONS), F.upper("win_con")).otherwise(F.lit("OTHER"))
    return results.groupBy("winner", condition.alias("condition")).agg(F.count(F.lit(1)).alias("results"))


def name_lists(results: DataFrame) -> DataFrame:
    """Per result date, the winners one per line in game order, as the statistics screen prints them.

    The text of a day is built from that day's results only, so it grows with the day,
    not with the league.
    """
    ordered = F.array_sort(F.collect_list(F.struct("game_id", "winner")))
    text = F.array_join(F.transform(ordered, lambda r: F.concat(r["winner"], F.lit("\n"))), "")
    return results.groupBy("date").agg(text.alias("winners"), F.count(F.lit(1)).alias("results"))


def unfinished_games(game_ids: DataFrame, placed: DataFrame, winners: DataFrame) -> DataFrame:
    """Accepted games without a result, with whether any place was typed."""
    games = placed.groupBy("game_key").agg(F.max(F.col("finish_place").isNotNull()).alias("has_places"))
    return (games.join(winners.select("game_key"), "game_key", "left_anti")
            .join(game_ids.select("game_key", "game_id"), "game_key")
            .select("game_id", "game_key", "has_places"))


def tied_games(placed: DataFrame, winners: DataFrame) -> DataFrame:
    """Games whose result had two or more seats in first place."""
    ties = (placed.where(F.col("finish_place") == 1).groupBy("game_key")
            .agg(F.count(F.lit(1)).cast("int").alias("tied")).where(F.col("tied") >= 2))
    return ties.join(winners.select("game_key", F.col("player_name").alias("winner")), "game_key")


def pod_sizes(seats: DataFrame, winners: DataFrame) -> DataFrame:
    """Games and finished games per table size."""
    games = seats.groupBy("game_key").agg(F.count(F.lit(1)).cast("int").alias("pod_size"))
    flagged = games.join(winners.select("game_key", F.lit(1).alias("_won")), "game_key", "left")
    return flagged.groupBy("pod_size").agg(F.count(F.lit(1)).alias("games"),
                                            F.count("_won").alias("finished"))


def longest_games(results: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` results with the most turns; ties to the smaller game id.

    Spark plans ``orderBy`` + ``limit`` as a per-partition top-k followed by a merge of
    at most ``top`` rows per partition, so no full sort happens.
    """
    best = (results.where(F.col("turns").isNotNull())
            .orderBy(F.col("turns").desc(), F.col("game_id").asc()).limit(top))
    rank = F.row_number().over(Window.orderBy(F.col("turns").desc(), F.col("game_id").asc()))
    return best.select(rank.alias("rank"), "game_id", "winner", "turns")


def turn_count_check(results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Saved turn count against the turn log: last round reached and turns logged."""
    last = (rounds.groupBy("game_key")
            .agg(F.max(F.struct("turn_seq", "round")).alias("m"), F.count(F.lit(1)).alias("n"))
            .select("game_key", F.col("m.round").alias("last_round"), F.col("n").cast("int").alias("logged_turns")))
    joined = results.select("game_key", F.col("turns").alias("declared_turns")).join(last, "game_key", "left")
    return joined.select(
        "game_key", "declared_turns", "last_round",
        F.coalesce("logged_turns", F.lit(0)).alias("logged_turns"),
        F.coalesce(F.col("declared_turns") == F.col("last_round"), F.lit(False)).alias("matches"))
