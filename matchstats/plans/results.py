"""Jobs of the end-of-game screen and the reports built on results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.operators import ledger
from matchstats.operators import results as ops
from matchstats.plans.league import League
from matchstats.sources.store import job_store

# Tables that carry per-game data besides the roster, in report order.
TURN_TABLES = ["damage", "turn_marks", "life_overrides", "finishes", "game_ends"]


def pick_winners(spark: SparkSession, root: str) -> DataFrame:
    """The winning seat of each game with a first place (last entered wins a tie)."""
    return League(spark, root).winners


def record_results(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One result per won game: the winner joined with the end-of-game form, stored as ``results``.

    Games with finish places in this data are replaced, so no game gets two results and
    a withdrawn win goes.
    """
    league = League(spark, root)
    return job_store(spark, store_root).replace_keys("results", league.results, league.table("finishes"), "game_key")


def list_winners(spark: SparkSession, root: str) -> DataFrame:
    """Winner of every recorded result."""
    return League(spark, root).results.select("game_id", "winner")


def winner_turns(spark: SparkSession, root: str) -> DataFrame:
    """Winner and saved game length of every recorded result."""
    return League(spark, root).results.select("game_id", "winner", "turns")


def classify_results(spark: SparkSession, root: str) -> DataFrame:
    """Each result flagged as inside or outside the win-condition and detail vocabularies."""
    return ops.classify_results(League(spark, root).results)


def win_conditions_by_player(spark: SparkSession, root: str) -> DataFrame:
    """How each player wins: results per winner and known win condition ('OTHER' for the rest)."""
    return ops.win_conditions_by_player(League(spark, root).results)


def name_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the winners one per line, as the statistics screen prints them."""
    return ops.name_lists(League(spark, root).results)


def unfinished_games(spark: SparkSession, root: str) -> DataFrame:
    """Registered games without a result, and whether any finish place was typed for them."""
    league = League(spark, root)
    return ops.unfinished_games(league.game_ids, league.placed, league.firsts)


def tied_games(spark: SparkSession, root: str) -> DataFrame:
    """Results with several seats placed first, with the winner the tie rule picked."""
    league = League(spark, root)
    return ops.tied_games(league.placed, league.firsts)


def pod_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Games played and finished at each table size."""
    league = League(spark, root)
    return ops.pod_sizes(league.accepted, league.firsts)


def longest_games(spark: SparkSession, root: str) -> DataFrame:
    """The 100 results with the most turns."""
    return ops.longest_games(League(spark, root).results)


def turn_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Saved turn counts against the logged rounds and turns."""
    league = League(spark, root)
    return ops.turn_count_check(league.results, ledger.round_numbers(league.marks))


def turns_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of game length per table size (rank error <= n / 10000)."""
    league = League(spark, root)
    sized = (league.results.where(F.col("turns").isNotNull())
             .join(league.pods.select("game_key", "pod_size"), "game_key"))
    q = F.percentile_approx("turns", [0.5, 0.9], 10000)
    return (sized.groupBy("pod_size").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("pod_size", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def orphan_turn_data(spark: SparkSession, root: str) -> DataFrame:
    """Per table, game keys with rows there but no accepted roster game."""
    league = League(spark, root)
    accepted = league.accepted.select("game_key").distinct()
    out = None
    for name in TURN_TABLES:
        counts = (league.table(name).groupBy("game_key").agg(F.count(F.lit(1)).alias("rows"))
                  .join(accepted, "game_key", "left_anti")
                  .select(F.lit(name).alias("source_table"), "game_key", "rows"))
        out = counts if out is None else out.unionByName(counts)
    return out
