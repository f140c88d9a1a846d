"""Jobs over groups of players: pods, head-to-heads, deck match-ups and playgroups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.operators import pods as ops
from matchstats.plans.league import League


def pod_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Wins, games and rate of each player in each exact group of players."""
    return League(spark, root).pod_rates


def matchups(spark: SparkSession, root: str) -> DataFrame:
    """Head-to-head record of each player against each opponent: shared games and wins, shared pods and pods won."""
    return ops.matchups(League(spark, root).pod_rates)


def player_report(spark: SparkSession, root: str, wanted: list[str] | DataFrame | None = None) -> DataFrame:
    """Statistics-screen lines of the wanted players (every seated player by default)."""
    league = League(spark, root)
    rates = league.pod_rates
    if wanted is None:
        wanted_df = league.accepted.select("player_name")
    elif isinstance(wanted, DataFrame):
        wanted_df = wanted.select(wanted.columns[0]).toDF("player_name")
    else:
        wanted_df = spark.createDataFrame([(n,) for n in dict.fromkeys(wanted)], "player_name string")
    return ops.player_report(rates, ops.matchups(rates), wanted_df)


def win_rate_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Does turn order matter: win rate by table size and turn position over finished games."""
    league = League(spark, root)
    return ops.win_rate_by_position(league.outcomes, league.pods)


def deck_matchups(spark: SparkSession, root: str) -> DataFrame:
    """How each deck name fares against each other deck name it met in finished games (mirror pairs included)."""
    return ops.deck_matchups(League(spark, root).outcomes)


def opponent_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct opponents per player (counted exactly, which meets any error bound)."""
    return ops.opponent_counts(League(spark, root).pod_rates)


def distinct_players_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active players per month (counted exactly, which meets any error bound)."""
    return ops.distinct_players_by_month(League(spark, root).accepted)


def playgroups(spark: SparkSession, root: str) -> DataFrame:
    """Separate playgroups: each player's connected component of shared games, named by its smallest player name."""
    return ops.playgroups(League(spark, root).accepted)


def top_damage_dealers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Players who dealt at least 1% of all damage cells (exact counts)."""
    from matchstats.operators.ledger import top_damage_dealers

    return top_damage_dealers(League(spark, root).cells)


def favorite_pods(spark: SparkSession, root: str) -> DataFrame:
    """Each player's most played exact group of players, with games and wins there."""
    rates = League(spark, root).pod_rates
    pick = F.min(F.struct((-F.col("games")).alias("k"), F.array_join("pod", " ").alias("t"), "pod", "wins"))
    return (rates.groupBy("player_name").agg(pick.alias("p"))
            .select("player_name", F.col("p.pod").alias("pod"), (-F.col("p.k")).alias("games"),
                    F.col("p.wins").alias("wins")))


def win_probability(spark: SparkSession, root: str) -> DataFrame:
    """Each seat's chance of winning games played from 2026 on, learned from earlier results."""
    from matchstats.operators.prediction import win_probability as predict

    league = League(spark, root)
    return predict(league.outcomes, league.pods)


def deck_strength(spark: SparkSession, root: str) -> DataFrame:
    """Strong deck or strong pilot: each deck's strength after allowing for who played it and against whom."""
    from matchstats.operators.strength import deck_strength as strength

    return strength(League(spark, root).outcomes)


def deck_win_rate_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Does a deck win more from some seats: win rate by deck name, table size and position."""
    league = League(spark, root)
    return ops.deck_win_rate_by_position(league.outcomes, league.pods)


def rivalries(spark: SparkSession, root: str, min_games: int = 5) -> DataFrame:
    """Pairs of players with at least ``min_games`` shared games and both head-to-head records."""
    return ops.rivalries(ops.matchups(League(spark, root).pod_rates), min_games)
