"""Jobs of the turn screen: damage, life totals, rounds, active player and the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchstats.operators import ledger as ops
from matchstats.plans.league import League
from matchstats.sources.store import job_store


def dedupe_damage(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Damage cells with re-sent copies removed, stored as ``damage_cells``."""
    return job_store(spark, store_root).replace("damage_cells", League(spark, root).cells)


def damage_taken(spark: SparkSession, root: str) -> DataFrame:
    """Life lost per game, turn and target: the column sums of the turn screen's damage grid."""
    return League(spark, root).taken


def biggest_hits(spark: SparkSession, root: str) -> DataFrame:
    """The 100 largest single-turn totals taken by one player."""
    return ops.biggest_hits(League(spark, root).taken)


def life_totals(spark: SparkSession, root: str) -> DataFrame:
    """Life of every seated player after every turn of every accepted game."""
    return League(spark, root).life


def round_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The round counter at every logged turn."""
    return ops.round_numbers(League(spark, root).marks)


def active_player(spark: SparkSession, root: str) -> DataFrame:
    """The active player at every logged turn of accepted games."""
    league = League(spark, root)
    return ops.active_player(league.marks, league.accepted)


def turn_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One 'name life, name life' line per turn, in entry order."""
    league = League(spark, root)
    return ops.turn_summaries(league.life_spans, league.accepted)


def damage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Each turn's damage as the tracker's grid: a row per source seat, a cell per target seat."""
    league = League(spark, root)
    return ops.damage_matrix(league.seated_cells, league.accepted, league.lengths)


def damage_matrix_long(spark: SparkSession, root: str) -> DataFrame:
    """The damage grid back as one row per non-empty cell."""
    league = League(spark, root)
    matrix = ops.damage_matrix(league.seated_cells, league.accepted, league.lengths)
    return ops.damage_matrix_long(matrix, league.accepted)


def game_damage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Damage each seated player dealt and took over a whole game."""
    league = League(spark, root)
    return ops.game_damage_totals(league.cells, league.accepted)


def damage_between_players(spark: SparkSession, root: str) -> DataFrame:
    """Damage each player dealt to each other player over the games they shared."""
    return ops.damage_between_players(League(spark, root).seated_cells)


def build_turn_log(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Round, active player and every player's life after each turn, stored as ``turn_log``."""
    league = League(spark, root)
    return job_store(spark, store_root).replace_keys("turn_log", league.turn_log(), league.lengths, "game_key")


def comeback_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per player: finished games in which they were lowest in life at some turn, and how many they won."""
    league = League(spark, root)
    life = ops.life_totals(league.accepted, league.lengths, league.hits, league.overrides, with_block=True)
    return ops.comeback_rate(life, league.outcomes)


def turn_pace(spark: SparkSession, root: str) -> DataFrame:
    """Number, mean length and longest length of each player's turns, in seconds."""
    league = League(spark, root)
    return ops.turn_pace(ops.active_player(league.marks, league.accepted), league.table("turn_marks"))


def knockouts(spark: SparkSession, root: str) -> DataFrame:
    """Who was knocked out in which turn, by whom, and whether they still won."""
    league = League(spark, root)
    return ops.knockouts(league.life, league.seated_cells, league.outcomes)


def game_recaps(spark: SparkSession, root: str) -> DataFrame:
    """Match report of every game with a result."""
    league = League(spark, root)
    totals = ops.game_damage_totals(league.cells, league.accepted)
    return ops.game_recaps(league.results, league.accepted, league.table("turn_marks"), totals, league.life)
