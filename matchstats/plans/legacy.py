"""Jobs over the older tracker's packed placement strings and the live packing of finishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchstats.operators import placements as ops
from matchstats.plans.league import League
from matchstats.sources.store import job_store


def placement_by_player(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """Each looked-up player's whole finish token per legacy game (null when absent)."""
    return ops.placement_by_player(League(spark, root).legacy, extra)


def player_by_placement(spark: SparkSession, root: str) -> DataFrame:
    """The player holding each place of each legacy game's finish string; null for places nobody holds."""
    return ops.player_by_placement(League(spark, root).legacy)


def align_placements(spark: SparkSession, root: str) -> DataFrame:
    """Seats of legacy games rebuilt from their finish, turn-order and deck strings."""
    return League(spark, root).aligned


def load_legacy_results(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Winners of legacy games, picked as for live games (the last listed of the first places).

    Stored as ``legacy_winners``, one row per game however often it is loaded.
    """
    league = League(spark, root)
    return job_store(spark, store_root).replace_keys(
        "legacy_winners", ops.load_legacy_results(league.aligned, league.legacy), league.legacy, "game_key")


def pack_placements(spark: SparkSession, root: str) -> DataFrame:
    """One packed 'name:place,' string per fully placed game."""
    return ops.pack_placements(League(spark, root).placed)
