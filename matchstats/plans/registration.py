"""Jobs of the registration screen: roster cleaning, ingest, rejects and game numbering.

Each job takes a session and the folder holding the league's Parquet tables and
returns a DataFrame. Jobs with a ``store_root`` write their tables there first (a new
folder under the shared scratch area by default) and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.operators import rosters as ops
from matchstats.plans.league import League
from matchstats.sources.store import job_store


def normalize_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Every raw roster row with normalized names and a numeric position (repeats kept)."""
    return ops.normalize_rosters(League(spark, root).table("rosters"))


def ingest_rosters(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One clean row per seat of each accepted game, stored as ``roster_seats``.

    Rejected games go to ``rejects`` with their reason. Every game on these rosters
    replaces what an earlier load stored of it in either table.
    """
    league, store = League(spark, root), job_store(spark, store_root)
    store.replace_keys("rejects", league.rejects, league.table("rosters"), "game_key")
    return store.replace_keys("roster_seats", league.accepted, league.table("rosters"), "game_key")


def roster_rejects(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every rejected roster game with the first rule it broke and its seat count, stored as ``rejects``."""
    league = League(spark, root)
    return job_store(spark, store_root).replace_keys("rejects", league.rejects, league.table("rosters"), "game_key")


def assign_game_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids 0, 1, 2, ... for accepted games in (game_date, game_key) order."""
    return League(spark, root).game_ids.select("game_key", "game_date", "game_id")


def current_game_id(spark: SparkSession, root: str) -> DataFrame:
    """The highest game id handed out; null without games."""
    return League(spark, root).game_ids.agg(F.max("game_id").alias("game_id"))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """How many raw spellings were typed for each normalized player name."""
    return ops.name_variants(League(spark, root).table("rosters"))


def export_rosters(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export accepted seats as CSV text with a header, then read the files back.

    Writes into ``folder`` (a new folder under the shared scratch area by default).
    """
    from matchstats.session import fresh_folder
    from matchstats.sources.roster_files import export_seats, read_exported_seats

    out = folder or fresh_folder(spark, "roster-export")
    export_seats(League(spark, root).accepted, out)
    return read_exported_seats(spark, out)


def read_rosters(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Rows of a folder of per-game roster text files; lines that do not parse are stored as ``roster_file_rejects``."""
    from matchstats.sources.roster_files import read_roster_files

    found = read_roster_files(spark, folder)
    job_store(spark, store_root).replace("roster_file_rejects", found.rejects)
    return found.rows
