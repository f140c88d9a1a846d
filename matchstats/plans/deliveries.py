"""Loading raw rows as they are delivered, with late corrections to games already stored.

A correction may bring only one seat of a game, so raw rows are kept, and each delivery
rebuilds the games it touches from everything delivered for them so far. Other games stay
as they are stored. A delivery has a number. Loading that number again replaces its former
rows, also for games that it no longer holds, and withdrawing it takes them all back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.plans import nightly
from matchstats.plans.league import League
from matchstats.session import stable
from matchstats.sources.schemas import INPUTS
from matchstats.sources.store import SENT_KEYS, TableStore, folder_exists, lookup

DELIVERED = ["rosters", "damage", "turn_marks", "life_overrides", "finishes", "game_ends"]
TURN_TABLES = ["damage", "turn_marks", "life_overrides"]
# Name in the report -> stored table. ``roster_seats`` are the seats with their date and without an id.
REPORTED = {"seats": "roster_seats", "rejects": "rejects", "winners": "winners", "turns": "turns"}


class TouchedGames(League):
    """A league that consists of the given raw tables."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        super().__init__(spark, "", ingest_once=True)
        self.tables = tables

    def table(self, name: str) -> DataFrame:
        return self.tables[name]


def load_delivery(store: TableStore, delivery: dict[str, DataFrame], number: int) -> None:
    """Keep the delivery's raw rows and bring the stored seats, rejects, winners, turns and standings up to date."""
    former = [_delivered(store, name, number).select("game_key") for name in DELIVERED]
    touched = stable(reduce(DataFrame.union, [*former, *[delivery[name].select("game_key") for name in DELIVERED]]).distinct())
    for name in DELIVERED:
        delivery[name].write.mode("overwrite").parquet(f"{store.root}/raw/{name}/delivery={number}")

    many = touched.count() > SENT_KEYS

    def so_far(name: str) -> DataFrame:
        rows = store.spark.read.schema(INPUTS[name]).parquet(f"{store.root}/raw/{name}").select(INPUTS[name].names)
        # The turn log leaves out other games where turn rows meet the seats. Filtering before would move all rows once more.
        return rows if many and name in TURN_TABLES else rows.join(lookup(touched), "game_key", "left_semi")

    league = TouchedGames(store.spark, {name: so_far(name) for name in DELIVERED})
    store.replace_keys("roster_seats", league.accepted, touched, "game_key")
    nightly.stage_seats(store, league, touched)
    nightly.stage_results(store, league, touched)
    nightly.stage_turn_log(store, league, touched)
    nightly.stage_standings(store, league)


def withdraw_delivery(store: TableStore, number: int) -> None:
    """Bring the stored tables to what they would be without the delivery; doing it twice changes nothing more."""
    load_delivery(store, {name: store.spark.createDataFrame([], INPUTS[name]) for name in DELIVERED}, number)


def _delivered(store: TableStore, name: str, number: int) -> DataFrame:
    """The raw rows that a delivery has brought so far, if any."""
    path = f"{store.root}/raw/{name}/delivery={number}"
    if not folder_exists(store.spark, path):
        return store.spark.createDataFrame([], INPUTS[name])
    return store.spark.read.schema(INPUTS[name]).parquet(path)


def changed_games(before: DataFrame, after: DataFrame) -> DataFrame:
    """Games whose rows differ: (game_key, change), with change 'added', 'removed' or 'changed'. Game ids don't count.

    Rows are compared by two 64-bit hashes, whose sums per game are formed where the rows lie.
    """
    columns = [c for c in before.columns if c != "game_id"]
    # A hash skips nulls, so it also takes in which values are null.
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    hashes = [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit((1 << 32) - 1)))]

    def rows(df: DataFrame, sign: int) -> DataFrame:
        return df.select("game_key", F.lit(sign).alias("_sign"), *[(half * sign).alias(f"_{i}") for i, half in enumerate(halves)])

    games = rows(before, -1).unionByName(rows(after, 1)).groupBy("game_key").agg(
        F.count_if(F.col("_sign") < 0).alias("_olds"), F.count_if(F.col("_sign") > 0).alias("_news"),
        *[F.sum(f"_{i}").alias(f"_{i}") for i in range(len(halves))])
    differs = (F.col("_olds") != F.col("_news")) | F.greatest(*[F.abs(f"_{i}") for i in range(len(halves))]).cast("boolean")
    change = F.when(F.col("_olds") == 0, "added").when(F.col("_news") == 0, "removed").otherwise("changed")
    return games.where(differs).select("game_key", change.alias("change"))


def load_corrections(spark: SparkSession, first: dict[str, DataFrame], second: dict[str, DataFrame],
                     store_root: str | None = None) -> DataFrame:
    """Load two deliveries one after the other; report each game whose stored rows the second one changed."""
    store = nightly.open_store(spark, store_root)
    load_delivery(store, first, 1)
    return _changes(store, lambda: load_delivery(store, second, 2))


def load_and_withdraw(spark: SparkSession, loaded: dict[int, dict[str, DataFrame]], faulty: int,
                      store_root: str | None = None) -> DataFrame:
    """Load numbered deliveries, take one of them back, and report each game whose stored rows that changed."""
    store = nightly.open_store(spark, store_root)
    for number, delivery in loaded.items():
        load_delivery(store, delivery, number)
    return _changes(store, lambda: withdraw_delivery(store, faulty))


def _changes(store: TableStore, step: Callable[[], None]) -> DataFrame:
    """Run ``step`` and report (table_name, game_key, change) for the games whose stored rows it changed."""
    old = {table: store.read(table) for table in REPORTED.values()}
    step()
    return reduce(DataFrame.union, [
        changed_games(old[table], store.read(table)).select(F.lit(name).alias("table_name"), "game_key", "change")
        for name, table in REPORTED.items()])
