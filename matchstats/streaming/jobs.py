"""Streaming jobs: keep rosters, standings, life totals, the turn log and results current.

Two patterns:

* Turn data adds up: damage per turn and target is a sum, and of typed life totals, ticks
  and round presses one counts per turn. ``TurnFacts`` keeps the ids of all damage cells in
  Spark's state store, and each micro-batch writes just its new rows, without re-sent cells.
  Life totals and turn lines follow from all written rows when they are read, so a late hit
  costs one row and not a rewrite of all later turns.
* Rosters and results depend on a whole game at once (ingest checks every seat). Each
  micro-batch appends its raw rows to a log partitioned by a hash bucket of game_key and by
  batch id, then rebuilds only the games it touched with the same batch operators the batch
  jobs use, and replaces those games in the stored outputs.

Either way the result equals the batch job whatever the arrival order, lateness or
repetition of rows. What a micro-batch writes depends only on the input up to it, so a
retry after a failure writes the same rows again; the stream checkpoint makes a restart
continue with the next unread files. Games whose seats changed since the last start are
brought up to date at the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchstats.operators import ledger, results, rosters
from matchstats.plans.league import League
from matchstats.session import fresh_folder, stable
from matchstats.sources import schemas
from matchstats.sources.schemas import INPUTS
from matchstats.sources.store import SENT_KEYS, TableStore, folder_exists, lookup
from matchstats.streaming.sources import read_stream, run_to_end, tagged_union

# Hash buckets of game_key in the raw log; a batch re-reads only the buckets it touched.
LOG_BUCKETS = 64

ACCEPTED = T.StructType([T.StructField(c, t) for c, t in [
    ("game_key", T.StringType()), ("game_date", T.DateType()), ("entry_idx", T.IntegerType()),
    ("player_name", T.StringType()), ("deck_name", T.StringType()), ("order_position", T.IntegerType())]])
COUNTS = T.StructType([T.StructField("kind", T.StringType()), T.StructField("name", T.StringType()),
                       T.StructField("owner", T.StringType()), T.StructField("games", T.LongType())])


def _bucket(col: str = "game_key") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(LOG_BUCKETS)).cast("int")


class RawLog:
    """Append-only raw rows per input table, partitioned by (batch, bucket of game_key)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def append(self, name: str, rows: DataFrame, batch_id: int) -> None:
        # Clustering by bucket first gives one file per bucket and batch, not one per
        # bucket and task.
        (rows.withColumn("_bucket", _bucket()).repartition("_bucket").write.mode("overwrite")
         .partitionBy("_bucket").parquet(f"{self._dir(name)}/_batch={batch_id}"))

    def history(self, name: str, games: DataFrame, buckets: list[int], upto: int) -> DataFrame:
        """All logged rows of ``name`` for the given games, from batches up to ``upto``."""
        schema = T.StructType(INPUTS[name].fields + [T.StructField("_batch", T.LongType()),
                                                      T.StructField("_bucket", T.IntegerType())])
        path = self._dir(name)
        if not folder_exists(self.spark, path):
            return self.spark.createDataFrame([], INPUTS[name])
        logged = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        return (logged.where((F.col("_batch") <= upto) & F.col("_bucket").isin(buckets))
                .join(games, "game_key", "left_semi").select(*INPUTS[name].fieldNames()))


@dataclass(frozen=True)
class StaticSeats:
    """A snapshot of the accepted seats, and the games that differ from the last applied one (None at first)."""
    seats: DataFrame
    changed: DataFrame | None
    store: TableStore
    version: int

    def mark_applied(self) -> None:
        """Record that all outputs now follow this snapshot."""
        row = self.seats.sparkSession.createDataFrame([(self.version,)], "version bigint")
        self.store.write("applied", row, self.store.next_version("applied"))


class BatchLog:
    """A folder with one Parquet folder per micro-batch; a retried batch replaces its own."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/_batch={batch_id}")

    def has(self, batch_id: int) -> bool:
        return folder_exists(self.spark, f"{self.root}/_batch={batch_id}/_SUCCESS")

    def read(self) -> DataFrame:
        """All written rows, with the number of their batch in ``_batch``."""
        schema = T.StructType([*self.schema.fields, T.StructField("_batch", T.LongType())])
        if not folder_exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(self.root)


class TurnFacts:
    """What is known of each turn, logged by a stream over damage, turn marks and typed life totals.

    A row belongs to an input table, game, turn and player (null for turn marks). Cells
    re-sent with the same ``cell_id`` are left out, however late the copy comes: their ids are
    the stream's only state. The damage of a turn and player adds up over the rows.
    """

    VALUES = {"damage_taken": "bigint", "typed": "struct<ts:timestamp,low:bigint>", "round_delta": "int", "selected_player": "string"}

    def __init__(self, spark: SparkSession, root: str, work: str, sources: list[str], files_per_batch: int | None):
        schema = T.StructType.fromDDL("_source string, game_key string, turn_seq int, player_name string, "
                                      + ", ".join(f"{name} {kind}" for name, kind in self.VALUES.items()))
        self.log = BatchLog(spark, f"{work}/turn-facts", schema)
        streams = {name: read_stream(spark, root, name, files_per_batch) for name in sources}
        shaped = {
            "damage": lambda df: df.select(
                "cell_id", "game_key", "turn_seq", F.col("target").alias("player_name"),
                F.coalesce("amount", F.lit(0)).cast("bigint").alias("damage_taken")).dropDuplicates(["cell_id"]).drop("cell_id"),
            "turn_marks": lambda df: df.select("game_key", "turn_seq", "round_delta", "selected_player"),
            # Of several typed values the latest counts, then the smallest.
            "life_overrides": lambda df: df.select(
                "game_key", "turn_seq", "player_name", F.struct("ts", (-F.col("life").cast("bigint")).alias("low")).alias("typed")),
        }
        rows = tagged_union({name: shaped[name](df) for name, df in streams.items()})
        for name, kind in {"player_name": "string", **self.VALUES}.items():
            if name not in rows.columns:
                rows = rows.withColumn(name, F.lit(None).cast(kind))
        run_to_end(rows, self.log.write, f"{work}/turn-facts-checkpoint")

    def rows(self, source: str | None = None, games: DataFrame | None = None) -> DataFrame:
        """The logged rows, or those of one input table or of some games."""
        rows = self.log.read() if source is None else self.log.read().where(F.col("_source") == source)
        return rows if games is None else rows.join(F.broadcast(games), "game_key", "left_semi")

    def damage_taken(self) -> DataFrame:
        return (self.rows("damage").groupBy("game_key", "turn_seq", F.col("player_name").alias("target"))
                .agg(F.sum("damage_taken").alias("damage_taken")))

    def ledger(self, games: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Turns per game, damage taken and typed life totals, as the life ledger takes them."""
        lengths = self.rows(games=games).groupBy("game_key").agg(F.max("turn_seq").alias("turns")).where("turns >= 1")
        hits = self.rows("damage", games).select("game_key", "turn_seq", F.col("player_name").alias("target"), "damage_taken")
        typed = (self.rows("life_overrides", games).groupBy("game_key", "turn_seq", "player_name")
                 .agg((-F.max("typed")["low"]).alias("override")))
        return lengths, hits, typed

    def marks(self, games: DataFrame | None = None) -> DataFrame:
        return self.rows("turn_marks", games).select("game_key", "turn_seq", "round_delta", "selected_player")


def _keyed_rebuild(spark: SparkSession, root: str, sources: list[str], work: str,
                   rebuild: Callable[[dict[str, DataFrame], DataFrame, int], dict[str, DataFrame]],
                   outputs: dict[str, T.StructType], files_per_batch: int | None,
                   static: StaticSeats | None = None) -> TableStore:
    """Run a per-game rebuild stream to the end of the available input.

    ``static``: the seats the job reads beside its streams. Games whose seats changed since
    they were last applied are rebuilt from the logged history before streaming, and only
    then do the new seats count as applied, so a stop in between loses nothing.
    """
    store = TableStore(spark, f"{work}/tables")
    for table, schema in outputs.items():
        store.create(table, schema)
    log = RawLog(spark, f"{work}/raw")

    def apply(games: DataFrame, upto: int) -> None:
        games = games.persist()
        buckets = [r[0] for r in games.select(_bucket().alias("b")).distinct().collect()]
        history = {name: log.history(name, games, buckets, upto) for name in sources}
        fresh = rebuild(history, games, upto)
        for table, rows in fresh.items():
            store.replace_keys(table, rows.select(*outputs[table].fieldNames()), games, "game_key")
        games.unpersist()

    if static is not None:
        if static.changed is not None:
            apply(static.changed, 1 << 62)
        static.mark_applied()
    streams = {name: read_stream(spark, root, name, files_per_batch) for name in sources}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name in sources:
            log.append(name, batch.where(F.col("_source") == name).select(*INPUTS[name].fieldNames()), batch_id)
        apply(batch.select("game_key").distinct(), batch_id)
        batch.unpersist()

    run_to_end(tagged_union(streams), handle, f"{work}/checkpoint")
    return store


def _work_folder(spark: SparkSession, work: str | None, purpose: str) -> str:
    return (work or fresh_folder(spark, purpose)).rstrip("/")


def stream_rosters(spark: SparkSession, root: str, work: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Accepted seats kept current as roster uploads stream in (rejects in table ``rejects``)."""
    def rebuild(history, games, batch_id):
        done = rosters.ingest(history["rosters"])
        return {"accepted": done.accepted, "rejects": done.rejects}

    work = _work_folder(spark, work, "stream-rosters")
    store = _keyed_rebuild(spark, root, ["rosters"], work, rebuild,
                           {"accepted": ACCEPTED, "rejects": schemas.REJECTS}, files_per_batch)
    return store.read("accepted", ACCEPTED)


def _counts(seats: DataFrame) -> DataFrame:
    players = seats.groupBy(F.lit("player").alias("kind"), F.col("player_name").alias("name"),
                            F.lit(None).cast("string").alias("owner")).agg(F.count(F.lit(1)).alias("games"))
    decks = (seats.where(F.col("deck_name").isNotNull())
             .groupBy(F.lit("deck").alias("kind"), F.col("deck_name").alias("name"),
                      F.col("player_name").alias("owner")).agg(F.count(F.lit(1)).alias("games")))
    return players.unionByName(decks)


def _standings_stream(spark: SparkSession, root: str, work: str, files_per_batch: int | None) -> BatchLog:
    """Rosters stream that also logs how each micro-batch moved the game counts.

    The rebuilt seats of the touched games count +1, the seats those games had before
    count -1, so a re-upload or an exact repeat changes nothing and a corrected deck moves
    its game. A batch writes only the counts it moved. When it is retried after its moves
    were written, they stay as they are: the stored seats may have changed since.
    """
    moves = BatchLog(spark, f"{work}/count-moves", COUNTS)
    store = TableStore(spark, f"{work}/tables")

    def rebuild(history, games, batch_id):
        done = rosters.ingest(history["rosters"])
        if not moves.has(batch_id):
            previous = store.read_keys("accepted", ACCEPTED, games, "game_key")
            both = _counts(done.accepted).unionByName(_counts(previous).withColumn("games", -F.col("games")))
            moves.write(both.groupBy("kind", "name", "owner").agg(F.sum("games").cast("bigint").alias("games"))
                        .where("games <> 0"), batch_id)
        return {"accepted": done.accepted, "rejects": done.rejects}

    _keyed_rebuild(spark, root, ["rosters"], work, rebuild,
                   {"accepted": ACCEPTED, "rejects": schemas.REJECTS}, files_per_batch)
    return moves


def stream_standings(spark: SparkSession, root: str, work: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Game counts per player and per (deck, owner), kept current as uploads arrive."""
    moves = _standings_stream(spark, root, _work_folder(spark, work, "stream-standings"), files_per_batch)
    return (moves.read().groupBy("kind", "name", "owner").agg(F.sum("games").cast("bigint").alias("games"))
            .where("games <> 0"))


def standings_snapshots(spark: SparkSession, root: str, work: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The count table as it stood after each micro-batch: batch_id, kind, name, owner, games.

    A count holds from the batch that moved it to the one before its next move.
    """
    moves = _standings_stream(spark, root, _work_folder(spark, work, "stream-snapshots"), files_per_batch).read()
    # Micro-batches are numbered without gaps.
    newest = moves.agg(F.max("_batch")).scalar()
    order = Window.partitionBy("kind", "name", "owner").orderBy("_batch")
    held = moves.select("kind", "name", "owner", "_batch", F.sum("games").over(order).alias("games"),
                        F.lead("_batch").over(order).alias("_next")).where("games <> 0")
    return held.select(F.explode(F.sequence("_batch", F.coalesce(F.col("_next") - 1, newest))).alias("batch_id"),
                       *COUNTS.fieldNames())


def _stored_seats(spark: SparkSession, root: str, work: str) -> StaticSeats:
    """Accepted seats with game ids, snapshotted at each start and read per batch."""
    league = League(spark, root)
    store = TableStore(spark, f"{work}/static")
    fresh = league.seats.select(*schemas.SEATS.fieldNames())
    version = store.next_version("seats")
    current = store.write("seats", fresh, version)
    changed = None
    if store.exists("applied"):
        old = spark.read.schema(schemas.SEATS).parquet(store.version_path("seats", store.read("applied").first()["version"]))
        changed = old.exceptAll(current).unionByName(current.exceptAll(old)).select("game_key").distinct()
    return StaticSeats(current, changed, store, version)


TURN_TABLES = ["damage", "turn_marks", "life_overrides"]


def stream_life_totals(spark: SparkSession, root: str, work: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Life totals of every seat and turn, from the turn facts kept while turn data streams in."""
    facts = TurnFacts(spark, root, _work_folder(spark, work, "stream-life"), TURN_TABLES, files_per_batch)
    return ledger.life_totals(League(spark, root).accepted, *facts.ledger())


def stream_turn_log(spark: SparkSession, root: str, work: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """The turn log, stored as ``turns``: a run replaces the games that its turn data or new seats changed."""
    work = _work_folder(spark, work, "stream-turn-log")
    static = _stored_seats(spark, root, work)
    facts = TurnFacts(spark, root, work, TURN_TABLES, files_per_batch)
    store = TableStore(spark, f"{work}/tables")
    done = store.read("written").first()["upto"] if store.exists("written") else -1
    newest = facts.log.read().agg(F.max("_batch")).first()[0]
    games = facts.log.read().where(F.col("_batch") > done).select("game_key")
    if static.changed is not None:
        games = games.union(static.changed)
    games = stable(games.distinct())
    ours = static.seats.join(lookup(games), "game_key", "left_semi")
    # With very many games the turn rows of others drop out where they meet the seats: no extra move.
    few = games if games.count() <= SENT_KEYS else None
    fresh = ledger.turn_log(ours, *facts.ledger(few), facts.marks(few))
    turns = store.replace_keys("turns", fresh.select(*schemas.TURNS.fieldNames()), games, "game_key")
    store.replace("written", spark.createDataFrame([(done if newest is None else newest,)], "upto bigint"))
    static.mark_applied()
    return turns


def stream_results(spark: SparkSession, root: str, work: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Results kept current as finish places and end-of-game forms stream in; a later save
    or correction replaces the game's result."""
    work = _work_folder(spark, work, "stream-results")
    static = _stored_seats(spark, root, work)

    def rebuild(history, games, batch_id):
        ours = static.seats.join(games, "game_key", "left_semi")
        winners = results.pick_winners(results.placed_seats(ours, history["finishes"]))
        return {"winners": results.record_results(winners, history["game_ends"])}

    store = _keyed_rebuild(spark, root, ["finishes", "game_ends"], work, rebuild,
                           {"winners": schemas.WINNERS}, files_per_batch, static)
    return store.read("winners", schemas.WINNERS)


def stream_damage_taken(spark: SparkSession, root: str, work: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Damage taken per game, turn and target, kept in the state store while cells stream in."""
    return TurnFacts(spark, root, _work_folder(spark, work, "stream-damage"), ["damage"], files_per_batch).damage_taken()
