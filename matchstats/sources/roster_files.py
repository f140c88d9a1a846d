"""Roster text files: the tracker's per-game 'Player, Deck, Pos' files and bulk CSV export.

A league has a very large number of tiny files, so Spark tasks list and read them in bulk,
once, instead of planning a few dozen files per task. Each text is then split into lines
and each line parsed with ``from_csv``; nothing is parsed in Python.
Lines that do not parse go to a rejects frame with the reason, never silently away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.functions.names import strip_space
from matchstats.session import stable

# The header line of a roster file, and the separator between its fields.
ROSTER_HEADER = "Player, Deck, Pos"
ROSTER_SEPARATOR = ", "

_LINE_SCHEMA = "player string, deck string, pos string, _bad string"
_LINE_OPTIONS = {"sep": ROSTER_SEPARATOR, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad",
                 "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass
class RosterFiles:
    rows: DataFrame
    rejects: DataFrame


# Files whose texts a task holds at a time.
_FILES_AT_ONCE = 1000


def file_tasks(spark: SparkSession) -> int:
    """Number of tasks that share out many small files."""
    return 4 * spark.sparkContext.defaultParallelism


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The files and folders that lie directly in each folder; names that begin with '_' or '.' are no data."""
    from pyarrow import fs

    for batch in batches:
        for address in batch["address"].to_pylist():
            system, base = fs.FileSystem.from_uri(address)
            found = [x for x in system.get_file_info(fs.FileSelector(base)) if x.base_name[0] not in "_."]
            for at in range(0, len(found), 100 * _FILES_AT_ONCE):
                some = found[at:at + 100 * _FILES_AT_ONCE]
                yield pa.RecordBatch.from_pydict({
                    "address": [f"{address.rstrip('/')}/{x.base_name}" for x in some], "name": [x.base_name for x in some],
                    "is_folder": [x.type == fs.FileType.Directory for x in some]})


def _file_texts(spark: SparkSession, folder: str) -> DataFrame:
    """(name, value) of every file in ``folder`` and in the folders directly below it."""
    tasks, entry = file_tasks(spark), "address string, name string, is_folder boolean"
    top = stable(spark.createDataFrame([(folder,)], "address string").coalesce(1).mapInArrow(_listed, entry))
    below = top.where("is_folder").select("address").repartition(tasks).mapInArrow(_listed, entry)
    files = top.unionByName(below).where("NOT is_folder").select("address", "name").repartition(tasks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for at in range(0, batch.num_rows, _FILES_AT_ONCE):
                some, texts = batch.slice(at, _FILES_AT_ONCE), []
                for address in some["address"].to_pylist():
                    with system.open_input_stream(root.rstrip("/") + address[len(folder.rstrip("/")):]) as file:
                        texts.append(file.read())
                yield pa.RecordBatch.from_arrays([some["name"], pa.array(texts, pa.binary())], ["name", "value"])

    return files.mapInArrow(read, "name string, value binary").select("name", F.col("value").cast("string").alias("value"))


def read_roster_files(spark: SparkSession, folder: str) -> RosterFiles:
    """One row per data line: game_key (the file name without extension), entry_idx
    (1-based line after the header), player, deck and pos with edge white space removed.

    Rejects hold game_key, entry_idx, the raw line and a reason ('fields' when the line
    does not have exactly three fields, 'blank_player', or 'header' when the first
    line is not the expected header).

    ``folder`` is a path or an address that pyarrow's file systems know. A large league may
    deal its files to folders below it, which are then listed side by side.
    """
    # Stored, as rows and rejects both come from the texts and the files shall be opened once.
    files = stable(_file_texts(spark, folder)).select(
        F.regexp_extract("name", r"^(.*?)(\.[^.]*)?$", 1).alias("game_key"),
        F.split(F.regexp_replace("value", r"\r\n?", "\n"), "\n").alias("_lines"))
    lines = files.select("game_key", F.posexplode("_lines").alias("entry_idx", "line"),
                         F.size("_lines").alias("_n"))
    # The text ends with a newline, which leaves one empty piece after the last line.
    lines = lines.where(~((F.col("entry_idx") == F.col("_n") - 1) & (F.col("line") == "")))
    headers = lines.where(F.col("entry_idx") == 0)
    bad_headers = headers.where(strip_space("line") != ROSTER_HEADER).select(
        "game_key", F.col("entry_idx").cast("int"), "line", F.lit("header").alias("reason"))
    parsed = (lines.where(F.col("entry_idx") > 0)
              .select("game_key", F.col("entry_idx").cast("int"), "line",
                      F.from_csv("line", _LINE_SCHEMA, _LINE_OPTIONS).alias("r")))
    fields = parsed.select(
        "game_key", "entry_idx", "line", F.col("r._bad").alias("_bad"),
        strip_space(F.col("r.player")).alias("player"),
        F.nullif(strip_space(F.col("r.deck")), F.lit("")).alias("deck"),
        strip_space(F.col("r.pos")).alias("pos"))
    reason = (F.when(F.col("_bad").isNotNull() | F.col("pos").isNull(), F.lit("fields"))
              .when(F.coalesce(F.col("player"), F.lit("")) == "", F.lit("blank_player")))
    checked = fields.withColumn("reason", reason)
    rows = checked.where(F.col("reason").isNull()).select("game_key", "entry_idx", "player", "deck", "pos")
    rejects = checked.where(F.col("reason").isNotNull()).select("game_key", "entry_idx", "line", "reason")
    return RosterFiles(rows, rejects.unionByName(bad_headers))


_EXPORT_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
EXPORT_SCHEMA = "game_key string, entry_idx int, player string, deck string, pos string"


def export_seats(seats: DataFrame, folder: str) -> None:
    """Write seats as comma-separated text with a header line (quotes doubled inside quoted values)."""
    (seats.select("game_key", "entry_idx", F.col("player_name").alias("player"), F.col("deck_name").alias("deck"),
                  F.col("order_position").cast("string").alias("pos"))
     .write.mode("overwrite").options(**_EXPORT_OPTIONS).csv(folder))


def read_exported_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export back with its declared schema; an empty deck field reads as null."""
    return spark.read.schema(EXPORT_SCHEMA).options(multiLine="true", **_EXPORT_OPTIONS).csv(folder)
