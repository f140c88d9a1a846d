"""Stored league tables as versioned Parquet snapshots.

A snapshot is committed when Spark has written its ``_SUCCESS`` marker. Readers take the
newest committed one, so a stage either replaces a table or leaves it, and a stage retried
after a failure gives the same table instead of a second copy. There are two forms:

* whole: all rows lie in ``<root>/<table>/v=<version>/``;
* in parts: rows are dealt to parts by a hash of their key. ``k=<version>/`` lists, for each
  part, the folder ``w=<version>/part=<part>/`` that holds it. ``replace_keys`` writes only
  the parts that its keys fall into and lists the other parts' folders again.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchstats.session import fresh_folder, stable

# Rows for which a table in parts gets one more part. Parts double once they hold twice as many.
PART_ROWS = 1 << 20
# Keys that may be sent to every task (about 60 MB); with more, both sides of a join are shuffled.
SENT_KEYS = 1 << 20
_PART_LIST = "part int, schema string, rows bigint, folder string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system; other storage errors are raised."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def _part(key: str, count: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(count)).cast("int")


def _parts_of(keys: DataFrame, key: str, count: int) -> set[int]:
    return {row[0] for row in keys.select(_part(key, count)).distinct().collect()}


def lookup(keys: DataFrame) -> DataFrame:
    """Stored ``keys`` to look rows up in: sent to the rows while there are few enough, so that the rows stay where they are."""
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


class TableStore:
    """A folder of snapshot tables shared by the stages of a load."""

    def __init__(self, spark: SparkSession, root: str, part_rows: int = PART_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.part_rows = part_rows

    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _version_dir(self, table: str, version: int) -> str:
        return f"{self._table_dir(table)}/v={version:012d}"

    def version_path(self, table: str, version: int) -> str:
        """Folder of one committed version (for reading a table's history)."""
        return self._version_dir(table, version)

    def table_path(self, table: str) -> str:
        """Folder holding every version of ``table`` (version folders are named ``v=<n>``)."""
        return self._table_dir(table)

    def _committed(self, table: str) -> dict[int, str]:
        """Form of each committed version: 'v' for whole, 'k' for in parts."""
        fs, path, jvm = _fs(self.spark, self._table_dir(table))
        if not fs.exists(path):
            return {}
        found = {}
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name[:2] in ("v=", "k=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found[int(name[2:])] = name[0]
        return found

    def versions(self, table: str) -> list[int]:
        """Committed versions of ``table``, oldest first."""
        return sorted(self._committed(table))

    def exists(self, table: str, version: int | None = None) -> bool:
        have = self.versions(table)
        return bool(have) if version is None else version in have

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The latest committed snapshot; an empty frame of ``schema`` when there is none."""
        committed = self._committed(table)
        if not committed:
            if schema is None:
                raise FileNotFoundError(f"no committed snapshot of {table} in {self.root}")
            return self.spark.createDataFrame([], schema)
        latest = max(committed)
        if committed[latest] == "k":
            return self._read_parts(table, self._part_list(table, latest), schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._version_dir(table, latest))

    def read_keys(self, table: str, schema: T.StructType, keys: DataFrame, key: str) -> DataFrame:
        """The stored rows of some keys, read from the parts that can hold them."""
        committed = self._committed(table)
        stored, keys = self.read(table, schema), stable(keys.select(key).distinct())
        if committed and committed[max(committed)] == "k":
            parts = self._part_list(table, max(committed))
            touched = _parts_of(keys, key, len(parts))
            stored = self._read_parts(table, [part for part in parts if part["part"] in touched], schema)
        return stored.join(lookup(keys), key, "left_semi").select(*schema.fieldNames())

    def _part_list(self, table: str, version: int) -> list[dict]:
        """The parts of a version: part, schema, rows and folder (null for an empty part). One row per part, not per key."""
        listed = self.spark.read.schema(_PART_LIST).parquet(f"{self._table_dir(table)}/k={version:012d}")
        return sorted((row.asDict() for row in listed.collect()), key=lambda part: part["part"])

    def _read_parts(self, table: str, parts: list[dict], schema: T.StructType | None) -> DataFrame:
        folders = [f"{self._table_dir(table)}/{part['folder']}" for part in parts if part["folder"]]
        schema = schema or T._parse_datatype_json_string(parts[0]["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, table: str, df: DataFrame, version: int) -> DataFrame:
        """Commit ``df`` as ``version`` of ``table`` (overwriting a half-written attempt)."""
        df.write.mode("overwrite").parquet(self._version_dir(table, version))
        return self.spark.read.schema(df.schema).parquet(self._version_dir(table, version))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next version of ``table`` and read it back."""
        return self.write(table, df, self.next_version(table))

    def replace_keys(self, table: str, fresh: DataFrame, covered: DataFrame, key: str) -> DataFrame:
        """Replace the stored rows of every key in ``covered`` by ``fresh``; other rows stay.

        Every key of ``fresh`` must be covered. Running it again with the same rows leaves
        the same table. A covered key without fresh rows loses its stored ones, so withdrawn
        rows do not linger. Files of parts without a covered key are neither read nor written.
        """
        committed = self._committed(table)
        version = max(committed, default=-1) + 1
        parts = self._part_list(table, max(committed)) if committed and committed[max(committed)] == "k" else []
        covered = stable(covered.select(key).distinct())
        count, known = len(parts), sum(part["rows"] for part in parts)
        if count and known <= 2 * count * self.part_rows:
            touched = _parts_of(covered, key, count)
            stored = self._read_parts(table, [part for part in parts if part["part"] in touched], fresh.schema)
        else:
            # A first cut has at least a row for each key; if that was too few parts, the next load sees the rows.
            stored, count = self.read(table, fresh.schema), max(1, -(-max(known, covered.count()) // self.part_rows))
            touched = set(range(count))
        merged = stored.join(lookup(covered), key, "left_anti").select(*fresh.columns).unionByName(fresh)
        dealt = merged.withColumn("part", _part(key, count))
        # Parts of very different sizes still give files of one size.
        even = self.spark.sql("SELECT /*+ REBALANCE(part) */ * FROM {dealt}", dealt=dealt)
        folder = f"w={version:012d}"
        even.write.mode("overwrite").partitionBy("part").parquet(f"{self._table_dir(table)}/{folder}")
        written = T.StructType([*fresh.schema.fields, T.StructField("part", T.IntegerType())])
        rows = {r["part"]: r["count"] for r in self.spark.read.schema(written).parquet(
            f"{self._table_dir(table)}/{folder}").groupBy("part").count().collect()}
        listed = [{"part": part, "schema": fresh.schema.json(), "rows": rows.get(part, 0),
                   "folder": f"{folder}/part={part}" if part in rows else None} for part in sorted(touched)]
        listed += [part for part in parts if part["part"] not in touched and part["part"] < count]
        self.spark.createDataFrame(pa.Table.from_pylist(listed), _PART_LIST).coalesce(1).write.mode("overwrite").parquet(
            f"{self._table_dir(table)}/k={version:012d}")
        return self._read_parts(table, listed, fresh.schema)

    def create(self, table: str, schema: T.StructType) -> None:
        """Create an empty version 0 when the table has no snapshot yet."""
        if not self.versions(table):
            self.write(table, self.spark.createDataFrame([], schema), 0)

    def next_version(self, table: str) -> int:
        return max(self._committed(table), default=-1) + 1

    def rows(self, table: str) -> DataFrame:
        """One-row frame with the row count of the latest snapshot (computed by Spark)."""
        return self.read(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows")


def job_store(spark: SparkSession, store_root: str | None) -> TableStore:
    """The store a job writes to: ``store_root``, or a new folder under the shared scratch area."""
    return TableStore(spark, store_root or fresh_folder(spark, "league-store"))
