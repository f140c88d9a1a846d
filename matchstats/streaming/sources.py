"""Streaming reads of the league's inputs and the run helper for per-batch jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.sources.schemas import INPUTS
from matchstats.sources.tables import table_path

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the keys would look each one up once more when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A batch saves what it changed, not all files of the store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a landing folder as is, or a single file
    as a glob matching only that file (the source lists folders, not files)."""
    if _is_dir(spark, path):
        return path
    return path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream one input table (its Parquet file or folder of files) with its declared schema."""
    reader = spark.readStream.schema(INPUTS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, table_path(root, name)))


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """Several input streams as one, each row tagged with its table in ``_source``.

    One streaming query (and one checkpoint) then covers all the inputs of a job, so a
    micro-batch sees every table's new rows together.
    """
    out = None
    for name, df in streams.items():
        tagged = df.withColumn("_source", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def run_to_end(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    The checkpoint records which files each batch read, so a restart after a stop
    continues with the next batch instead of reprocessing or skipping input. State is kept
    on the executors' disks (RocksDB), so it may outgrow their memory.
    """
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        query = (df.writeStream.foreachBatch(handler).outputMode(output_mode)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            conf.set(key, value) if value else conf.unset(key)
