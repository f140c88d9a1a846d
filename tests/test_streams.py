"""Streaming jobs equal their batch jobs over several micro-batches and after a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchstats.plans import registration, results, turns
from matchstats.sources.tables import read_input, table_path
from matchstats.streaming import jobs as streams
from tests.helpers import assert_same_rows, spark_rows

TABLES = ["rosters", "damage", "turn_marks", "life_overrides", "finishes", "game_ends"]
PIECES = 3


def _landing(spark, source: str, first_half: bool | None = None) -> str:
    """A folder where each table is a folder of several Parquet files (one per batch).

    Rows are spread over the files by a hash of the whole row, so copies, late rows
    and corrections of one game land in different batches. ``first_half`` keeps only
    the first (True) or the remaining (False) files, to simulate a stop and restart.
    """
    root = tempfile.mkdtemp(prefix="landing-", dir=os.environ.get("TMPDIR", "/tmp"))
    _fill(spark, source, root, first_half)
    return root


def _fill(spark, source, root, first_half):
    for name in TABLES:
        df = read_input(spark, source, name)
        piece = F.pmod(F.xxhash64(*df.columns), F.lit(PIECES))
        for i in range(PIECES):
            if first_half is True and i >= PIECES // 2 + 1:
                continue
            if first_half is False and i < PIECES // 2 + 1:
                continue
            df.where(piece == i).coalesce(1).write.mode("append").parquet(table_path(root, name))


def _work():
    return tempfile.mkdtemp(prefix="stream-work-")


@pytest.mark.parametrize("stream_job, batch_job", [
    (streams.stream_rosters, registration.ingest_rosters),
    (streams.stream_life_totals, turns.life_totals),
    (streams.stream_results, results.record_results),
    (streams.stream_damage_taken, turns.damage_taken),
    (streams.stream_turn_log, turns.build_turn_log),
])
def test_stream_equals_batch_over_several_batches(spark, small_dir, stream_job, batch_job):
    landing = _landing(spark, small_dir)
    streamed = stream_job(spark, landing, _work(), files_per_batch=1)
    assert_same_rows(spark_rows(streamed), spark_rows(batch_job(spark, small_dir)), stream_job.__name__)


@pytest.mark.parametrize("stream_job, batch_job", [
    (streams.stream_life_totals, turns.life_totals),
    (streams.stream_damage_taken, turns.damage_taken),
    (streams.stream_rosters, registration.ingest_rosters),
])
def test_stream_restart_neither_loses_nor_repeats(spark, small_dir, stream_job, batch_job):
    work = _work()
    landing = _landing(spark, small_dir, first_half=True)
    stream_job(spark, landing, work, files_per_batch=1)
    _fill(spark, small_dir, landing, first_half=False)
    resumed = stream_job(spark, landing, work, files_per_batch=1)
    assert_same_rows(spark_rows(resumed), spark_rows(batch_job(spark, small_dir)), stream_job.__name__)


def test_standings_stream_counts_equal_batch_counts(spark, small_dir):
    landing = _landing(spark, small_dir)
    counts = streams.stream_standings(spark, landing, _work(), files_per_batch=1)
    seats = registration.ingest_rosters(spark, small_dir)
    players = seats.groupBy(F.lit("player").alias("kind"), F.col("player_name").alias("name"),
                            F.lit(None).cast("string").alias("owner")).agg(F.count(F.lit(1)).alias("games"))
    decks = (seats.where(F.col("deck_name").isNotNull())
             .groupBy(F.lit("deck").alias("kind"), F.col("deck_name").alias("name"),
                      F.col("player_name").alias("owner")).agg(F.count(F.lit(1)).alias("games")))
    assert_same_rows(spark_rows(counts), spark_rows(players.unionByName(decks)), "stream_standings")


def test_snapshot_series_has_one_snapshot_per_batch_and_ends_at_the_counts(spark, small_dir):
    landing = _landing(spark, small_dir)
    work = _work()
    series = streams.standings_snapshots(spark, landing, work, files_per_batch=1)
    batches = [r[0] for r in series.select("batch_id").distinct().collect()]
    assert len(batches) >= 2
    last = series.where(F.col("batch_id") == max(batches)).drop("batch_id")
    final = streams.stream_standings(spark, landing, work, files_per_batch=1)
    assert_same_rows(spark_rows(last), spark_rows(final), "last snapshot")
