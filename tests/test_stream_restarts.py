"""Streams that stop at awkward moments lose nothing. The leagues are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from matchstats.plans import results
from matchstats.sources.schemas import INPUTS
from matchstats.streaming import jobs
from tests.helpers import assert_same_rows, spark_rows
from tests.test_corrections import T0, _write_league

PLACES = [("A", 1, 1), ("A", 2, 2)]


def test_a_stop_before_the_rebuild_keeps_the_roster_correction(spark, monkeypatch):
    root = _write_league(spark, [("A", 1, "Ann", "1"), ("A", 2, "Bo", "2")], PLACES)
    work = tempfile.mkdtemp(prefix="restart-")
    jobs.stream_results(spark, root, work)
    corrected = _write_league(spark, [("A", 1, "Zoe", "1"), ("A", 2, "Bo", "2")], PLACES)
    spark.read.parquet(os.path.join(corrected, "rosters.parquet")).write.mode("overwrite").parquet(
        os.path.join(root, "rosters.parquet"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.RawLog, "history", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.stream_results(spark, root, work)
    got = jobs.stream_results(spark, root, work)
    assert [r.winner for r in got.collect()] == ["Zoe"]
    assert_same_rows(spark_rows(got), spark_rows(results.record_results(spark, root)), "stream_results")


def test_an_unreadable_log_stops_the_stream(spark):
    log = jobs.RawLog(spark, tempfile.mkdtemp(prefix="broken-log-"))
    games = spark.createDataFrame([("A",)], "game_key string")
    assert log.history("finishes", games, [0], 1).count() == 0
    # A deliberately corrupted file in the place of a logged batch.
    folder = os.path.join(log.root, "finishes", "_batch=0", "_bucket=0")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.parquet"), "wb") as handle:
        handle.write(b"not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        log.history("finishes", games, [0], 1).collect()


def test_a_late_hit_writes_one_value_and_a_repeated_one_none(spark):
    root, work = tempfile.mkdtemp(prefix="tiny-turns-"), tempfile.mkdtemp(prefix="tiny-work-")

    def deliver(*cells):
        rows = [(i, "A", turn, "Ann", "Bo", amount, T0) for i, turn, amount in cells]
        spark.createDataFrame(rows, INPUTS["damage"]).coalesce(1).write.mode("append").parquet(os.path.join(root, "damage.parquet"))
        taken = jobs.stream_damage_taken(spark, root, work)
        written = spark.read.parquet(os.path.join(work, "turn-facts")).groupBy("_batch").count().collect()
        return {(r.turn_seq, r.damage_taken) for r in taken.collect()}, sorted((r["_batch"], r["count"]) for r in written)

    assert deliver((1, 1, 5), (2, 2, 3), (3, 3, 1)) == ({(1, 5), (2, 3), (3, 1)}, [(0, 3)])
    assert deliver((4, 2, 4), (1, 1, 5)) == ({(1, 5), (2, 7), (3, 1)}, [(0, 3), (1, 1)])
