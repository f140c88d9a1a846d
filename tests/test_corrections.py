"""Stored league tables follow corrections that later loads bring, and turn edges.

The tiny leagues here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from matchstats.operators import ledger
from matchstats.plans import deliveries, nightly, results, standings, turns
from matchstats.session import build_session
from matchstats.sources import store as store_module
from matchstats.sources.schemas import INPUTS
from matchstats.sources.store import TableStore
from tests.helpers import assert_same_rows, spark_rows

T0 = dt.datetime(2024, 5, 4, 19, 0, 0)
DAY = dt.date(2024, 5, 4)


def _write_league(spark, seats, finishes):
    root = tempfile.mkdtemp(prefix="tiny-league-")
    rows = {
        "rosters": [(g, DAY, i, p, "Deck", pos, T0) for g, i, p, pos in seats],
        "finishes": [(g, i, place, T0) for g, i, place in finishes],
        "turn_marks": [(g, t, 1, None, T0) for g in ("A", "B", "C") for t in (1, 2)],
    }
    for table, schema in INPUTS.items():
        spark.createDataFrame(rows.get(table, []), schema).write.parquet(os.path.join(root, f"{table}.parquet"))
    return root


def test_second_load_follows_every_kind_of_correction(spark):
    first = _write_league(spark, [("A", 1, "Ann", "1"), ("A", 2, "Bo", "2"), ("B", 1, "Ann", "1"), ("B", 2, "Bo", "2"),
                                  ("C", 1, "Ann", "1"), ("C", 2, "Cy", "2")],
                          [("A", 1, 1), ("A", 2, 2), ("B", 1, 1), ("B", 2, 2), ("C", 1, 2), ("C", 2, 1)])
    # Ann was Zoe in game A, game B has a broken position, and the win in game C is withdrawn.
    second = _write_league(spark, [("A", 1, "Zoe", "1"), ("A", 2, "Bo", "2"), ("B", 1, "Ann", "x"), ("B", 2, "Bo", "2"),
                                   ("C", 1, "Ann", "1"), ("C", 2, "Cy", "2")],
                           [("A", 1, 1), ("A", 2, 2), ("B", 1, 1), ("B", 2, 2), ("C", 1, 2), ("C", 2, None)])
    folder = tempfile.mkdtemp(prefix="tiny-store-")
    nightly.nightly_league_load(spark, first, folder)
    ids = {r.game_key: r.game_id for r in TableStore(spark, folder).read("seats").collect()}
    nightly.nightly_league_load(spark, second, folder)
    store = TableStore(spark, folder)
    seats = {(r.game_key, r.player_name, r.game_id) for r in store.read("seats").collect()}
    assert seats == {("A", "Zoe", ids["A"]), ("A", "Bo", ids["A"]), ("C", "Ann", ids["C"]), ("C", "Cy", ids["C"])}
    assert [r.game_key for r in store.read("rejects").collect()] == ["B"]
    assert [(r.game_key, r.winner) for r in store.read("winners").collect()] == [("A", "Zoe")]
    assert {r.game_key for r in store.read("turns").collect()} == {"A", "C"}
    drop = ["game_id"]
    assert_same_rows(spark_rows(store.read("winners").drop(*drop)), spark_rows(results.record_results(spark, second).drop(*drop)), "winners")
    assert_same_rows(spark_rows(store.read("turns").drop(*drop)), spark_rows(turns.build_turn_log(spark, second).drop(*drop)), "turns")
    assert_same_rows(spark_rows(store.read("standings")), spark_rows(standings.refresh_standings(spark, second)), "standings")


def test_turns_below_one(spark):
    seats = spark.createDataFrame([(g, i, i + 3, p) for g in ("A", "B") for i, p in ((0, "Ann"), (1, "Bo"))],
                                  "game_key string, entry_idx int, game_id int, player_name string")
    marks = ledger.clean_marks(spark.createDataFrame(
        [("A", 0, 5, None, T0), ("B", 0, 2, None, T0), ("B", 2, 1, None, T0)], INPUTS["turn_marks"]))
    none = spark.createDataFrame([], INPUTS["damage"])
    typed = spark.createDataFrame([], INPUTS["life_overrides"])
    lengths = ledger.game_lengths(marks, none, typed)
    assert [tuple(r) for r in lengths.collect()] == [("B", 2)]
    seats = seats.withColumn("game_id", F.lit(0))
    log = ledger.turn_log(seats, lengths, ledger.damage_taken(none), ledger.latest_overrides(typed), marks)
    # Two presses before turn 1 count, and entry 1 is active first although there is an entry 0.
    assert [(r.turn_seq, r["round"], r.player_turn) for r in log.orderBy("turn_seq").collect()] == [(1, 3, "Bo"), (2, 4, "Bo")]


def test_a_callers_settings_survive(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session("local[4]").conf.get("spark.sql.shuffle.partitions") == before


def test_a_delivery_of_one_seat_rebuilds_its_game_from_all_raw_rows(spark):
    def delivery(seats, finishes):
        root = _write_league(spark, seats, finishes)
        return {name: spark.read.parquet(f"{root}/{name}.parquet") for name in deliveries.DELIVERED}

    later = T0 + dt.timedelta(hours=1)
    first = delivery([("A", 1, "Ann", "1"), ("A", 2, "Bo", "x"), ("B", 1, "Ann", "1"), ("B", 2, "Bo", "2"), ("C", 1, "Cy", "1")],
                     [("A", 1, 1), ("B", 2, 1)])
    # Only the broken seat of game A is sent again; game B's player turns out to be Zoe.
    second = {name: rows.limit(0) for name, rows in first.items()}
    second["rosters"] = spark.createDataFrame([("A", DAY, 2, "Bo", "Deck", "2", later), ("B", DAY, 2, "Zoe", "Deck", "2", later)],
                                              INPUTS["rosters"])
    folder = tempfile.mkdtemp(prefix="deliveries-")
    got = {tuple(r) for r in deliveries.load_corrections(spark, first, second, folder).collect()}
    assert got == {("seats", "A", "added"), ("rejects", "A", "removed"), ("winners", "A", "added"), ("turns", "A", "added"),
                   ("seats", "B", "changed"), ("winners", "B", "changed"), ("turns", "B", "changed")}
    store = TableStore(spark, folder)
    assert {(r.game_key, r.winner) for r in store.read("winners").collect()} == {("A", "Ann"), ("B", "Zoe")}


def _files(spark, folder, table):
    """Current files of a stored table and when they were written."""
    paths = [path.removeprefix("file://") for path in TableStore(spark, folder).read(table).inputFiles()]
    return {(path, os.stat(path).st_mtime_ns) for path in paths}


def test_a_correction_of_one_game_rewrites_only_its_part(spark):
    games = [f"G{i}" for i in range(40)]
    seats = [(g, i, p, str(i)) for g in games for i, p in ((1, "Ann"), (2, "Bo"))]
    folder = tempfile.mkdtemp(prefix="parts-")
    store = TableStore(spark, folder, part_rows=10)
    first = _delivery(spark, seats, [(g, 1, 1) for g in games])
    deliveries.load_delivery(store, first, 1)
    before = {table: _files(spark, folder, table) for table in ("seats", "winners", "turns")}
    assert all(len(files) >= 4 for table, files in before.items() if table != "turns")
    correction = {name: rows.limit(0) for name, rows in first.items()} | {
        "rosters": spark.createDataFrame([("G7", DAY, 1, "Zoe", "Deck", "1", T0 + dt.timedelta(hours=1))], INPUTS["rosters"])}
    deliveries.load_delivery(store, correction, 2)
    for table in ("seats", "winners"):
        gone = before[table] - _files(spark, folder, table)
        assert len(gone) == 1, table
    winners = {r.game_key: r.winner for r in store.read("winners").collect()}
    assert winners == dict.fromkeys(games, "Ann") | {"G7": "Zoe"}

    # A replaced delivery loses its former rows, also for games that it no longer holds.
    again = correction | {"rosters": correction["rosters"].limit(0)}
    deliveries.load_delivery(store, again, 2)
    assert {r.winner for r in store.read("winners").collect()} == {"Ann"}
    assert "Zoe" not in {r.player_name for r in store.read("seats").collect()}


def test_parts_double_as_a_table_grows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="growing-"), part_rows=5)
    frame = lambda keys: spark.createDataFrame([(k, str(k)) for k in keys], "game_key int, v string")
    for begin in range(0, 60, 12):
        store.replace_keys("t", frame(range(begin, begin + 12)), frame(range(begin, begin + 12)), "game_key")
        assert sorted(r.game_key for r in store.read("t").collect()) == list(range(begin + 12))
    assert len(store._part_list("t", max(store.versions("t")))) > 6
    store.replace_keys("t", frame([]), frame(range(60)), "game_key")
    assert store.read("t").count() == 0 and store.read("t").columns == ["game_key", "v"]
    got = store.read_keys("t", frame([]).schema, frame([3]), "game_key")
    assert got.count() == 0


def test_a_withdrawn_delivery_leaves_no_trace(spark):
    one = _delivery(spark, [("A", 1, "Ann", "1"), ("A", 2, "Bo", "2"), ("C", 1, "Cy", "1")], [("A", 1, 1), ("C", 1, 1)])
    two = _delivery(spark, [("A", 3, "Bo", "3"), ("B", 1, "Dee", "1")], [("B", 1, 1)])
    folder = tempfile.mkdtemp(prefix="withdrawn-")
    got = {tuple(r) for r in deliveries.load_and_withdraw(spark, {1: one, 2: two}, 2, folder).collect()}
    assert got == {("seats", "A", "added"), ("rejects", "A", "removed"), ("winners", "A", "added"), ("turns", "A", "added"),
                   ("seats", "B", "removed"), ("winners", "B", "removed"), ("turns", "B", "removed")}
    store, alone = TableStore(spark, folder), TableStore(spark, tempfile.mkdtemp(prefix="alone-"))
    deliveries.load_delivery(alone, one, 1)
    for _ in range(2):
        for table in ("seats", "rejects", "winners", "turns", "standings"):
            rows = [sorted(map(tuple, s.read(table).drop("game_id").collect())) for s in (store, alone)]
            assert rows[0] == rows[1], table
        deliveries.withdraw_delivery(store, 2)


def _delivery(spark, seats, finishes):
    root = _write_league(spark, seats, finishes)
    return {name: spark.read.parquet(f"{root}/{name}.parquet") for name in deliveries.DELIVERED}


def test_changed_games_are_found_where_their_rows_lie(spark):
    schema = "game_key string, game_id int, win_con string, win_details string"
    before = spark.createDataFrame([("A", 1, "BURN", None), ("B", 2, "MILL", None), ("C", 3, None, None), ("D", 4, "ALT", None)], schema)
    after = spark.createDataFrame([("A", 1, None, "BURN"), ("B", 9, "MILL", None), ("C", 3, None, None), ("C", 3, None, None),
                                   ("E", 5, "ALT", None)], schema)
    changed = deliveries.changed_games(before, after)
    assert {tuple(r) for r in changed.collect()} == {("A", "changed"), ("C", "changed"), ("D", "removed"), ("E", "added")}
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == plan.count("Exchange hashpartitioning(game_key") > 0
    assert "win_details" not in "".join(line for line in plan.splitlines() if "Exchange" in line)


def test_a_delivery_that_touches_very_many_games(spark, monkeypatch):
    root = _write_league(spark, [("A", 1, "Ann", "1"), ("A", 2, "Bo", "2"), ("B", 1, "Ann", "1"), ("C", 1, "Cy", "x")], [("A", 1, 1), ("B", 1, 1)])
    first = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in deliveries.DELIVERED}
    second = {name: rows.limit(0) for name, rows in first.items()}
    second["turn_marks"] = spark.createDataFrame([("A", 3, 1, "Bo", T0)], INPUTS["turn_marks"])
    for module in (deliveries, store_module):
        monkeypatch.setattr(module, "SENT_KEYS", 0)
    folder = tempfile.mkdtemp(prefix="many-games-")
    got = {tuple(r) for r in deliveries.load_corrections(spark, first, second, folder).collect()}
    assert got == {("turns", "A", "changed")}
    turn_log = TableStore(spark, folder).read("turns")
    assert sorted((r.game_key, r.turn_seq, r.player_turn) for r in turn_log.collect()) == [
        ("A", 1, "Ann"), ("A", 2, "Ann"), ("A", 3, "Bo"), ("B", 1, "Ann"), ("B", 2, "Ann")]
