"""Jobs that write tables: registration, the nightly load and roster text files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchstats.plans import legacy, nightly, registration, standings, turns
from matchstats.plans import results as result_jobs
from matchstats.sources import schemas
from matchstats.sources.roster_files import export_seats, read_exported_seats, read_roster_files
from matchstats.sources.store import TableStore
from tests.helpers import assert_same_rows, spark_rows


def _folder(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def test_register_twice_leaves_the_tables_of_one_run(spark, small_dir):
    store_root = _folder("store-")
    first = nightly.register_games(spark, small_dir, store_root)
    once = {t: spark_rows(TableStore(spark, store_root).read(t)) for t in ["seats", "players", "decks", "rejects"]}
    second = nightly.register_games(spark, small_dir, store_root)
    assert_same_rows(spark_rows(first), spark_rows(second), "seats")
    for table, rows in once.items():
        assert_same_rows(spark_rows(TableStore(spark, store_root).read(table)), rows, table)
    assert_same_rows(spark_rows(TableStore(spark, store_root).read("players")),
                     spark_rows(standings.merge_players(spark, small_dir)), "players")
    assert_same_rows(spark_rows(TableStore(spark, store_root).read("decks")),
                     spark_rows(standings.merge_decks(spark, small_dir)), "decks")


def test_nightly_load_reports_each_table_and_survives_a_rerun(spark, small_dir):
    store_root = _folder("nightly-")
    report = {r.table_name: r.rows for r in nightly.nightly_league_load(spark, small_dir, store_root).collect()}
    expected = {
        "seats": registration.ingest_rosters(spark, small_dir).count(),
        "rejects": registration.roster_rejects(spark, small_dir).count(),
        "players": standings.merge_players(spark, small_dir).count(),
        "decks": standings.merge_decks(spark, small_dir).count(),
        "winners": result_jobs.record_results(spark, small_dir).count(),
        "turns": turns.build_turn_log(spark, small_dir).count(),
        "standings": standings.refresh_standings(spark, small_dir).count(),
    }
    assert report == expected
    again = {r.table_name: r.rows for r in nightly.nightly_league_load(spark, small_dir, store_root).collect()}
    assert again == expected
    store = TableStore(spark, store_root)
    assert_same_rows(spark_rows(store.read("winners")), spark_rows(result_jobs.record_results(spark, small_dir)),
                     "winners")
    assert_same_rows(spark_rows(store.read("standings")), spark_rows(standings.refresh_standings(spark, small_dir)),
                     "standings")


def test_export_round_trip_keeps_awkward_values(spark):
    # Made-up seats whose names hold separators, quotes, apostrophes and accents.
    seats = spark.createDataFrame([
        ("G1", 1, "Ann", 'The "Big" deck, v2', 1), ("G1", 2, "O'neil", None, 2),
        ("G1", 3, "Zéa ørn", "Ñu, ß and \\\\ slash", 3), ("G1", 4, "Bo", None, 4),
    ], "game_key string, entry_idx int, player_name string, deck_name string, order_position int")
    folder = _folder("export-")
    export_seats(seats, os.path.join(folder, "out"))
    back = read_exported_seats(spark, os.path.join(folder, "out"))
    assert_same_rows(spark_rows(back), [back.columns, [
        ("G1", 1, "Ann", 'The "Big" deck, v2', "1"), ("G1", 2, "O'neil", None, "2"),
        ("G1", 3, "Zéa ørn", "Ñu, ß and \\\\ slash", "3"), ("G1", 4, "Bo", None, "4")]], "export")


def test_export_job_equals_accepted_seats(spark, small_dir):
    back = registration.export_rosters(spark, small_dir, os.path.join(_folder("export-job-"), "out"))
    seats = registration.ingest_rosters(spark, small_dir).select(
        "game_key", "entry_idx", F.col("player_name").alias("player"), F.col("deck_name").alias("deck"),
        F.col("order_position").cast("string").alias("pos"))
    assert_same_rows(spark_rows(back), spark_rows(seats), "export_rosters")


def test_roster_files_parse_and_reject_broken_lines(spark):
    folder = _folder("roster-files-")
    files = {
        "0000000001.txt": 'Player, Deck, Pos\nNoor, Ember court, 2\nIda, "Tides, high", 3\nTeo, , 1\n',
        "0000000002.txt": 'Player, Deck, Pos\r\nAnn, "Say ""hi""", 1\r\nonly two, fields\r\n',
        # A made-up file whose first line is not the header.
        "0000000003.txt": "Pim, Bramble, 1\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    got = read_roster_files(spark, folder)
    rows = {(r.game_key, r.entry_idx): (r.player, r.deck, r.pos) for r in got.rows.collect()}
    assert rows == {("0000000001", 1): ("Noor", "Ember court", "2"), ("0000000001", 2): ("Ida", "Tides, high", "3"),
                    ("0000000001", 3): ("Teo", None, "1"), ("0000000002", 1): ("Ann", 'Say "hi"', "1")}
    rejects = {(r.game_key, r.entry_idx): r.reason for r in got.rejects.collect()}
    assert rejects == {("0000000002", 2): "fields", ("0000000003", 0): "header"}


def test_roster_files_may_be_dealt_to_subfolders(spark):
    folder = _folder("roster-subfolders-")
    for part, key in [("1", "0000000001"), ("2", "0000000002")]:
        os.makedirs(os.path.join(folder, part))
        with open(os.path.join(folder, part, f"{key}.txt"), "w", encoding="utf-8") as handle:
            handle.write("Player, Deck, Pos\nAnn, Bramble, 1\n")
    assert {r.game_key for r in read_roster_files(spark, folder).rows.collect()} == {"0000000001", "0000000002"}


def test_store_reads_latest_committed_snapshot(spark):
    store = TableStore(spark, _folder("snapshots-"))
    store.create("players", schemas.PLAYERS)
    assert store.read("players", schemas.PLAYERS).count() == 0
    store.write("players", spark.createDataFrame([("Ann", 0.0, 1)], schemas.PLAYERS), 1)
    store.write("players", spark.createDataFrame([("Ann", 0.0, 2)], schemas.PLAYERS), 2)
    assert [r.games for r in store.read("players").collect()] == [2]
    assert store.versions("players") == [0, 1, 2]


WRITING_JOBS = {
    "roster_seats": registration.ingest_rosters, "rejects": registration.roster_rejects,
    "results": result_jobs.record_results, "legacy_winners": legacy.load_legacy_results,
    "damage_cells": turns.dedupe_damage, "turn_log": turns.build_turn_log,
    "standings": standings.refresh_standings, "players": standings.merge_players, "decks": standings.merge_decks,
    "player_list": standings.append_players, "deck_list": standings.append_decks,
}


@pytest.mark.parametrize("table", sorted(WRITING_JOBS))
def test_a_second_run_stores_no_second_copy(spark, small_dir, table):
    store_root = _folder("job-")
    once = spark_rows(WRITING_JOBS[table](spark, small_dir, store_root))
    WRITING_JOBS[table](spark, small_dir, store_root)
    store = TableStore(spark, store_root)
    assert len(store.versions(table)) == 2
    assert_same_rows(spark_rows(store.read(table)), once, table)


def test_replacing_keys_keeps_others_and_drops_withdrawn_rows(spark):
    store = TableStore(spark, _folder("keys-"))
    frame = lambda rows: spark.createDataFrame(rows, "game_key string, winner string")
    store.replace("results", frame([("G1", "Ann"), ("G2", "Bo"), ("G3", "Cy")]))
    # G1 is corrected, G2 no longer has a winner, G3 is not part of this load.
    store.replace_keys("results", frame([("G1", "Zoe")]), frame([("G1", None), ("G2", None)]), "game_key")
    assert sorted(map(tuple, store.read("results").collect())) == [("G1", "Zoe"), ("G3", "Cy")]
