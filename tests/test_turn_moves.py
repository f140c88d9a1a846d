"""Turn rows move once, and re-sent rows still count once. The leagues are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from matchstats.operators import ledger
from matchstats.plans.deliveries import TouchedGames
from matchstats.sources.schemas import INPUTS
from matchstats.streaming import jobs
from matchstats.streaming.sources import STATE_STORE

T0 = dt.datetime(2024, 5, 1, 18)
MOVED = "REPARTITION_BY_COL"


def _league(spark):
    seat = [("A", T0.date(), i, name, "D", str(i), T0) for i, name in enumerate(["Ann", "Bo"], 1)]
    # Cell 1 came twice; cells 1 and 2 are equal but for their id. The mark of turn 2 came twice, too.
    cells = [(1, "A", 1, "Ann", "Bo", 5, T0)] * 2 + [(2, "A", 1, "Ann", "Bo", 5, T0), (3, "A", 2, "Bo", "Ann", None, T0)]
    marks = [("A", 1, 1, "Ann", T0)] + [("A", 2, 1, None, T0)] * 2
    rows = {"rosters": seat, "damage": cells, "turn_marks": marks, "life_overrides": []}
    return TouchedGames(spark, {name: spark.createDataFrame(of, INPUTS[name]) for name, of in rows.items()})


def test_the_turn_log_moves_cells_and_marks_once(spark, capsys):
    log = _league(spark).turn_log()
    log.explain()
    # The one move feeds two branches of the plan, so it is printed twice.
    assert capsys.readouterr().out.count(MOVED) == 2
    assert [(r.turn_seq, r.round, r.player_turn, r.turn_events) for r in log.orderBy("turn_seq").collect()] == [
        (1, 2, "Ann", "Ann 40, Bo 30"), (2, 3, "Ann", "Ann 40, Bo 30")]


def test_game_totals_move_the_cells_once(spark, capsys):
    league = _league(spark)
    totals = ledger.game_damage_totals(league.cells, league.accepted)
    league.accepted.explain()
    before = capsys.readouterr().out.count(MOVED)
    totals.explain()
    assert capsys.readouterr().out.count(MOVED) == before + 1
    assert {(r.player_name, r.dealt, r.taken) for r in totals.collect()} == {("Ann", 10, 0), ("Bo", 0, 10)}


def test_the_turn_stream_keeps_only_cell_ids(spark):
    root, work = tempfile.mkdtemp(prefix="tiny-turns-"), tempfile.mkdtemp(prefix="tiny-work-")
    for name, rows in _league(spark).tables.items():
        rows.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    life = jobs.stream_life_totals(spark, root, work)
    assert {(r.turn_seq, r.player_name, r.life) for r in life.collect()} == {(1, "Ann", 40), (1, "Bo", 30), (2, "Ann", 40), (2, "Bo", 30)}
    assert os.listdir(os.path.join(work, "turn-facts-checkpoint", "state")) == ["0"]


def test_many_turn_rows_get_partitions_by_their_number(spark, monkeypatch, capsys):
    monkeypatch.setattr(ledger, "TASK_ROWS", 1)
    league = _league(spark)
    # Every cell comes twice. Turn 2 lies in a block of its own, so it needs what turn 1 left behind.
    life = ledger.life_totals(league.accepted, league.lengths, league.hits.union(league.hits), league.overrides, block=1)
    life.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {(r.turn_seq, r.player_name, r.life) for r in life.collect()} == {(1, "Ann", 40), (1, "Bo", 30), (2, "Ann", 40), (2, "Bo", 30)}


def test_a_stream_saves_what_a_batch_changed_and_leaves_the_session_as_it_was(spark):
    root, work = tempfile.mkdtemp(prefix="tiny-turns-"), tempfile.mkdtemp(prefix="tiny-work-")
    _league(spark).table("damage").coalesce(1).write.parquet(os.path.join(root, "damage.parquet"))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    taken = jobs.stream_damage_taken(spark, root, work)
    assert {(r.turn_seq, r.target, r.damage_taken) for r in taken.collect()} == {(1, "Bo", 10), (2, "Ann", 0)}
    saved = [name for _, _, names in os.walk(os.path.join(work, "turn-facts-checkpoint", "state")) for name in names]
    assert any(name.endswith(".changelog") for name in saved)
    assert {key: spark.conf.get(key, None) for key in STATE_STORE} == before
