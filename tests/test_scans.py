"""The blocked prefix scan and the global numbering agree with their direct definitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchstats.operators.ledger import damage_matrix, damage_taken, dedupe_damage, life_totals, seated_cells, turn_log
from matchstats.operators.scans import dense_order_ids, prefix_scan


def _rows(seed: int, keys: int, length: int):
    rng = random.Random(seed)
    out = []
    for k in range(keys):
        # One key is much longer than the rest, as a busy game would be.
        n = length * 20 if k == 0 else rng.randint(1, length)
        seqs = rng.sample(range(-5, n * 3), n)
        for s in seqs:
            value = None if rng.random() < 0.3 else rng.randint(-9, 9)
            tick = None if rng.random() < 0.6 else f"p{rng.randint(0, 5)}"
            out.append((f"k{k}", s, value, tick))
    return out


@pytest.mark.parametrize("seed, block", [(1, 1), (2, 3), (3, 7), (4, 1024)])
def test_blocked_scan_equals_window(spark, seed, block):
    df = spark.createDataFrame(_rows(seed, 6, 30), "key string, seq int, v int, tick string")
    got = prefix_scan(df, ["key"], "seq", sums={"total": "v"}, lasts={"last_tick": "tick"}, block=block,
                      steps=[{"again": ("sum", F.col("total"))}])
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    direct = (df.withColumn("total", F.coalesce(F.sum("v").over(w), F.lit(0)))
              .withColumn("last_tick", F.last("tick", ignorenulls=True).over(w))
              .withColumn("again", F.sum("total").over(w)))
    cols = ["key", "seq", "v", "tick", "total", "last_tick", "again"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, direct.select(*cols).collect()))


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_ids_follow_the_sort_order(spark, partitions):
    rng = random.Random(partitions)
    rows = [(f"g{rng.randint(0, 10**6):07d}-{i}", rng.randint(0, 40)) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, day int")
    got = {r.key: r.gid for r in dense_order_ids(df, ["day", "key"], "gid", partitions).collect()}
    expected = {key: i for i, (day, key) in enumerate(sorted((d, k) for k, d in rows))}
    assert got == expected


def test_dense_ids_of_nothing(spark):
    df = spark.createDataFrame([], "key string, day int")
    assert dense_order_ids(df, ["day", "key"], "gid").count() == 0


@pytest.mark.parametrize("block", [1, 3, 8, 1024])
def test_life_equals_a_turn_by_turn_loop_in_games_longer_than_a_block(spark, block):
    rng = random.Random(block)
    turns, names = {"g1": 30, "g2": 8, "g3": 1}, ["Ann", "Bo", "Cy"]
    seats = [(g, n, i) for g in turns for i, n in enumerate(names, 1)]
    # Turns below 1 and players nobody seated change nothing.
    cells = {(g, rng.randint(-1, m), rng.choice([*names, "Nobody"])): rng.randint(-4, 9) for g, m in turns.items() for _ in range(m)}
    typed = {(g, rng.randint(0, m), rng.choice([*names, "Nobody"])): rng.randint(-5, 60) for g, m in turns.items() for _ in range(m // 5)}
    got = life_totals(spark.createDataFrame(seats, "game_key string, player_name string, entry_idx int"),
                      spark.createDataFrame(list(turns.items()), "game_key string, turns int"),
                      spark.createDataFrame([(*k, v) for k, v in cells.items()],
                                            "game_key string, turn_seq int, target string, damage_taken bigint"),
                      spark.createDataFrame([(*k, v) for k, v in typed.items()],
                                            "game_key string, turn_seq int, player_name string, override bigint"),
                      with_entry=True, block=block)
    expected = []
    for game, name, entry in seats:
        life = 40
        for turn in range(1, turns[game] + 1):
            life = typed.get((game, turn, name), life) - cells.get((game, turn, name), 0)
            expected.append((game, turn, name, life, entry))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_turn_lines_and_grids_are_spread_over_turns_after_the_last_exchange(spark):
    seats = spark.createDataFrame([("g1", 0, "Ann", 1), ("g1", 0, "Bo", 2)], "game_key string, game_id bigint, player_name string, entry_idx int")
    damage = spark.createDataFrame([(1, "g1", 2, "Ann", "Bo", 7), (1, "g1", 2, "Ann", "Bo", 7)],
                                   "cell_id bigint, game_key string, turn_seq int, source string, target string, amount int")
    lengths = spark.createDataFrame([("g1", 3)], "game_key string, turns int")
    typed = spark.createDataFrame([], "game_key string, turn_seq int, player_name string, override bigint")
    marks = spark.createDataFrame([("g1", 2, 1, "Bo")], "game_key string, turn_seq int, round_delta int, selected_player string")
    cells = dedupe_damage(damage, with_block=True)
    log = turn_log(seats, lengths, damage_taken(cells), typed, marks)
    grid = damage_matrix(seated_cells(cells, seats, lengths), seats, lengths)
    # The plan is printed from its last step down, so whatever moves rows must stand below the step that repeats them.
    for df in (log, grid):
        assert _plan(df).index("Generate explode") < _plan(df).index("Exchange")
    assert sorted(tuple(r)[2:] for r in log.collect()) == [
        (1, 1, "Ann", "Ann 40, Bo 40"), (2, 2, "Bo", "Ann 40, Bo 33"), (3, 2, "Bo", "Ann 40, Bo 33")]
    assert {(r.turn_seq, r.source): r.cells for r in grid.collect() if any(r.cells)} == {(2, "Ann"): [None, 7]}
