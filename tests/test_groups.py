"""Queries without one exact SQL statement: playgroups, approximate counts and the win model."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from matchstats.operators import components, pods
from matchstats.plans import groups, registration, results, turns
from tests.conftest import data_root


def test_playgroups_equal_union_find(spark, small_dir):
    seats = registration.ingest_rosters(spark, small_dir).select("game_key", "player_name").collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_game = defaultdict(list)
    for r in seats:
        by_game[r.game_key].append(r.player_name)
    for players in by_game.values():
        for p in players:
            a, b = find(players[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(group), len(group)) for group in members.values() for p in group}
    got = {r.player_name: (r.playgroup, r.size) for r in groups.playgroups(spark, small_dir).collect()}
    assert got == expected


def test_a_long_chain_of_players_takes_few_rounds(spark, monkeypatch):
    """500 players who each met only the next one, in shuffled order, and one who played alone."""
    names = [f"P{i:03d}" for i in range(500)]
    random.Random(4).shuffle(names)
    games = [(f"g{i}", player) for i in range(499) for player in names[i:i + 2]] + [("alone", "Zoe")]
    rounds = []
    store = components.stable
    monkeypatch.setattr(components, "stable", lambda df: rounds.append(1) or store(df))
    got = pods.playgroups(spark.createDataFrame(games, "game_key string, player_name string")).collect()
    assert {tuple(r) for r in got} == {(name, "P000", 500) for name in names} | {("Zoe", "Zoe", 1)}
    assert len(rounds) <= 2 * math.log2(500)


def test_exact_counts_meet_the_approximate_bounds(spark, medium_dir):
    seats = registration.ingest_rosters(spark, medium_dir)
    exact = {r.month: r.n for r in seats.groupBy(F.trunc("game_date", "month").alias("month"))
             .agg(F.count_distinct("player_name").alias("n")).collect()}
    got = {r.month: r.players for r in groups.distinct_players_approx(spark, medium_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_percentiles_lie_within_the_rank_bound(spark, medium_dir):
    res = results.record_results(spark, medium_dir).where(F.col("turns").isNotNull())
    sizes = registration.ingest_rosters(spark, medium_dir).groupBy("game_key").agg(F.count("*").alias("pod_size"))
    values = defaultdict(list)
    for r in res.join(sizes, "game_key").collect():
        values[r.pod_size].append(r.turns)
    for r in results.turns_percentiles_approx(spark, medium_dir).collect():
        vals = sorted(values[r.pod_size])
        n = len(vals)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_hold_every_source_above_one_percent(spark, medium_dir):
    cells = turns.dedupe_damage(spark, medium_dir)
    total = cells.count()
    exact = {r.source: r.n for r in cells.groupBy("source").agg(F.count("*").alias("n")).collect()}
    got = {r.source: r.rows for r in groups.top_damage_dealers_approx(spark, medium_dir).collect()}
    assert {s for s, n in exact.items() if n / total >= 0.01} <= set(got)
    assert all(exact[s] / total >= 0.009 and abs(got[s] - exact[s]) <= 0.001 * total for s in got)


def test_opponent_counts_are_exact(spark, small_dir):
    seats = registration.ingest_rosters(spark, small_dir).select("game_key", "player_name").collect()
    by_game = defaultdict(set)
    for r in seats:
        by_game[r.game_key].add(r.player_name)
    opponents = defaultdict(set)
    for players in by_game.values():
        for p in players:
            opponents[p] |= players - {p}
    got = {r.player_name: r.opponents for r in groups.opponent_count_approx(spark, small_dir).collect()}
    assert got == {p: len(o) for p, o in opponents.items()}


def test_win_probability_beats_the_uniform_guess_on_later_games(spark):
    root = os.path.join(data_root(), "sf0.1")
    p = groups.win_probability(spark, root)
    seats = registration.ingest_rosters(spark, root)
    winners = results.pick_winners(spark, root).select("game_key", F.col("entry_idx").alias("_w"))
    sizes = seats.groupBy("game_key").agg(F.count("*").alias("n"))
    per_game = (p.join(winners, "game_key").join(sizes, "game_key")
                .groupBy("game_key").agg(F.sum("p_win").alias("s"), F.min("p_win").alias("lo"), F.max("p_win").alias("hi"),
                                         F.max(F.when(F.col("entry_idx") == F.col("_w"), -F.log("p_win"))).alias("nll"),
                                         F.max(F.log("n")).alias("base")))
    row = per_game.agg(F.avg("nll").alias("nll"), F.avg("base").alias("base"), F.max(F.abs(F.col("s") - 1)).alias("err"),
                       F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count("*").alias("games")).collect()[0]
    assert row.games > 0
    assert row.err <= 1e-6 and row.lo >= 0.0 and row.hi <= 1.0
    assert row.nll <= row.base - 0.005
    trained_before = seats.where(F.col("game_date") >= "2026-01-01").select("game_key").distinct()
    assert p.join(trained_before, "game_key", "left_anti").count() == 0
