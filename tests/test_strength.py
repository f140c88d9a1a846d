"""Deck strengths equal the exact maximum, found here by Newton steps on all values at once. The league is made up."""

from __future__ import annotations

import random

import numpy as np

from matchstats.operators import strength
from matchstats.operators.strength import deck_strength

SCHEMA = "game_key string, player_name string, deck_name string, won boolean, finished boolean"


def _league(seed: int, games: int):
    rng = random.Random(seed)
    rows = []
    for g in range(games):
        # P0 sits at every third table and prefers the strong deck D0; some seats name no deck.
        players = rng.sample([f"P{i}" for i in range(1, 25)], rng.randint(1, 5)) + (["P0"] if g % 3 == 0 else [])
        decks = ["D0" if p == "P0" and rng.random() < 0.7 else rng.choice([None, *(f"D{i}" for i in range(12))]) for p in players]
        weights = [(3 if p == "P0" else 1) * (4 if d == "D0" else 1) for p, d in zip(players, decks, strict=True)]
        winner = rng.choices(range(len(players)), weights)[0]
        rows += [(f"g{g}", p, d, i == winner, True) for i, (p, d) in enumerate(zip(players, decks, strict=True))]
    return rows


def _exact(rows):
    names = sorted({("p", r[1]) for r in rows} | {("d", r[2]) for r in rows if r[2]})
    at = {n: i for i, n in enumerate(names)}
    games = {}
    for game, player, deck, won, _ in rows:
        x = np.zeros(len(names))
        x[at["p", player]] = 1
        if deck:
            x[at["d", deck]] = 1
        games.setdefault(game, []).append((x, won))
    values = np.zeros(len(names))
    for _ in range(30):
        slope, bend = -values, np.eye(len(names))
        for seats in games.values():
            x = np.array([s[0] for s in seats])
            p = np.exp(x @ values)
            p /= p.sum()
            slope = slope + x.T @ (np.array([s[1] for s in seats], float) - p)
            bend = bend + x.T @ (np.diag(p) - np.outer(p, p)) @ x
        values = values + np.linalg.solve(bend, slope)
    return {name: values[i] for (kind, name), i in at.items() if kind == "d"}


def test_strengths_are_the_exact_maximum(spark):
    rows = _league(5, 400)
    unfinished = [("open", "P1", "Unplayed", False, False)]
    got = {r.deck_name: r for r in deck_strength(spark.createDataFrame(rows + unfinished, SCHEMA)).collect()}
    exact = _exact(rows)
    assert got.keys() == exact.keys()
    for deck, strength in exact.items():
        assert abs(got[deck].strength - strength) < 0.01
        assert got[deck].seats == sum(r[2] == deck for r in rows)
        assert got[deck].wins == sum(r[2] == deck and r[3] for r in rows)


def test_no_finished_games_give_no_decks(spark):
    assert deck_strength(spark.createDataFrame([("g", "Ann", "D", False, False)], SCHEMA)).count() == 0


def test_steps_store_numbers_instead_of_names(spark, monkeypatch):
    tables, write = [], strength._written
    monkeypatch.setattr(strength, "_written", lambda df: tables.append(df.columns) or write(df))
    # As with very many names: no table of names is sent to all tasks.
    monkeypatch.setattr(strength, "BROADCAST_ROWS", 0)
    rows = _league(6, 60)
    got = {r.deck_name: r.strength for r in deck_strength(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {deck: abs(got[deck] - exact) < 0.01 for deck, exact in _exact(rows).items()} == dict.fromkeys(got, True)
    steps = [columns for columns in tables if "g" in columns]
    assert steps and not any("name" in columns for columns in steps)
