"""Misspelled names against a comparison of every name with every other."""

from __future__ import annotations

import itertools
import random

from matchstats.operators.spelling import misspelled_players


def _slips(text: str, letters: str) -> set[str]:
    """Every text one typing slip away."""
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1})


def test_pairs_equal_brute_force(spark):
    # Made-up names over few letters, so that many are one slip apart.
    rng, letters = random.Random(5), "abé𝄞"
    names = sorted({"".join(rng.choices(letters + "AB", k=rng.randint(1, 5))) for _ in range(150)} | {""})
    games = {n: rng.randint(1, 4) for n in names}
    tables = [(f"G{i}", n) for i in range(40) for n in rng.sample(names, 4)]
    met = {frozenset(p) for _, rows in itertools.groupby(tables, lambda r: r[0])
           for p in itertools.combinations([n for _, n in rows], 2)}
    expected = set()
    for a, b in itertools.combinations([n for n in names if n], 2):
        if frozenset((a, b)) not in met and (a.lower() == b.lower() or b.lower() in _slips(a.lower(), letters)):
            likely, other = sorted((a, b), key=lambda n: (-games[n], n))
            expected.add((other, likely, games[other], games[likely]))
    players = spark.createDataFrame(list(games.items()), "name string, games bigint")
    got = misspelled_players(players, spark.createDataFrame(tables, "game_key string, player_name string")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
