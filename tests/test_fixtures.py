"""Hand-worked cases: a small league, a life ledger, the statistics-screen pods and edge rows.

All players, decks and games here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchstats.functions.names import normalize_name, normalize_optional, parse_integer
from matchstats.operators import ledger, placements, pods, results, rosters, standings
from matchstats.sources.schemas import INPUTS

T0 = dt.datetime(2024, 3, 1, 20, 0, 0)


def _rosters(spark, games):
    """games: list of (game_key, date, [(player, deck, pos), ...]) in entry order."""
    rows = [(key, day, i + 1, p, d, str(pos), T0) for key, day, seats in games for i, (p, d, pos) in enumerate(seats)]
    return spark.createDataFrame(rows, INPUTS["rosters"])


def _finishes(spark, places):
    """places: {game_key: [place per entry, None = blank]}"""
    rows = [(key, i + 1, place, T0) for key, ps in places.items() for i, place in enumerate(ps)]
    return spark.createDataFrame(rows, INPUTS["finishes"])


@pytest.fixture(scope="module")
def small_league(spark):
    day = dt.date(2024, 3, 1)
    games = [
        ("G0", day, [("Ida", "Tidecallers", 2), ("Noor", "Ember court", 1), ("Pim", "Bramble", 3)]),
        ("G1", day + dt.timedelta(1), [("Ida", "Tidecallers", 1), ("Noor", "Bramble", 3), ("Pim", "Bramble", 2),
                                       ("Teo", "Ember court", 4)]),
        ("G2", day + dt.timedelta(2), [("Ida", "Lanterns", 2), ("Noor", "Ember court", 1)]),
        ("G3", day + dt.timedelta(3), [("Noor", "Ember court", 1), ("Teo", "Ember court", 2)]),
    ]
    finishes = {"G0": [2, 1, 3], "G1": [1, 4, 1, 2], "G2": [None, None], "G3": [1, 2]}
    ends = spark.createDataFrame([("G0", 7, None, "Mill", "Drain", T0), ("G1", 5, None, "Burn", None, T0),
                                  ("G3", 12, None, "Win_con", "Win_details", T0)], INPUTS["game_ends"])
    done = rosters.ingest(_rosters(spark, games))
    ids = rosters.game_ids(done.accepted)
    seats = done.accepted.join(ids.select("game_key", "game_id"), "game_key")
    placed = results.placed_seats(seats, _finishes(spark, finishes))
    winners = results.pick_winners(placed)
    return {"seats": seats, "placed": placed, "winners": winners, "ends": ends,
            "outcomes": standings.seat_outcomes(seats, winners)}


def test_winners_follow_the_last_entered_first_place(small_league):
    got = {r.game_key: r.player_name for r in small_league["winners"].collect()}
    assert got == {"G0": "Noor", "G1": "Pim", "G3": "Noor"}


def test_true_win_rate_and_attendance(small_league):
    rates = {r.player_name: (r.games, r.wins, r.win_rate)
             for r in standings.player_win_rate(small_league["outcomes"]).collect()}
    assert rates == {"Noor": (4, 2, 50.0), "Ida": (3, 0, 0.0), "Pim": (2, 1, 50.0), "Teo": (2, 0, 0.0)}
    att = {r.player_name: round(r.attendance_pct, 2)
           for r in standings.player_attendance(small_league["seats"], small_league["winners"]).collect()}
    assert att == {"Noor": 133.33, "Ida": 100.0, "Pim": 66.67, "Teo": 66.67}


def test_last_stored_rate_of_the_old_merge(small_league):
    hist = standings.attendance_history(small_league["seats"], small_league["winners"])
    last = {r.player_name: r.player_pct for r in
            hist.groupBy("player_name").agg(F.max_by("player_pct", "game_id").alias("player_pct")).collect()}
    assert last == {"Noor": 150.0, "Ida": 100.0, "Pim": 100.0, "Teo": 50.0}


def test_deck_rates_keep_owners_apart_and_average_winning_turns(small_league):
    forms = results.latest_game_ends(small_league["ends"])
    ave = {(r.deck_name, r.owner): r.turn_win_ave
           for r in standings.deck_turn_win_ave(small_league["outcomes"], forms).collect()}
    assert ave == {("Ember court", "Noor"): 9.5, ("Bramble", "Noor"): 0.0, ("Tidecallers", "Ida"): 0.0,
                   ("Lanterns", "Ida"): 0.0, ("Ember court", "Teo"): 0.0, ("Bramble", "Pim"): 5.0}
    games = {(r.deck_name, r.owner): r.games for r in standings.deck_win_rate(small_league["outcomes"]).collect()}
    assert games[("Bramble", "Noor")] == 1 and games[("Ember court", "Teo")] == 2


def test_vocabulary_flags_and_placeholders(small_league):
    res = results.record_results(small_league["winners"], small_league["ends"])
    flags = {r.game_id: (r.win_con_known, r.win_details_known) for r in results.classify_results(res).collect()}
    ids = {r.game_key: r.game_id for r in small_league["seats"].select("game_key", "game_id").distinct().collect()}
    assert flags[ids["G0"]] == (True, True)
    assert flags[ids["G1"]] == (True, False)
    assert flags[ids["G3"]] == (False, False)


def test_merge_counts_add_up_across_batches(spark):
    book = spark.createDataFrame([("Testy", 0.0, 1)], INPUTS["player_book"])
    seats = spark.createDataFrame([("Testy",), ("Testy",)], "player_name string")
    none = spark.createDataFrame([], "game_key string")
    once = standings.merge_players(book, seats, none).collect()
    assert [(r.name, r.games) for r in once] == [("Testy", 3)]
    first = standings.merge_players(book, seats.limit(1), none)
    twice = standings.merge_players(first, seats.limit(1), none).collect()
    assert [(r.name, r.games) for r in twice] == [("Testy", 3)]


def test_name_cleaning(spark):
    df = spark.createDataFrame([("  mARK ",), ("ann McKay",), ("o'neil",), ("\t Zéa\n",), ("   ",), (None,)], "v string")
    got = [tuple(r) for r in df.select(normalize_name("v"), normalize_optional("v")).collect()]
    assert got == [("Mark", "Mark"), ("Ann mckay", "Ann mckay"), ("O'neil", "O'neil"), ("Zéa", "Zéa"),
                   ("", None), (None, None)]
    pos = spark.createDataFrame([(" 4 ",), ("+2",), ("-1",), ("x",), ("2nd",), ("1.5",), ("",)], "p string")
    assert [r[0] for r in pos.select(parse_integer("p")).collect()] == [4, 2, -1, None, None, None, None]


def test_broken_games_are_rejected_with_the_first_reason(spark):
    day = dt.date(2024, 1, 1)
    games = [("OK", day, [("Ann", "A", 1), ("Bo", None, 2)]),
             ("BLANK", day, [("  ", "A", 1), ("Bo", "B", 2)]),
             ("TWICE", day, [("ann", "A", 1), (" ANN", "B", 2)]),
             ("POS", day, [("Ann", "A", "x"), ("Bo", "B", 2)])]
    rows = [(k, d, i + 1, p, dk, str(pos), T0) for k, d, seats in games for i, (p, dk, pos) in enumerate(seats)]
    # A conflicting re-upload: the same seat twice at the same time with different decks.
    rows += [("CONFLICT", day, 1, "Ann", "A", "1", T0), ("CONFLICT", day, 1, "Ann", "Z", "1", T0),
             ("CONFLICT", day, 2, "Bo", "B", "2", T0)]
    # A later correction wins over the first upload, and a repeat changes nothing.
    rows += [("FIXED", day, 1, "Ann", "A", "x", T0), ("FIXED", day, 1, "Ann", "A", "1", T0 + dt.timedelta(1)),
             ("FIXED", day, 2, "Bo", "B", "2", T0), ("FIXED", day, 2, "Bo", "B", "2", T0)]
    done = rosters.ingest(spark.createDataFrame(rows, INPUTS["rosters"]))
    reasons = {r.game_key: (r.reason, r.seats) for r in done.rejects.collect()}
    assert reasons == {"BLANK": ("blank_player", 2), "TWICE": ("repeated_player", 2), "POS": ("bad_position", 2),
                       "CONFLICT": ("conflict", 2)}
    accepted = {(r.game_key, r.entry_idx): (r.player_name, r.deck_name, r.order_position) for r in done.accepted.collect()}
    assert accepted == {("OK", 1): ("Ann", "A", 1), ("OK", 2): ("Bo", None, 2),
                        ("FIXED", 1): ("Ann", "A", 1), ("FIXED", 2): ("Bo", "B", 2)}


def test_life_ledger(spark):
    day = dt.date(2024, 1, 1)
    seats = rosters.ingest(_rosters(spark, [("G0", day, [("Ida", "A", 2), ("Noor", "B", 1), ("Pim", "C", 4),
                                                           ("Teo", "D", 3)])])).accepted
    cells = [(1, 1, "Ida", "Noor", 5), (2, 1, "Pim", "Noor", 3), (3, 1, "Ida", "Ida", 2),
             (4, 2, "Noor", "Noor", -4), (5, 2, "Noor", "Pim", None), (6, 3, "Teo", "Pim", 25),
             (6, 3, "Teo", "Pim", 25), (7, 3, "Nobody", "Ghost", 9)]
    damage = spark.createDataFrame([(c, "G0", t, s, g, a, T0) for c, t, s, g, a in cells], INPUTS["damage"])
    marks = spark.createDataFrame([("G0", t, 0, None, T0) for t in (1, 2, 3, 4)], INPUTS["turn_marks"])
    overrides = spark.createDataFrame([("G0", 3, "Pim", 20, T0)], INPUTS["life_overrides"])
    clean = ledger.dedupe_damage(damage)
    lengths = ledger.game_lengths(marks, damage, overrides)
    life = ledger.life_totals(seats, lengths, ledger.damage_taken(clean), ledger.latest_overrides(overrides))
    got = {(r.turn_seq, r.player_name): r.life for r in life.collect()}
    expected = {1: (38, 32, 40, 40), 2: (38, 36, 40, 40), 3: (38, 36, -5, 40), 4: (38, 36, -5, 40)}
    for turn, values in expected.items():
        for name, value in zip(["Ida", "Noor", "Pim", "Teo"], values):
            assert got[(turn, name)] == value
    lines = {r.turn_seq: r.summary for r in ledger.turn_summaries(life, seats).collect()}
    assert lines[3] == "Ida 38, Noor 36, Pim -5, Teo 40"


def test_rounds_and_active_player(spark):
    day = dt.date(2024, 1, 1)
    seats = rosters.ingest(_rosters(spark, [("G0", day, [("Ida", "A", 1), ("Pim", "C", 2)])])).accepted
    marks = spark.createDataFrame([("G0", 1, 0, None, T0), ("G0", 2, 1, "Pim", T0), ("G0", 3, -1, None, T0),
                                   ("G0", 4, -1, None, T0)], INPUTS["turn_marks"])
    clean = ledger.clean_marks(marks)
    assert [r["round"] for r in ledger.round_numbers(clean).orderBy("turn_seq").collect()] == [1, 2, 1, 0]
    active = ledger.active_player(clean, seats).orderBy("turn_seq").collect()
    assert [r.active_player for r in active] == ["Ida", "Pim", "Pim", "Pim"]


def test_report_lines_count_games_and_groups(spark):
    """Thirteen made-up games in four groups of players."""
    day = dt.date(2024, 1, 1)
    # Players, games in that group, how many of them Noor won, and who won the others.
    spec = [(["Ida", "Noor"], 4, 3, "Ida"), (["Ida", "Noor", "Teo"], 6, 2, "Teo"),
            (["Noor", "Teo"], 2, 0, "Teo"), (["Ida", "Noor", "Pim"], 1, 1, "Pim")]
    games, places, n = [], {}, 0
    for players, count, wins, other in spec:
        for i in range(count):
            key = f"P{n:03d}"
            n += 1
            winner = "Noor" if i < wins else other
            games.append((key, day, [(p, f"{p} deck", j + 1) for j, p in enumerate(players)]))
            places[key] = [1 if p == winner else 2 for p in players]
    seats = rosters.ingest(_rosters(spark, games)).accepted
    winners = results.pick_winners(results.placed_seats(seats, _finishes(spark, places)))
    outcomes = standings.seat_outcomes(seats, winners)
    rates = pods.pod_win_rate(outcomes, pods.game_pods(seats))
    wanted = spark.createDataFrame([("Noor",)], "player_name string")
    lines = {r.line for r in pods.player_report(rates, pods.matchups(rates), wanted).collect()}
    assert lines == {
        "Noor won 3/4 - 75.00% pod:Ida Noor",
        "Noor won 2/6 - 33.33% pod:Ida Noor Teo",
        "Noor won 1/1 - 100.00% pod:Ida Noor Pim",
        "Noor {'Ida': '3/3', 'Teo': '1/2', 'Pim': '1/1'}",
    }
    h2h = {r.opponent: (r.wins, r.shared_games, r.pods_won, r.shared_pods)
           for r in pods.matchups(rates).where("player_name = 'Noor'").collect()}
    assert h2h == {"Ida": (6, 11, 3, 3), "Teo": (2, 8, 1, 2), "Pim": (1, 1, 1, 1)}


def test_packed_maps_in_all_dialects(spark):
    legacy = spark.createDataFrame([
        ("L1", dt.date(2024, 1, 1), "Noor:3,Ida:1,Teo:3", "{Noor: 3, Ida: 1, Teo: 2}",
         "{Ember court: 3, Tidecallers: 1, Bramble: 3}", T0),
        ("L2", dt.date(2024, 1, 2), "{Ann: 2, Bo: 1}", "{1:Bo, 2:Ann}", None, T0),
        ("L3", dt.date(2024, 1, 3), "Cy:1,Cy:2,", None, None, T0),
    ], INPUTS["legacy_results"])
    by_place = {(r.game_key, r.place): r.player_name for r in placements.player_by_placement(legacy).collect()}
    assert by_place[("L1", 1)] == "Ida" and by_place[("L1", 3)] == "Noor"
    assert by_place[("L1", 2)] is None
    tokens = {(r.game_key, r.lookup): r.token for r in placements.placement_by_player(legacy, ["teo"]).collect()}
    assert tokens[("L1", "Teo")] == "Teo:3" and tokens[("L1", "teo")] is None
    aligned = {(r.game_key, r.player_name): (r.deck_name, r.position, r.finish_place)
               for r in placements.align_placements(legacy).collect()}
    assert aligned == {("L1", "Noor"): ("Ember court", 3, 3), ("L1", "Ida"): ("Tidecallers", 1, 1),
                       ("L1", "Teo"): ("Bramble", 2, 3),
                       ("L2", "Ann"): (None, 2, 2), ("L2", "Bo"): (None, 1, 1)}
    won = {r.game_key: r.winner for r in placements.load_legacy_results(placements.align_placements(legacy), legacy).collect()}
    assert won == {"L1": "Ida", "L2": "Bo"}


def test_packing_rejects_games_with_a_missing_place(spark):
    placed = spark.createDataFrame(
        [("G1", 1, "Teo", 2), ("G1", 2, "Ida", 1), ("G1", 3, "Noor", 3),
         ("G2", 1, "Ida", 1), ("G2", 2, "Teo", None)],
        "game_key string, entry_idx int, player_name string, finish_place int")
    got = {r.game_key: r.packed for r in placements.pack_placements(placed).collect()}
    assert got == {"G1": "Teo:2,Ida:1,Noor:3,"}
    legacy = spark.createDataFrame([("G1", dt.date(2024, 1, 1), got["G1"], None, None, T0)], INPUTS["legacy_results"])
    back = {r.player_name: r.finish_place for r in placements.align_placements(legacy).collect()}
    assert back == {"Teo": 2, "Ida": 1, "Noor": 3}
