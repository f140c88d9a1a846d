"""The registration job and the nightly load that writes the league's stored tables.

Stages and what each reads and writes:

1. register: raw rosters -> ``seats`` (with game ids), ``rejects``, ``players``, ``decks``
2. results: stored ``seats`` + finishes + end-of-game forms -> ``winners``
3. turn log: stored ``seats`` + damage, marks and typed life -> ``turns``
4. standings: stored ``seats`` + stored ``winners`` -> ``standings``, ``deck_standings``

Tables of games are stored in parts, and a load writes only the parts that hold its games,
replacing their rows. So running a stage again (after a failure or on the same input)
leaves the table as one run would. Game ids continue after the largest stored id; games
already stored keep theirs. A withdrawn win or a game that turns out broken is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.operators import ledger, results, standings
from matchstats.operators.scans import dense_order_ids
from matchstats.plans.league import League
from matchstats.session import fresh_folder
from matchstats.sources import schemas
from matchstats.sources.store import TableStore

STORED = {
    "seats": schemas.SEATS, "rejects": schemas.REJECTS, "players": schemas.PLAYERS, "decks": schemas.DECKS,
    "winners": schemas.WINNERS, "turns": schemas.TURNS, "standings": schemas.STANDINGS,
}
SEAT_COLS = [f.name for f in schemas.SEATS.fields]


def open_store(spark: SparkSession, store_root: str | None) -> TableStore:
    """Open (and create when absent) the stored league tables under ``store_root``."""
    store = TableStore(spark, store_root or fresh_folder(spark, "league-store"))
    for table, schema in STORED.items():
        store.create(table, schema)
    return store


def number_new_games(stored_seats: DataFrame, accepted: DataFrame) -> DataFrame:
    """game_key -> game_id for every accepted game: stored games keep their id, new games
    continue after the largest stored id in (game_date, game_key) order."""
    known = stored_seats.select("game_key", "game_id").distinct()
    fresh = (accepted.groupBy("game_key").agg(F.max("game_date").alias("game_date"))
             .join(known, "game_key", "left_anti"))
    start = stored_seats.agg(F.coalesce(F.max("game_id"), F.lit(-1)) + 1).scalar()
    numbered = (dense_order_ids(fresh, ["game_date", "game_key"], "_n")
                .select("game_key", (start + F.col("_n")).alias("game_id")))
    return known.unionByName(numbered)


def stage_register(store: TableStore, league: League) -> DataFrame:
    """Store accepted seats with continued game ids, quarantine rejects, upsert players and decks."""
    seats = stage_seats(store, league)
    winners = _winners(seats, league)
    store.write("players", standings.merge_players(league.table("player_book"), seats, winners),
                store.next_version("players"))
    outcomes = standings.seat_outcomes(seats, winners)
    ave = standings.deck_turn_win_ave(outcomes, league.forms)
    store.write("decks", standings.merge_decks(league.table("deck_book"), seats, winners, ave),
                store.next_version("decks"))
    return seats


def stage_seats(store: TableStore, league: League, covered: DataFrame | None = None) -> DataFrame:
    """Store accepted seats with continued game ids and quarantine rejects.

    Every game on this load's rosters (or in ``covered``) is replaced: a corrected game
    keeps its id, and one that is now broken moves from the seats to the rejects.
    """
    ids = number_new_games(store.read("seats", schemas.SEATS), league.accepted)
    loaded = covered if covered is not None else league.table("rosters")
    seats = store.replace_keys("seats", league.accepted.join(ids, "game_key").select(*SEAT_COLS), loaded, "game_key")
    store.replace_keys("rejects", league.rejects, loaded, "game_key")
    return seats


def _broken(store: TableStore, league: League) -> DataFrame:
    """Games on this load's rosters that are quarantined."""
    return store.read_keys("rejects", schemas.REJECTS, league.table("rosters"), "game_key").select("game_key")


def _winners(seats: DataFrame, league: League) -> DataFrame:
    return results.pick_winners(results.placed_seats(seats, league.table("finishes")))


def stage_results(store: TableStore, league: League, covered: DataFrame | None = None) -> DataFrame:
    """Store one result per won game of the stored seats.

    Games with finish places in this load (or in ``covered``) are replaced, also when they
    no longer have a winner, and results of games that are now broken go.
    """
    if covered is None:
        covered = league.table("finishes").select("game_key").unionByName(_broken(store, league))
    seats = store.read_keys("seats", schemas.SEATS, covered, "game_key")
    return store.replace_keys("winners", results.record_results(_winners(seats, league), league.table("game_ends")),
                              covered, "game_key")


def stage_turn_log(store: TableStore, league: League, covered: DataFrame | None = None) -> DataFrame:
    """Store the turn log of the stored games, replacing the games with turns in this load (or in ``covered``)."""
    if covered is None:
        covered = league.lengths.select("game_key").unionByName(_broken(store, league))
    seats = store.read_keys("seats", schemas.SEATS, covered, "game_key")
    fresh = ledger.turn_log(seats, league.lengths, league.hits, league.overrides, league.table("turn_marks"))
    return store.replace_keys("turns", fresh, covered, "game_key")


def stage_standings(store: TableStore, league: League) -> DataFrame:
    """Store player standings and deck standings rebuilt from stored seats and results."""
    seats = store.read("seats", schemas.SEATS)
    # The winning seat is the one whose player is the stored winner.
    stored_w = store.read("winners", schemas.WINNERS).select("game_key", F.col("winner").alias("player_name"))
    winners = seats.join(stored_w, ["game_key", "player_name"]).select(*SEAT_COLS)
    outcomes = standings.seat_outcomes(seats, winners)
    table = standings.refresh_standings(outcomes, winners)
    forms = store.read("winners", schemas.WINNERS).select("game_key", "turns")
    decks = (standings.deck_win_rate(outcomes)
             .join(standings.deck_turn_win_ave(outcomes, forms), ["deck_name", "owner"]))
    store.write("deck_standings", decks, store.next_version("deck_standings"))
    return store.write("standings", table, store.next_version("standings"))


def register_games(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Number accepted games, store their seats, quarantine rejects and upsert standings.

    Writes into ``store_root`` (a new folder under the shared scratch area by default)
    and returns the stored seats as read back.
    """
    store = open_store(spark, store_root)
    stage_register(store, League(spark, root, ingest_once=True))
    return store.read("seats", schemas.SEATS)


def nightly_league_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Run registration, results, turn log and standings in order; report each table's rows."""
    store = open_store(spark, store_root)
    league = League(spark, root, ingest_once=True)
    stage_register(store, league)
    stage_results(store, league)
    stage_turn_log(store, league)
    stage_standings(store, league)
    out = None
    for table in ["seats", "rejects", "players", "decks", "winners", "turns", "standings"]:
        counted = store.rows(table)
        out = counted if out is None else out.unionByName(counted)
    return out
