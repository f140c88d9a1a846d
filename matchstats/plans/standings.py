"""Jobs over player and deck standings.

Jobs with a ``store_root`` write their tables there first (a new folder under the shared
scratch area by default) and return what was stored; earlier snapshots stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.operators import placements, spelling
from matchstats.operators import standings as ops
from matchstats.plans.league import League
from matchstats.sources.store import job_store


def player_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Wins over games per player; unfinished games count as played."""
    return ops.player_win_rate(League(spark, root).outcomes)


def deck_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Wins over games per deck and owner; decks of the same name with different owners stay apart."""
    return ops.deck_win_rate(League(spark, root).outcomes)


def deck_turn_win_ave(spark: SparkSession, root: str) -> DataFrame:
    """Mean saved length of the games each deck and owner won; 0.0 for decks that never won."""
    league = League(spark, root)
    return ops.deck_turn_win_ave(league.outcomes, league.forms)


def player_attendance(spark: SparkSession, root: str) -> DataFrame:
    """The tracker's legacy 'win rate': a player's games over all results."""
    league = League(spark, root)
    return ops.player_attendance(league.accepted, league.firsts)


def deck_attendance(spark: SparkSession, root: str) -> DataFrame:
    """The tracker's legacy figure per deck and owner: its games over all results."""
    league = League(spark, root)
    return ops.deck_attendance(league.accepted, league.firsts)


def attendance_history(spark: SparkSession, root: str) -> DataFrame:
    """The legacy figure as stored at each registration: earlier games over earlier results."""
    league = League(spark, root)
    return ops.attendance_history(league.seats, league.winners)


def refresh_standings(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Player standings: games, wins, true win rate and the legacy attendance figure.

    Stored as ``standings``, with each deck's win rate and mean winning turns in ``deck_standings``.
    """
    league, store = League(spark, root), job_store(spark, store_root)
    decks = ops.deck_win_rate(league.outcomes).join(
        ops.deck_turn_win_ave(league.outcomes, league.forms), ["deck_name", "owner"])
    store.replace("deck_standings", decks)
    return store.replace("standings", ops.refresh_standings(league.outcomes, league.firsts))


def merge_players(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The player book after adding this data's seats: games add up, touched rates refresh. Stored as ``players``."""
    league = League(spark, root)
    return job_store(spark, store_root).replace(
        "players", ops.merge_players(league.table("player_book"), league.accepted, league.firsts))


def merge_decks(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The deck book after adding this data's seats, keyed by deck name and owner. Stored as ``decks``."""
    league = League(spark, root)
    ave = ops.deck_turn_win_ave(league.outcomes, league.forms)
    return job_store(spark, store_root).replace(
        "decks", ops.merge_decks(league.table("deck_book"), league.accepted, league.firsts, ave))


def append_players(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Stored player list plus newly seen players with one game and rate 0.0 (stored repeats kept).

    The list is the store's ``player_list``, or the player book when nothing is stored yet.
    """
    league, store = League(spark, root), job_store(spark, store_root)
    book = store.read("player_list") if store.exists("player_list") else league.table("player_book")
    return store.replace("player_list", ops.append_players(book, league.accepted))


def append_decks(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Stored deck list plus newly seen (deck, owner) pairs with one game and zero rates.

    The list is the store's ``deck_list``, or the deck book when nothing is stored yet.
    """
    league, store = League(spark, root), job_store(spark, store_root)
    book = store.read("deck_list") if store.exists("deck_list") else league.table("deck_book")
    return store.replace("deck_list", ops.append_decks(book, league.accepted))


def list_players(spark: SparkSession, root: str) -> DataFrame:
    """Every known player name, stored or seated."""
    league = League(spark, root)
    return ops.list_players(league.table("player_book"), league.accepted)


def list_decks(spark: SparkSession, root: str) -> DataFrame:
    """Every known (deck, owner) pair, stored or seated."""
    league = League(spark, root)
    return ops.list_decks(league.table("deck_book"), league.accepted)


def decks_by_owner(spark: SparkSession, root: str, owner: str | None = None) -> DataFrame:
    """Deck names of ``owner``; without one, of the owner with the most decks."""
    league = League(spark, root)
    decks = ops.list_decks(league.table("deck_book"), league.accepted)
    if owner is not None:
        return ops.decks_by_owner(decks, owner)
    busiest = (decks.groupBy("owner").agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("owner").alias("o"))).alias("b"))
               .select(F.col("b.o").alias("owner")))
    return decks.join(F.broadcast(busiest), "owner", "left_semi").select("name").distinct()


def games_by_player(spark: SparkSession, root: str, names: list[str] | DataFrame | None = None) -> DataFrame:
    """Stored game counts of the listed names, matched exactly; unknown names give no row.

    ``names`` is a list or a one-column DataFrame; by default the raw spellings typed on
    the rosters are looked up, so only those already in normalized form find a row.
    """
    league = League(spark, root)
    players = ops.merge_players(league.table("player_book"), league.accepted, league.firsts)
    if names is None:
        names = league.table("rosters").select(F.col("player").alias("name"))
    if isinstance(names, DataFrame):
        wanted = names.select(names.columns[0]).toDF("name").distinct()
        return players.join(wanted, "name", "left_semi").select("name", "games")
    return ops.games_by_player(players, names)


def standings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Games, wins and win rate of each player per calendar month of play."""
    return ops.standings_by_month(League(spark, root).outcomes)


def deck_meta_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's seats taken by each deck name."""
    return ops.deck_meta_share(League(spark, root).accepted)


def favorite_decks(spark: SparkSession, root: str) -> DataFrame:
    """Each player's most played deck (ties to the smallest name)."""
    return ops.favorite_decks(League(spark, root).accepted)


def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest and current run of consecutive wins of each player, in game order."""
    return ops.win_streaks(League(spark, root).ordered_outcomes)


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Each player's wins over their 20 most recent finished games."""
    return ops.recent_form(League(spark, root).ordered_outcomes)


def career_standings(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Each player's career over live games and those of the older tracker.

    The older games are stored as ``legacy_seats`` and ``legacy_winners``, once per game
    however often they are loaded, and the careers count what is stored.
    """
    league, store = League(spark, root), job_store(spark, store_root)
    played = league.legacy.select("game_key", "played_on").distinct()
    seats = store.replace_keys("legacy_seats", league.aligned.join(played, "game_key"), league.legacy, "game_key")
    winners = store.replace_keys("legacy_winners", placements.load_legacy_results(league.aligned, league.legacy),
                                 league.legacy, "game_key")
    return ops.career_standings(league.outcomes, seats, winners)


def misspelled_players(spark: SparkSession, root: str) -> DataFrame:
    """Names that are probably one person typed two ways, so that split standings can be joined."""
    league = League(spark, root)
    players = ops.merge_players(league.table("player_book"), league.accepted, league.firsts)
    return spelling.misspelled_players(players, league.accepted)
