"""Player and deck standings: true win rates, the legacy attendance figure and upserts.

The number of results R is a scalar subquery (a one-row aggregate evaluated once),
so per-key counts are divided by it without any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchstats.functions.names import month_start, percent
from matchstats.operators.scans import prefix_scan

# Game ids per block when a running count spans the whole league.
LEAGUE_BLOCK = 1 << 20


def seat_outcomes(seats: DataFrame, winners: DataFrame) -> DataFrame:
    """Accepted seats with ``won`` (the seat is its game's winner) and ``finished`` flags."""
    w = winners.select("game_key", F.col("entry_idx").alias("_wi"))
    return (seats.join(w, "game_key", "left")
            .withColumn("finished", F.col("_wi").isNotNull())
            .withColumn("won", F.coalesce(F.col("_wi") == F.col("entry_idx"), F.lit(False)))
            .drop("_wi"))


def result_count(winners: DataFrame) -> Column:
    """The number of results, as a scalar subquery usable in any expression."""
    return winners.agg(F.count(F.lit(1))).scalar()


def _attendance(games, results: Column) -> Column:
    """100 * games / results, dividing first; 0.0 without results."""
    return F.coalesce(percent(games, results), F.lit(0.0))


def player_win_rate(outcomes: DataFrame) -> DataFrame:
    """Games, wins and win rate per player."""
    agg = outcomes.groupBy("player_name").agg(F.count(F.lit(1)).alias("games"),
                                              F.count_if("won").alias("wins"))
    return agg.withColumn("win_rate", percent("wins", "games"))


def deck_win_rate(outcomes: DataFrame) -> DataFrame:
    """Games, wins and win rate per (deck, owner)."""
    decks = outcomes.where(F.col("deck_name").isNotNull())
    agg = decks.groupBy("deck_name", F.col("player_name").alias("owner")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    return agg.withColumn("win_rate", percent("wins", "games"))


def deck_turn_win_ave(outcomes: DataFrame, forms: DataFrame) -> DataFrame:
    """Mean turns of the games each (deck, owner) won; 0.0 when there is no such value.

    ``forms``: one row per game with its saved ``turns`` (the end-of-game form).
    """
    turns = forms.select("game_key", F.col("turns").alias("_turns"))
    decks = outcomes.where(F.col("deck_name").isNotNull()).join(turns, "game_key", "left")
    return decks.groupBy("deck_name", F.col("player_name").alias("owner")).agg(
        F.coalesce(F.avg(F.when(F.col("won"), F.col("_turns"))), F.lit(0.0)).alias("turn_win_ave"))


def player_attendance(seats: DataFrame, winners: DataFrame) -> DataFrame:
    """Games per player and games over all results, as a percentage."""
    games = seats.groupBy("player_name").agg(F.count(F.lit(1)).alias("games"))
    return games.select("player_name", "games", _attendance("games", result_count(winners)).alias("attendance_pct"))


def deck_attendance(seats: DataFrame, winners: DataFrame) -> DataFrame:
    """Games per (deck, owner) and games over all results, as a percentage."""
    games = (seats.where(F.col("deck_name").isNotNull())
             .groupBy("deck_name", F.col("player_name").alias("owner")).agg(F.count(F.lit(1)).alias("games")))
    return games.select("deck_name", "owner", "games",
                        _attendance("games", result_count(winners)).alias("attendance_pct"))


def refresh_standings(outcomes: DataFrame, winners: DataFrame) -> DataFrame:
    """Player games, wins, win rate and attendance percentage."""
    rates = player_win_rate(outcomes)
    return rates.select("player_name", "games", "wins", "win_rate",
                        _attendance("games", result_count(winners)).alias("attendance_pct"))


def _book_best(book: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Per key of a stored book: the largest games, and the row with the largest games
    (then the largest win_rate) for the carried columns."""
    best = F.max(F.struct("games", "win_rate", *[c for c in carry if c != "win_rate"]))
    return book.groupBy(*keys).agg(best.alias("b")).select(
        *keys, F.col("b.games").alias("_book_games"), *[F.col(f"b.{c}").alias(f"_book_{c}") for c in carry])


def merge_players(player_book: DataFrame, seats: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert the batch's seats into the stored players: games add up, touched rates refresh.

    A touched player's rate is what the tracker stored after its last game of the
    batch: 100 * (games - 1) / results, 0.0 without results.
    """
    k = seats.groupBy(F.col("player_name").alias("name")).agg(F.count(F.lit(1)).alias("_k"))
    book = _book_best(player_book, ["name"], ["win_rate"])
    merged = book.join(k, "name", "full")
    games = F.coalesce("_book_games", F.lit(0)) + F.coalesce("_k", F.lit(0))
    fresh = _attendance(games - 1, result_count(winners))
    return merged.select("name", F.when(F.col("_k") > 0, fresh).otherwise(F.col("_book_win_rate")).alias("win_rate"),
                         games.cast("bigint").alias("games"))


def merge_decks(deck_book: DataFrame, seats: DataFrame, winners: DataFrame, turn_ave: DataFrame) -> DataFrame:
    """Upsert keyed by (name, owner): decks sharing a name with another owner never mix."""
    k = (seats.where(F.col("deck_name").isNotNull())
         .groupBy(F.col("deck_name").alias("name"), F.col("player_name").alias("owner"))
         .agg(F.count(F.lit(1)).alias("_k")))
    book = _book_best(deck_book, ["name", "owner"], ["win_rate", "turn_win_ave"])
    ave = turn_ave.select(F.col("deck_name").alias("name"), "owner", F.col("turn_win_ave").alias("_ave"))
    merged = book.join(k, ["name", "owner"], "full").join(ave, ["name", "owner"], "left")
    games = F.coalesce("_book_games", F.lit(0)) + F.coalesce("_k", F.lit(0))
    fresh = _attendance(games - 1, result_count(winners))
    touched = F.col("_k") > 0
    return merged.select(
        "name", "owner",
        F.when(touched, fresh).otherwise(F.col("_book_win_rate")).alias("win_rate"),
        F.when(touched, F.coalesce("_ave", F.lit(0.0))).otherwise(F.col("_book_turn_win_ave")).alias("turn_win_ave"),
        games.cast("bigint").alias("games"))


def append_players(player_book: DataFrame, seats: DataFrame) -> DataFrame:
    """The stored player rows plus one row per new name."""
    new = (seats.select(F.col("player_name").alias("name")).distinct()
           .join(player_book.select("name"), "name", "left_anti"))
    return player_book.unionByName(new.select("name", F.lit(0.0).alias("win_rate"),
                                              F.lit(1).cast("bigint").alias("games")))


def append_decks(deck_book: DataFrame, seats: DataFrame) -> DataFrame:
    """The stored deck rows plus one row per new (deck, owner)."""
    new = (seats.where(F.col("deck_name").isNotNull())
           .select(F.col("deck_name").alias("name"), F.col("player_name").alias("owner")).distinct()
           .join(deck_book.select("name", "owner"), ["name", "owner"], "left_anti"))
    return deck_book.unionByName(new.select("name", "owner", F.lit(0.0).alias("win_rate"),
                                            F.lit(0.0).alias("turn_win_ave"),
                                            F.lit(1).cast("bigint").alias("games")))


def list_players(player_book: DataFrame, seats: DataFrame) -> DataFrame:
    """Distinct player names, stored or seated."""
    return player_book.select("name").unionByName(seats.select(F.col("player_name").alias("name"))).distinct()


def list_decks(deck_book: DataFrame, seats: DataFrame) -> DataFrame:
    """Distinct (deck, owner) pairs, stored or seated."""
    ours = seats.where(F.col("deck_name").isNotNull()).select(
        F.col("deck_name").alias("name"), F.col("player_name").alias("owner"))
    return deck_book.select("name", "owner").unionByName(ours).distinct()


def decks_by_owner(decks: DataFrame, owner: str) -> DataFrame:
    """Deck names of one owner (matched exactly)."""
    return decks.where(F.col("owner") == F.lit(owner)).select("name").distinct()


def games_by_player(players: DataFrame, names: list[str]) -> DataFrame:
    """Stored game counts of the listed names."""
    wanted = players.sparkSession.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")
    return players.join(wanted, "name", "left_semi").select("name", "games")


def attendance_history(seats: DataFrame, winners: DataFrame) -> DataFrame:
    """The rate the tracker stored at each registration: earlier games over earlier results.

    Every count is a blocked prefix scan over game ids (per player, per deck and over
    the whole league), so neither a busy player nor the league is one window partition.
    """
    games = seats.select("game_id").distinct()
    finished = winners.select("game_id", F.lit(1).alias("_won"))
    per_game = games.join(finished, "game_id", "left").withColumn("_all", F.lit(0))
    # One key spans the whole league, so its blocks are large: 2^20 game ids per task,
    # and the table of block totals stays small however many games there are.
    counted = prefix_scan(per_game, ["_all"], "game_id", sums={"_upto": F.coalesce("_won", F.lit(0))},
                          block=LEAGUE_BLOCK)
    earlier_results = counted.select("game_id", (F.col("_upto") - F.coalesce("_won", F.lit(0))).alias("_prior"))
    one = F.lit(1)
    by_player = prefix_scan(seats.select("game_id", "player_name", "deck_name"), ["player_name"], "game_id",
                            sums={"_pg": one})
    decked = seats.where(F.col("deck_name").isNotNull()).select("game_id", "player_name", "deck_name")
    by_deck = prefix_scan(decked, ["deck_name", "player_name"], "game_id", sums={"_dg": one})
    joined = (by_player.join(by_deck, ["game_id", "player_name", "deck_name"], "left")
              .join(earlier_results, "game_id"))
    return joined.select(
        "game_id", "player_name", "deck_name",
        F.coalesce(percent(F.col("_pg") - 1, "_prior"), F.lit(0.0)).alias("player_pct"),
        F.when(F.col("deck_name").isNotNull(),
               F.coalesce(percent(F.col("_dg") - 1, "_prior"), F.lit(0.0))).alias("deck_pct"))


def standings_by_month(outcomes: DataFrame) -> DataFrame:
    """Games, wins and win rate per player and month."""
    agg = outcomes.groupBy("player_name", month_start("game_date").alias("month")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    return agg.withColumn("win_rate", percent("wins", "games"))


def deck_meta_share(seats: DataFrame) -> DataFrame:
    """Seats per (month, deck name) and their share of the month.

    The month's total is an aggregate joined back, so a month's decks are never gathered in one task.
    """
    per = (seats.where(F.col("deck_name").isNotNull())
           .groupBy(month_start("game_date").alias("month"), "deck_name").agg(F.count(F.lit(1)).alias("seats")))
    totals = per.groupBy(F.col("month").alias("_month")).agg(F.sum("seats").alias("_total"))
    return (per.join(totals, F.col("month").eqNullSafe(F.col("_month")))
            .select("month", "deck_name", "seats", (F.col("seats") / F.col("_total")).alias("share")))


def favorite_decks(seats: DataFrame) -> DataFrame:
    """The most played deck of each player and its seats."""
    per = (seats.where(F.col("deck_name").isNotNull())
           .groupBy("player_name", "deck_name").agg(F.count(F.lit(1)).alias("seats")))
    # Most seats first, then the smallest deck name: a per-player aggregate, not a sort.
    pick = F.min(F.struct((-F.col("seats")).alias("neg"), F.col("deck_name").alias("d")))
    return (per.groupBy("player_name").agg(pick.alias("p"))
            .select("player_name", F.col("p.d").alias("deck_name"), (-F.col("p.neg")).alias("seats")))


def win_streaks(outcomes: DataFrame) -> DataFrame:
    """Longest and current run of wins per player over their finished games in game order.

    Runs are found with the gaps-and-islands trick: the running count of losses labels
    each run (a blocked prefix scan per player, since a player sits once per game), so
    the rest is plain aggregation.
    """
    fin = outcomes.where(F.col("finished")).select("player_name", "game_id", "won")
    labelled = prefix_scan(fin, ["player_name"], "game_id", sums={"_run": (~F.col("won")).cast("int")})
    runs = (labelled.where(F.col("won")).groupBy("player_name", "_run")
            .agg(F.count(F.lit(1)).alias("_len")))
    longest = runs.groupBy("player_name").agg(F.max("_len").alias("longest_streak"))
    last = (labelled.groupBy("player_name").agg(F.max(F.struct("game_id", "_run", "won")).alias("_last"))
            .where(F.col("_last.won")).select("player_name", F.col("_last._run").alias("_run")))
    current = last.join(runs, ["player_name", "_run"]).select("player_name", F.col("_len").alias("current_streak"))
    players = outcomes.select("player_name").distinct()
    return (players.join(longest, "player_name", "left").join(current, "player_name", "left")
            .select("player_name", F.coalesce("longest_streak", F.lit(0)).cast("int").alias("longest_streak"),
                    F.coalesce("current_streak", F.lit(0)).cast("int").alias("current_streak")))


def recent_form(outcomes: DataFrame, last: int = 20) -> DataFrame:
    """Wins over each player's ``last`` most recent finished games (by game id).

    The row-number filter is planned as a window group limit, which keeps at most
    ``last`` rows per player in each partition before the shuffle.
    """
    recent = Window.partitionBy("player_name").orderBy(F.col("game_id").desc())
    fin = (outcomes.where(F.col("finished")).withColumn("_n", F.row_number().over(recent))
           .where(F.col("_n") <= last))
    agg = fin.groupBy("player_name").agg(F.count(F.lit(1)).alias("_g"), F.count_if("won").alias("_w"))
    players = outcomes.select("player_name").distinct()
    out = players.join(agg, "player_name", "left")
    return out.select("player_name", F.coalesce("_g", F.lit(0)).cast("int").alias("games"),
                      F.coalesce("_w", F.lit(0)).cast("int").alias("wins"),
                      percent("_w", "_g").alias("win_rate"))


def career_standings(outcomes: DataFrame, legacy_seats: DataFrame, legacy_winners: DataFrame) -> DataFrame:
    """Each player's games, wins and first and last day of play over live and legacy games.

    Legacy seats carry ``played_on``. Seats and wins without a name are left out, and games
    without a winner count as played.
    """
    live = outcomes.select("player_name", F.lit(1).alias("_live"), F.lit(0).alias("_old"),
                           F.col("won").cast("int").alias("_won"), F.col("game_date").alias("_day"))
    old = legacy_seats.where("player_name <> ''").select("player_name", F.lit(0), F.lit(1), F.lit(0), "played_on")
    won = legacy_winners.where("winner <> ''").select("winner", F.lit(0), F.lit(0), F.lit(1), "played_on")
    sums = live.union(old).union(won).groupBy("player_name").agg(
        F.sum("_live").alias("live_games"), F.sum("_old").alias("legacy_games"), F.sum("_won").alias("wins"),
        F.min("_day").alias("first_played"), F.max("_day").alias("last_played"))
    return sums.select("player_name", "live_games", "legacy_games", "wins",
                       percent(F.col("wins"), F.col("live_games") + F.col("legacy_games")).alias("win_rate"),
                       "first_played", "last_played")
