"""Statistics by group of players (pod), head-to-head records and playgroups.

Fan-out control: pairs of players are never formed per game. Games are first reduced
to one row per (player, pod) (or per deck line-up), and only those distinct rows are
expanded into pairs, so the cost follows the number of distinct pods, and a pair's
expansion is bounded by the size of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchstats.functions.names import percent
from matchstats.operators.components import connected_components
from matchstats.session import stable


def game_pods(seats: DataFrame) -> DataFrame:
    """game_key, pod (sorted distinct player names) and pod_size (number of seats)."""
    return seats.groupBy("game_key").agg(
        F.array_sort(F.collect_set("player_name")).alias("pod"), F.count(F.lit(1)).cast("int").alias("pod_size"))


def pod_win_rate(outcomes: DataFrame, pods: DataFrame) -> DataFrame:
    """Games, wins and win rate of each player in each exact pod."""
    agg = (outcomes.select("game_key", "player_name", "won").join(pods.select("game_key", "pod"), "game_key")
           .groupBy("player_name", "pod").agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")))
    return agg.withColumn("win_rate", percent("wins", "games"))


def matchups(pod_rates: DataFrame) -> DataFrame:
    """Head-to-head per ordered pair, from the per-(player, pod) rows.

    Each (player, pod) row is distinct, so summing over the pods shared with an
    opponent gives shared games and wins, and counting them gives distinct pods.
    """
    pairs = (pod_rates.select("player_name", "games", "wins", F.explode("pod").alias("opponent"))
             .where(F.col("opponent") != F.col("player_name")))
    return pairs.groupBy("player_name", "opponent").agg(
        F.sum("wins").cast("bigint").alias("wins"), F.sum("games").cast("bigint").alias("shared_games"),
        F.count_if(F.col("wins") > 0).alias("pods_won"), F.count(F.lit(1)).alias("shared_pods"))


def _two_decimals(wins, games) -> F.Column:
    """100 * wins / games rounded half up to hundredths, always with two decimals.

    Integer arithmetic, so no binary fraction decides a rounding.
    """
    hundredths = F.floor((F.col(wins).cast("long") * 20000 + F.col(games)) / (F.col(games) * 2)).cast("long")
    return F.concat((hundredths / 100).cast("long").cast("string"), F.lit("."),
                    F.lpad((hundredths % 100).cast("string"), 2, "0"))


def player_report(pod_rates: DataFrame, head_to_head: DataFrame, wanted: DataFrame) -> DataFrame:
    """Statistics-screen lines of the wanted players (``wanted``: one column ``player_name``)."""
    wanted = wanted.select("player_name").distinct()
    pods = (pod_rates.join(wanted, "player_name", "left_semi").where(F.col("wins") > 0)
            .select("player_name", F.lit("pod").alias("kind"),
                    F.concat(F.col("player_name"), F.lit(" won "), F.col("wins").cast("string"), F.lit("/"),
                             F.col("games").cast("string"), F.lit(" - "), _two_decimals("wins", "games"),
                             F.lit("% pod:"), F.array_join("pod", " ")).alias("line")))
    entries = (head_to_head.join(wanted, "player_name", "left_semi")
               .groupBy("player_name")
               .agg(F.array_sort(F.collect_list(F.struct(
                   (-F.col("shared_pods")).alias("k"), F.col("opponent").alias("o"),
                   F.format_string("'%s': '%d/%d'", "opponent", "pods_won", "shared_pods").alias("t")))).alias("e")))
    seated = pod_rates.select("player_name").distinct().join(wanted, "player_name", "left_semi")
    heads = (seated.join(entries, "player_name", "left")
             .select("player_name", F.lit("matchup").alias("kind"),
                     F.concat(F.col("player_name"), F.lit(" {"),
                              F.coalesce(F.array_join(F.col("e.t"), ", "), F.lit("")), F.lit("}")).alias("line")))
    return pods.unionByName(heads)


def win_rate_by_position(outcomes: DataFrame, pods: DataFrame) -> DataFrame:
    """Seats of finished games counted by table size and turn position, with their wins."""
    fin = outcomes.where(F.col("finished")).join(pods.select("game_key", "pod_size"), "game_key")
    agg = fin.groupBy("pod_size", "order_position").agg(F.count(F.lit(1)).alias("games"),
                                                        F.count_if("won").alias("wins"))
    return agg.withColumn("win_rate", percent("wins", "games"))


def deck_matchups(outcomes: DataFrame) -> DataFrame:
    """Deck-against-deck record over finished games, owners ignored, mirror pairs included.

    Games are reduced to their deck line-up (deck -> seats, winning deck) and identical
    line-ups are counted together; pairs are formed per distinct line-up. For decks a
    and b with c_a and c_b seats, a line-up gives c_a * c_b meetings (c_a * (c_a - 1)
    for a mirror), and a winning seat of deck a wins all of its own meetings.
    """
    fin = outcomes.where(F.col("finished") & F.col("deck_name").isNotNull())
    per_deck = fin.groupBy("game_key", "deck_name").agg(F.count(F.lit(1)).alias("c"),
                                                       F.count_if("won").alias("w"))
    lineups = per_deck.groupBy("game_key").agg(
        F.array_sort(F.collect_list(F.struct("deck_name", "c", "w"))).alias("lineup"))
    counted = lineups.groupBy("lineup").agg(F.count(F.lit(1)).alias("n"))
    a = counted.select("lineup", "n", F.explode("lineup").alias("a"))
    ab = a.select("n", "a", F.explode("lineup").alias("b"))
    meet = F.when(F.col("a.deck_name") == F.col("b.deck_name"), F.col("a.c") * (F.col("a.c") - 1)) \
        .otherwise(F.col("a.c") * F.col("b.c"))
    won = F.when(F.col("a.deck_name") == F.col("b.deck_name"), F.col("a.w") * (F.col("a.c") - 1)) \
        .otherwise(F.col("a.w") * F.col("b.c"))
    pairs = ab.select(F.col("a.deck_name").alias("deck_name"), F.col("b.deck_name").alias("opponent_deck"),
                      (meet * F.col("n")).alias("_m"), (won * F.col("n")).alias("_w")).where(F.col("_m") > 0)
    agg = pairs.groupBy("deck_name", "opponent_deck").agg(F.sum("_m").cast("bigint").alias("meetings"),
                                                         F.sum("_w").cast("bigint").alias("wins"))
    return agg.withColumn("win_rate", percent("wins", "meetings"))


def deck_win_rate_by_position(outcomes: DataFrame, pods: DataFrame) -> DataFrame:
    """Win rate of each deck name by turn position and table size, over finished games."""
    fin = (outcomes.where(F.col("finished") & F.col("deck_name").isNotNull())
           .join(pods.select("game_key", "pod_size"), "game_key"))
    agg = fin.groupBy("deck_name", "pod_size", "order_position").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
    return agg.withColumn("win_rate", percent("wins", "games"))


def rivalries(head_to_head: DataFrame, min_games: int = 5) -> DataFrame:
    """Pairs of players with at least ``min_games`` shared games and both sides' wins.

    One row per unordered pair (player_a < player_b by code point), built from the
    head-to-head rows of both directions with one aggregation, no self-join.
    """
    pair_a = F.least("player_name", "opponent")
    pair_b = F.greatest("player_name", "opponent")
    first = F.col("player_name") == pair_a
    agg = (head_to_head.groupBy(pair_a.alias("player_a"), pair_b.alias("player_b"))
           .agg(F.max("shared_games").alias("shared_games"),
                F.sum(F.when(first, F.col("wins")).otherwise(0)).cast("bigint").alias("wins_a"),
                F.sum(F.when(~first, F.col("wins")).otherwise(0)).cast("bigint").alias("wins_b")))
    return (agg.where(F.col("shared_games") >= min_games)
            .withColumn("others_won", F.col("shared_games") - F.col("wins_a") - F.col("wins_b")))


def opponent_counts(pod_rates: DataFrame) -> DataFrame:
    """Distinct opponents per player, counted exactly in two aggregation stages."""
    pairs = (pod_rates.select("player_name", F.explode("pod").alias("opponent"))
             .where(F.col("opponent") != F.col("player_name")).distinct())
    per = pairs.groupBy("player_name").agg(F.count(F.lit(1)).alias("opponents"))
    players = pod_rates.select("player_name").distinct()
    return players.join(per, "player_name", "left").select(
        "player_name", F.coalesce("opponents", F.lit(0)).cast("bigint").alias("opponents"))


def distinct_players_by_month(seats: DataFrame) -> DataFrame:
    """Distinct players per month, exactly, as two aggregation stages."""
    month = F.trunc("game_date", "month").alias("month")
    return (seats.select(month, "player_name").distinct()
            .groupBy("month").agg(F.count(F.lit(1)).alias("players")))


def playgroups(seats: DataFrame) -> DataFrame:
    """Connected components of the player graph, labelled by their smallest player name.

    Each player of a game is linked with the game's smallest name, so no player pairs are
    formed. The links are stored once, and the number of search rounds grows with the
    logarithm of the longest chain of players.
    """
    hub = F.min("player_name").over(Window.partitionBy("game_key"))
    links = stable(seats.select(F.col("player_name").alias("a"), hub.alias("b")).distinct())
    found = connected_components(links).withColumnRenamed("id", "a")
    labels = links.select("a").distinct().join(found, "a", "left").select(
        F.col("a").alias("player_name"), F.coalesce("component", "a").alias("playgroup"))
    sizes = labels.groupBy("playgroup").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "playgroup").select("player_name", "playgroup", "size")
