"""Finding names that are probably one person typed two ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchstats.session import stable


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether two texts are equal or differ by one inserted, deleted, replaced or swapped character."""
    def swapped(i: Column) -> Column:
        pair = F.concat(F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)))
        return F.concat(F.substring(a, F.lit(1), i - 1), pair, F.substring(a, i + 2, F.length(a))) == b

    swaps = F.when((F.length(a) == F.length(b)) & (F.length(a) > 1) & (F.levenshtein(a, b) == 2),
                   F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped))
    return (F.levenshtein(a, b) <= 1) | F.coalesce(swaps, F.lit(False))


def misspelled_players(players: DataFrame, seats: DataFrame) -> DataFrame:
    """Pairs of names one typing slip apart in lower case that never sat in the same game.

    Two such names are equal once the right character is left out of one or both. So each
    name is listed under itself and under every form with one character left out, and only
    names that share a form are compared. ``likely_name`` has more games; ties go to the
    smaller name. Empty names are left out.
    """
    named = players.where("name <> ''").select("name", "games", F.lower("name").alias("_low"))
    size = F.length("_low")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(
        F.concat(F.substring(F.col("_low"), F.lit(1), i - 1), F.substring(F.col("_low"), i + 1, size))))
    forms = named.withColumn("_form", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("_low")), shorter))))
    x, y = forms.alias("x"), forms.alias("y")
    close = (x.join(y, (F.col("x._form") == F.col("y._form")) & (F.col("x.name") < F.col("y.name")))
             .where(one_slip_apart(F.col("x._low"), F.col("y._low")))
             .select(F.col("x.name").alias("a"), F.col("x.games").alias("a_games"),
                     F.col("y.name").alias("b"), F.col("y.games").alias("b_games")).distinct())
    # Read twice below; there are few such pairs.
    close = stable(close)
    sat = seats.select("game_key", "player_name")
    together = (close.select("a", "b").join(sat.withColumnRenamed("player_name", "a"), "a")
                .join(sat.withColumnRenamed("player_name", "b"), ["game_key", "b"]).select("a", "b").distinct())
    first = F.col("a_games") >= F.col("b_games")
    return close.join(together, ["a", "b"], "left_anti").select(
        F.when(first, F.col("b")).otherwise(F.col("a")).alias("name"),
        F.when(first, F.col("a")).otherwise(F.col("b")).alias("likely_name"),
        F.least("a_games", "b_games").alias("games"), F.greatest("a_games", "b_games").alias("likely_games"))
