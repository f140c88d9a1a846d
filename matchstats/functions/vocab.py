"""Vocabularies of the end-of-game form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known win conditions, in the tracker's order.
WIN_CONDITIONS = ["COMBAT", "BURN", "MILL", "CONCEDE", "ALT"]
# Known win details, in the tracker's order.
WIN_DETAILS = ["GREG", "COMBO", "OVERRUN", "COMMANDER", "DRAIN", "ARISTOCRATS", "FIREBALL",
               "PAPER_CUTS", "STANDARD"]
# Style written on every result: the tracker records only this format.
RESULT_STYLE = "Commander"
# Life total every player starts a game with.
STARTING_LIFE = 40


def in_vocabulary(c, words: list[str]) -> Column:
    """True when the text, upper-cased, is one of ``words``; false for null."""
    return F.coalesce(F.upper(F.col(c) if isinstance(c, str) else c).isin(words), F.lit(False))
