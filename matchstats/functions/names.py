"""Column expressions for the text typed on the tracker's forms.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs, newlines, no-break spaces, ...) at either end of a value.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A base-10 integer: ASCII digits with an optional sign.
_INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_name(c) -> Column:
    """Strip, then upper-case the first character and lower-case the rest.

    ``'  ann McVorn '`` becomes ``'Ann mcvorn'``; this is not title case, so ``initcap``
    does not fit. Null stays null; a blank value becomes ``''``.
    """
    s = strip_space(c)
    # Some letters have two as their upper case ("ß" becomes "SS"); only the first stays upper.
    first = F.upper(F.substr(s, F.lit(1), F.lit(1)))
    return F.concat(F.substr(first, F.lit(1), F.lit(1)), F.lower(F.substr(first, F.lit(2))), F.lower(F.substr(s, F.lit(2))))


def normalize_optional(c) -> Column:
    """``normalize_name``, with a blank result turned into null (used for deck names)."""
    return F.nullif(normalize_name(c), F.lit(""))


def parse_integer(c) -> Column:
    """The stripped text as an int when it is a base-10 integer, else null."""
    s = strip_space(c)
    return F.when(s.rlike(_INTEGER), s.try_cast("int"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def percent(numerator, denominator) -> Column:
    """``100 * n / d`` as a double, dividing first; null when ``d`` is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")) * F.lit(100.0)
