"""Artist credits: a ';'-joined list of names stored as one string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal_pattern(sep: str) -> str:
    # split() takes a Java regex; quote the separator so it is matched literally.
    return "\\Q" + sep + "\\E"


def credit_names(col: str | Column = "artists", sep: str = ";") -> Column:
    """Names of a credit, split exactly: no trimming, case folding or de-duplication.

    Empty names between separators are kept.  A NULL credit gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, _literal_pattern(sep), -1)


def distinct_names(col: str | Column = "artists", sep: str = ";") -> Column:
    """Names of a credit with empty names dropped and repeats counted once."""
    return F.array_distinct(F.array_remove(credit_names(col, sep), ""))


def team_key(names: Column, sep: str = ";") -> Column:
    """Order-insensitive key of a team: names sorted by code point, joined again."""
    return F.concat_ws(sep, F.array_sort(names))
