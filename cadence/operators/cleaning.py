"""Cleaning the listing table: tidy labels and credits, reject rows that break a rule, drop repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.credits import distinct_names
from cadence.schema import LISTING_COLUMNS, UNIT_FEATURES, VALUE_COLUMNS


def tidy_labels(tracks: DataFrame) -> DataFrame:
    """Genres trimmed and in lower case; credits without stray spaces, empty names and repeats.

    Only spaces (U+0020) count as such.  A credit without names becomes NULL.
    """
    names = F.transform(F.split("artists", ";", -1), lambda n: F.trim(n))
    credit = F.array_join(F.array_distinct(F.array_remove(names, "")), ";")
    return tracks.withColumns({"track_genre": F.lower(F.trim("track_genre")), "artists": F.when(credit != "", credit)})


def broken_rule() -> Column:
    """The first quality rule that a listing breaks; NULL if it keeps all."""
    rules = [(f"null_{c}", F.col(c).isNull()) for c in ("track_id", "artists", "popularity", "track_genre")]
    ranges = {"popularity": (0, 100), **dict.fromkeys(UNIT_FEATURES, (0, 1)), "key": (0, 11), "mode": (0, 1), "time_signature": (3, 7)}
    rules += [(f"{c}_range", ~F.col(c).between(low, high)) for c, (low, high) in ranges.items()]
    rules += [(f"{c}_positive", F.col(c) <= 0) for c in ("tempo", "duration_ms")]
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules])


def clean_listings(tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean listings, and the rejected ones with a ``rule`` that each breaks.

    Of listings alike in everything but ``number`` the smallest number stays.
    Cleaning clean listings again changes nothing.
    """
    ruled = tidy_labels(tracks.select(LISTING_COLUMNS)).withColumn("rule", broken_rule())
    kept = ruled.where(F.col("rule").isNull()).groupBy(*VALUE_COLUMNS).agg(F.min("number").cast("bigint").alias("number"))
    return kept.select(LISTING_COLUMNS), ruled.where(F.col("rule").isNotNull())


_RANGES = " AND ".join(f"coalesce({c} BETWEEN 0 AND 1, TRUE)" for c in UNIT_FEATURES)
_OTHERS = ", ".join(f'"{c}"' for c in VALUE_COLUMNS)
_ALL = ", ".join(f'"{c}"' for c in LISTING_COLUMNS)

CLEAN_LISTINGS_SQL = f"""
WITH named AS (
  SELECT * REPLACE (lower(trim(track_genre, ' ')) AS track_genre,
                    list_filter(list_transform(string_split(artists, ';'), lambda n: trim(n, ' ')), lambda n: n <> '') AS artists)
  FROM track_listings
), tidy AS (
  SELECT * REPLACE (nullif(array_to_string(list_filter(artists, lambda n, i: list_position(artists, n) = i), ';'), '') AS artists)
  FROM named
)
SELECT {_ALL} FROM (
  SELECT min(number)::BIGINT AS number, {_OTHERS} FROM tidy
  WHERE track_id IS NOT NULL AND artists IS NOT NULL AND popularity BETWEEN 0 AND 100 AND track_genre IS NOT NULL AND {_RANGES}
    AND coalesce(tempo > 0, TRUE) AND coalesce(duration_ms > 0, TRUE) AND coalesce("key" BETWEEN 0 AND 11, TRUE)
    AND coalesce(mode BETWEEN 0 AND 1, TRUE) AND coalesce(time_signature BETWEEN 3 AND 7, TRUE)
  GROUP BY {_OTHERS}
)
"""
