"""Artist collaborations: teams, solo baselines, per-artist and per-pair summaries.

A credit is the ``artists`` string, names joined by ``;``.  A team is a credit
with two or more names, keyed by its names sorted by code point, so credit
order does not matter.  Team statistics are aggregated before anything is
exploded, so the explode works on distinct teams rather than on every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.credits import credit_names, distinct_names, team_key


def collaboration_stats(df: DataFrame, sep: str = ";") -> DataFrame:
    """Row count and mean popularity per team, whatever the credit order."""
    names = credit_names("artists", sep)
    return (
        df.select(names.alias("names"), "popularity")
        .where(F.size("names") > 1)  # rejects NULL credits under ANSI and legacy sizes
        .groupBy(team_key(F.col("names"), sep).alias("artists"))
        .agg(F.count(F.lit(1)).alias("count"), F.avg("popularity").alias("avg_collab_popularity"))
    )


def solo_popularity(df: DataFrame, sep: str = ";") -> DataFrame:
    """Mean popularity of each name over the rows that credit it alone."""
    return (
        df.where(F.size(credit_names("artists", sep)) == 1)
        .groupBy(F.col("artists").alias("artist"))
        .agg(F.count(F.lit(1)).alias("solo_count"), F.avg("popularity").alias("avg_solo_popularity"))
    )


def top_collaborations(df: DataFrame, k: int = 10, sep: str = ";") -> DataFrame:
    """The ``k`` most frequent teams against the solo mean of their least popular member.

    The least popular member is the smallest (solo mean, name) among members
    with a solo mean; teams without one are dropped before the cut.  Ties in
    count are broken by team key.
    """
    teams = collaboration_stats(df, sep)
    solos = solo_popularity(df, sep).where(F.col("avg_solo_popularity").isNotNull())
    members = teams.select("artists", F.explode(credit_names("artists", sep)).alias("artist"))
    weakest = (
        members.join(solos, "artist")
        .groupBy("artists")
        .agg(F.min(F.struct("avg_solo_popularity", "artist")).alias("m"))
    )
    return (
        teams.join(weakest, "artists")
        .select(
            "artists",
            F.col("m.artist").alias("least_popular_artist"),
            "count",
            "avg_collab_popularity",
            F.col("m.avg_solo_popularity").alias("avg_solo_popularity"),
            (F.col("avg_collab_popularity") - F.col("m.avg_solo_popularity")).alias("popularity_diff"),
        )
        .orderBy(F.col("count").desc(), F.col("artists").asc())
        .limit(k)
    )


def artist_popularity_summary(df: DataFrame, sep: str = ";") -> DataFrame:
    """Per individual name across all credits: listings, solo/collab split, mean, genres.

    Empty names are ignored and a name repeated in one credit counts once for
    that row.
    """
    rows = df.select(
        distinct_names("artists", sep).alias("names"), "popularity", "track_genre"
    ).where(F.col("names").isNotNull())
    exploded = rows.select(
        F.explode("names").alias("artist"),
        (F.size("names") == 1).alias("solo"),
        "popularity",
        "track_genre",
    )
    return exploded.groupBy("artist").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if("solo").alias("solo_listings"),
        F.count_if(~F.col("solo")).alias("collab_listings"),
        F.avg("popularity").alias("avg_popularity"),
        F.count_distinct("track_genre").alias("distinct_genres"),
    )


def artist_pair_cooccurrence(df: DataFrame, sep: str = ";") -> DataFrame:
    """Every unordered pair of names credited together: shared listings and their mean.

    Pairs come from the (deduplicated, sorted) names of each credit, so a row
    with m names yields m(m-1)/2 pairs.  Rows are first aggregated per distinct
    credit so that repeated credits do not re-expand.
    """
    credits = (
        df.where(F.col("artists").isNotNull())
        .groupBy("artists")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("popularity").alias("s"),
            F.count("popularity").alias("c"),
        )
        .select(F.array_sort(distinct_names("artists", sep)).alias("names"), "n", "s", "c")
        .where(F.size("names") > 1)
    )
    idx = credits.select(
        "names", "n", "s", "c", F.posexplode("names").alias("i", "artist_a")
    )
    pairs = idx.select(
        "artist_a",
        F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("artist_b"),
        "n", "s", "c",
    )
    return pairs.groupBy("artist_a", "artist_b").agg(
        F.sum("n").alias("listings"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("avg_popularity"),
    )


# Equivalent SQL (DuckDB) over a ``track_listings`` view, used to test the plans above.
COLLABORATION_STATS_SQL = """
SELECT array_to_string(list_sort(string_split(artists, ';')), ';') AS artists,
       count(*)::BIGINT AS count, avg(popularity)::DOUBLE AS avg_collab_popularity
FROM track_listings
WHERE artists IS NOT NULL AND len(string_split(artists, ';')) > 1
GROUP BY 1
"""

SOLO_POPULARITY_SQL = """
SELECT artists AS artist, count(*)::BIGINT AS solo_count, avg(popularity)::DOUBLE AS avg_solo_popularity
FROM track_listings
WHERE artists IS NOT NULL AND len(string_split(artists, ';')) = 1
GROUP BY 1
"""

TOP_COLLABORATIONS_SQL = """
WITH teams AS (
  SELECT array_to_string(list_sort(string_split(artists, ';')), ';') AS artists,
         count(*)::BIGINT AS count, avg(popularity)::DOUBLE AS avg_collab_popularity
  FROM track_listings
  WHERE artists IS NOT NULL AND len(string_split(artists, ';')) > 1
  GROUP BY 1
), solos AS (
  SELECT artists AS artist, avg(popularity)::DOUBLE AS avg_solo
  FROM track_listings
  WHERE artists IS NOT NULL AND len(string_split(artists, ';')) = 1
  GROUP BY 1 HAVING avg(popularity) IS NOT NULL
), members AS (
  SELECT t.artists, unnest(string_split(t.artists, ';')) AS artist FROM teams t
), weakest AS (
  SELECT m.artists, arg_min(s.artist, (s.avg_solo, s.artist)) AS least_popular_artist,
         min(s.avg_solo) AS avg_solo_popularity
  FROM members m JOIN solos s ON m.artist = s.artist
  GROUP BY m.artists
)
SELECT t.artists, w.least_popular_artist, t.count, t.avg_collab_popularity,
       w.avg_solo_popularity, t.avg_collab_popularity - w.avg_solo_popularity AS popularity_diff
FROM teams t JOIN weakest w ON t.artists = w.artists
ORDER BY t.count DESC, t.artists ASC
LIMIT 10
"""

ARTIST_POPULARITY_SUMMARY_SQL = """
WITH r AS (
  SELECT list_distinct(list_filter(string_split(artists, ';'), lambda x: x <> '')) AS names,
         popularity, track_genre
  FROM track_listings WHERE artists IS NOT NULL
), e AS (
  SELECT unnest(names) AS artist, len(names) = 1 AS solo, popularity, track_genre FROM r
)
SELECT artist, count(*)::BIGINT AS listings, count_if(solo)::BIGINT AS solo_listings,
       count_if(NOT solo)::BIGINT AS collab_listings, avg(popularity)::DOUBLE AS avg_popularity,
       count(DISTINCT track_genre)::BIGINT AS distinct_genres
FROM e GROUP BY artist
"""

ARTIST_PAIR_COOCCURRENCE_SQL = """
WITH r AS (
  SELECT list_distinct(list_filter(string_split(artists, ';'), lambda x: x <> '')) AS names, popularity
  FROM track_listings WHERE artists IS NOT NULL
), a AS (
  SELECT unnest(names) AS artist_a, names, popularity FROM r
), p AS (
  SELECT artist_a, unnest(names) AS artist_b, popularity FROM a
)
SELECT artist_a, artist_b, count(*)::BIGINT AS listings, avg(popularity)::DOUBLE AS avg_popularity
FROM p WHERE artist_a < artist_b GROUP BY artist_a, artist_b
"""
