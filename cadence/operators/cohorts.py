"""Artist consistency and genre cohorts.

Sets of genres are collected inside the first aggregate; their size is bounded
by the genre vocabulary, not by the number of rows in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.stats import as_double, classify_correlation, exact_sum, pearson, scaled_variance

INSUFFICIENT = "insufficient_data"
INSTRUMENTAL_HIGHER = "instrumental_higher"
VOCAL_HIGHER = "vocal_higher"
EQUAL = "equal"



def steadiest_first() -> tuple[Column, ...]:
    """Order of steady artists: least spread, then highest mean, then name."""
    return F.col("stddev_popularity").asc(), F.col("avg_popularity").desc(), F.col("artists").asc()



def _artist_stats(df: DataFrame) -> DataFrame:
    return (
        df.where((F.col("popularity") > 0) & F.col("artists").isNotNull())
        .groupBy("artists")
        .agg(
            F.count(F.lit(1)).alias("song_count"),
            F.avg("popularity").alias("avg_popularity"),
            F.stddev_samp("popularity").alias("stddev_popularity"),
            F.array_sort(F.collect_set("track_genre")).alias("genres"),
            exact_sum("popularity").alias("_sx"),
            exact_sum(F.col("popularity") * F.col("popularity")).alias("_sxx"),
        )
    )


def consistent_artists(df: DataFrame, min_rows: int = 3, max_stddev: float = 2.0) -> DataFrame:
    """Raw credits with at least ``min_rows`` positive-popularity rows and stddev below ``max_stddev``.

    The key is the unsplit ``artists`` string.  Ordered by stddev, mean
    descending, then credit.
    """
    n = F.col("song_count")
    # stddev < max_stddev, decided exactly on integer sums rather than on a rounded root.
    steady = scaled_variance(n, F.col("_sx"), F.col("_sxx")) < (
        F.lit(max_stddev * max_stddev).cast("decimal(38,10)") * n * (n - 1)
    )
    return (
        _artist_stats(df)
        .where((n >= min_rows) & steady)
        .select(
            "artists", "avg_popularity", "stddev_popularity", "song_count", "genres",
            F.size("genres").alias("num_genres"),
        )
        .orderBy(*steadiest_first())
    )


def consistency_specialization_correlation(
    df: DataFrame, min_rows: int = 3, weak: float = 0.05, strong: float = 0.25
) -> DataFrame:
    """Pearson's r between a credit's popularity spread and its genre count, across credits."""
    per_credit = (
        df.where((F.col("popularity") > 0) & F.col("artists").isNotNull())
        .groupBy("artists")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("popularity").alias("sd"),
            F.count_distinct("track_genre").alias("g"),
        )
        .where(F.col("n") >= min_rows)
    )
    return per_credit.agg(
        F.count(F.lit(1)).alias("artists_considered"),
        pearson(F.col("g").cast("double"), F.col("sd")).alias("corr"),
    ).withColumn("label", classify_correlation(F.col("corr"), weak, strong))


def genre_cohorts(df: DataFrame, instrumental: float = 0.8, vocal: float = 0.66) -> DataFrame:
    """Per genre: feature means and membership of the instrumental and vocal-heavy cohorts."""
    g = (
        df.where(F.col("popularity").isNotNull() & F.col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(
            F.count(F.lit(1)).alias("song_count"),
            F.avg("popularity").alias("avg_popularity"),
            F.avg(as_double("acousticness")).alias("avg_acousticness"),
            F.avg(as_double("instrumentalness")).alias("avg_instrumentalness"),
            F.avg(as_double("speechiness")).alias("avg_speechiness"),
        )
    )
    is_instrumental = F.coalesce(
        (F.col("avg_acousticness") > instrumental) | (F.col("avg_instrumentalness") > instrumental),
        F.lit(False),
    )
    # NULL OR TRUE is TRUE; NULL OR FALSE stays NULL and becomes false.
    return g.select(
        "*",
        is_instrumental.alias("is_instrumental"),
        F.coalesce(F.col("avg_speechiness") > vocal, F.lit(False)).alias("is_vocal_heavy"),
    )


def cohort_comparison(df: DataFrame, instrumental: float = 0.8, vocal: float = 0.66) -> DataFrame:
    """One row comparing the unweighted mean popularity of the two cohorts' genres."""
    g = genre_cohorts(df, instrumental, vocal)

    def cohort(flag: str):
        return (
            F.count_if(flag).alias(f"{flag}_n"),
            F.array_sort(F.collect_list(F.when(F.col(flag), F.col("track_genre")))).alias(f"{flag}_g"),
            F.avg(F.when(F.col(flag), F.col("avg_popularity"))).alias(f"{flag}_m"),
        )

    a = g.agg(*cohort("is_instrumental"), *cohort("is_vocal_heavy"))
    im, vm = F.col("is_instrumental_m"), F.col("is_vocal_heavy_m")
    conclusion = (
        F.when((F.col("is_instrumental_n") == 0) | (F.col("is_vocal_heavy_n") == 0), F.lit(INSUFFICIENT))
        .when(im > vm, F.lit(INSTRUMENTAL_HIGHER))
        .when(im < vm, F.lit(VOCAL_HIGHER))
        .otherwise(F.lit(EQUAL))
    )

    def as_struct(flag: str):
        return F.struct(
            F.col(f"{flag}_n").alias("count"),
            F.col(f"{flag}_g").alias("genres"),
            F.bround(F.col(f"{flag}_m"), 3).alias("average_popularity"),
        )

    return a.select(
        as_struct("is_instrumental").alias("instrumental_genres"),
        as_struct("is_vocal_heavy").alias("vocal_heavy_genres"),
        conclusion.alias("conclusion"),
    )


CONSISTENT_ARTISTS_SQL = """
WITH r AS (SELECT * FROM track_listings WHERE popularity > 0 AND artists IS NOT NULL),
s AS (
  SELECT artists, avg(popularity)::DOUBLE AS avg_popularity, stddev_samp(popularity) AS stddev_popularity,
         count(*)::BIGINT AS song_count,
         count(*)::HUGEINT * sum(popularity::HUGEINT * popularity) - sum(popularity::HUGEINT) * sum(popularity::HUGEINT) AS scaled_var,
         list_sort(list_distinct(list(track_genre) FILTER (WHERE track_genre IS NOT NULL))) AS genres
  FROM r GROUP BY artists
)
SELECT artists, avg_popularity, stddev_popularity, song_count, coalesce(genres, []) AS genres,
       len(coalesce(genres, []))::INT AS num_genres
FROM s WHERE song_count >= 3 AND scaled_var < 4 * song_count * (song_count - 1)
ORDER BY stddev_popularity, avg_popularity DESC, artists
"""

GENRE_COHORTS_SQL = """
SELECT track_genre, count(*)::BIGINT AS song_count, avg(popularity)::DOUBLE AS avg_popularity,
       avg(acousticness::DOUBLE) AS avg_acousticness, avg(instrumentalness::DOUBLE) AS avg_instrumentalness,
       avg(speechiness::DOUBLE) AS avg_speechiness,
       coalesce(avg(acousticness::DOUBLE) > 0.8 OR avg(instrumentalness::DOUBLE) > 0.8, false) AS is_instrumental,
       coalesce(avg(speechiness::DOUBLE) > 0.66, false) AS is_vocal_heavy
FROM track_listings WHERE popularity IS NOT NULL AND track_genre IS NOT NULL
GROUP BY track_genre
"""

COHORT_COMPARISON_SQL = f"""
WITH g AS ({GENRE_COHORTS_SQL}),
a AS (
  SELECT count_if(is_instrumental)::BIGINT AS i_n,
         coalesce(list_sort(list(track_genre) FILTER (WHERE is_instrumental)), []) AS i_g,
         avg(avg_popularity) FILTER (WHERE is_instrumental) AS i_m,
         count_if(is_vocal_heavy)::BIGINT AS v_n,
         coalesce(list_sort(list(track_genre) FILTER (WHERE is_vocal_heavy)), []) AS v_g,
         avg(avg_popularity) FILTER (WHERE is_vocal_heavy) AS v_m
  FROM g
)
SELECT {{'count': i_n, 'genres': i_g, 'average_popularity': round_even(i_m, 3)}} AS instrumental_genres,
       {{'count': v_n, 'genres': v_g, 'average_popularity': round_even(v_m, 3)}} AS vocal_heavy_genres,
       CASE WHEN i_n = 0 OR v_n = 0 THEN 'insufficient_data' WHEN i_m > v_m THEN 'instrumental_higher'
            WHEN i_m < v_m THEN 'vocal_higher' ELSE 'equal' END AS conclusion
FROM a
"""

CONSISTENCY_SPECIALIZATION_CORRELATION_SQL = """
WITH c AS (
  SELECT artists, count(*) AS n, stddev_samp(popularity) AS sd, count(DISTINCT track_genre)::DOUBLE AS g
  FROM track_listings WHERE popularity > 0 AND artists IS NOT NULL GROUP BY artists HAVING count(*) >= 3
), r AS (
  SELECT count(*)::BIGINT AS artists_considered,
         CASE WHEN regr_sxx(g, sd) * regr_syy(g, sd) > 0
              THEN regr_sxy(g, sd) / sqrt(regr_sxx(g, sd) * regr_syy(g, sd)) END AS corr
  FROM c
)
SELECT artists_considered, corr,
       CASE WHEN corr IS NULL THEN 'neutral' WHEN corr <= -0.25 THEN 'strong_negative'
            WHEN corr < -0.05 THEN 'weak_negative' WHEN corr < 0.05 THEN 'neutral'
            WHEN corr < 0.25 THEN 'weak_positive' ELSE 'strong_positive' END AS label
FROM r
"""
