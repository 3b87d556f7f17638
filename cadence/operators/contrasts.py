"""Rows measured against their group's baseline: breakthrough hits, long danceable
tracks, popularity outliers within an album.

Group baselines are computed by aggregation and joined back on the group key
(never a window over the group): a shared album title that holds a large share
of the rows then costs a partial aggregate, not one task sorting the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.components import splittable
from cadence.functions.stats import as_double, exact_sum, scaled_variance

DEFAULT_FEATURES = ("energy", "danceability", "valence")


def _album_means(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("album_name").isNotNull())
        .groupBy("album_name")
        .agg(F.avg("popularity").alias("avg_album_popularity"))
    )


def _hit_rows(df: DataFrame, min_score: int, max_group_mean: float) -> DataFrame:
    # Album means come from one partial aggregate (one row per album and task
    # reaches the shuffle, however large the album); the weak albums then meet
    # the candidate hits in a join.
    weak = _album_means(df).where(F.col("avg_album_popularity") < max_group_mean)
    hits = df.where((F.col("popularity") > min_score) & F.col("album_name").isNotNull())
    return hits.join(splittable(weak), "album_name")


def breakthrough_tracks(df: DataFrame, min_score: int = 80, max_group_mean: float = 50) -> DataFrame:
    """Listings scoring above ``min_score`` on albums whose mean is below ``max_group_mean``.

    An album is its title alone; NULL titles are ignored.  The album mean
    includes the hit itself.  Copies of a track each give a row.
    """
    return _hit_rows(df, min_score, max_group_mean).select(
        F.col("number").cast("bigint").alias("number"),
        "track_id", "album_name", "track_name", "popularity", "avg_album_popularity",
    )


def breakthrough_contrast(
    df: DataFrame,
    features=DEFAULT_FEATURES,
    min_score: int = 80,
    max_group_mean: float = 50,
    row_id: str = "number",
) -> DataFrame:
    """Each breakthrough track's features against the mean of its album's peers.

    Peers are the album's rows whose track id is not the id of any hit row
    (so copies of a hit, even low-scoring or on other albums, are excluded;
    NULL ids are peers).  One row per hit track id (NULL ids form one group),
    from its hit row with the lowest ``row_id``.  FLOAT features are widened
    exactly to DOUBLE.
    """
    hits = _hit_rows(df, min_score, max_group_mean)
    # One survivor per track id: the smallest row id, as a min over a struct (no sort).
    firsts = (
        hits.groupBy("track_id")
        .agg(F.min(F.struct(
            F.col(row_id).alias("_rid"), "album_name", "track_name", "popularity",
            "avg_album_popularity", *[as_double(f).alias(f) for f in features],
        )).alias("h"))
        .select("track_id", "h.*")
        .drop("_rid")
    )
    hit_ids = hits.select("track_id").where(F.col("track_id").isNotNull()).distinct()
    peers = (
        df.join(splittable(firsts.select("album_name").distinct()), "album_name", "left_semi")
        .join(hit_ids, "track_id", "left_anti")
        .groupBy("album_name")
        .agg(*[F.avg(as_double(f)).alias(f"avg_album_{f}") for f in features])
    )
    out = firsts.join(peers, "album_name", "left")
    cols = ["track_id", "album_name", "track_name", "popularity", "avg_album_popularity"]
    exprs = [F.col(c) for c in cols]
    for f in features:
        exprs += [
            F.col(f),
            F.col(f"avg_album_{f}"),
            (F.col(f) - F.col(f"avg_album_{f}")).alias(f"{f}_diff"),
        ]
    return out.select(*exprs)


def longest_danceable(
    df: DataFrame, k: int = 10, min_danceability: float = 0.8, row_id: str = "number"
) -> DataFrame:
    """The ``k`` longest listings with danceability above the threshold, against their genre.

    Danceability is compared after exact widening to DOUBLE, so a stored
    FLOAT 0.8 qualifies.  The genre mean is over all the genre's rows.
    Ordered by duration descending (NULL last), then ``row_id``.
    """
    order = [F.col("duration_ms").desc_nulls_last(), F.col(row_id).asc()]
    top = (
        df.where(as_double("danceability") > min_danceability)
        .select(row_id, "track_name", "track_genre", "duration_ms", "danceability", "popularity")
        .orderBy(*order)
        .limit(k)
    )
    genre_means = df.groupBy("track_genre").agg(F.avg("popularity").alias("_genre_mean"))
    diff = F.col("popularity") - F.col("_genre_mean")
    return (
        top.join(genre_means, "track_genre", "left")
        .select(
            F.col(row_id).cast("bigint").alias(row_id),
            "track_name",
            "track_genre",
            F.round(F.col("duration_ms") / 60000.0, 3).alias("duration_min"),
            F.round(as_double("danceability"), 3).alias("danceability"),
            "popularity",
            F.round("_genre_mean", 3).alias("avg_genre_popularity"),
            diff.alias("popularity_diff"),
            (diff > 0).alias("is_more_popular_than_genre_avg"),
            "duration_ms",
        )
        .orderBy(*order)
        .drop("duration_ms")
    )


def popularity_outliers_in_album(df: DataFrame, min_rows: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Listings whose popularity lies ``z_limit`` or more sample deviations from the album mean.

    Membership is decided exactly on integer sums: |z| >= z_limit is
    (n*p - sum)^2 * (n - 1) >= z_limit^2 * n * (n*sum(p^2) - sum^2).
    """
    rows = df.where(F.col("album_name").isNotNull() & F.col("popularity").isNotNull())
    stats = (
        rows.groupBy("album_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("popularity").alias("album_mean"),
            F.stddev_samp("popularity").alias("album_stddev"),
            exact_sum("popularity").alias("_sx"),
            exact_sum(F.col("popularity") * F.col("popularity")).alias("_sxx"),
        )
        .withColumn("_sv", scaled_variance(F.col("n"), F.col("_sx"), F.col("_sxx")))
        .where((F.col("n") >= min_rows) & (F.col("_sv") > 0))
    )
    n = F.col("n").cast("decimal(38,0)")
    dev = n * F.col("popularity").cast("decimal(38,0)") - F.col("_sx")
    far = dev * dev * (n - 1) >= F.lit(z_limit * z_limit).cast("decimal(38,10)") * n * F.col("_sv")
    z = (F.col("popularity") - F.col("album_mean")) / F.col("album_stddev")
    return (
        rows.join(splittable(stats), "album_name")
        .where(far)
        .select(F.col("number").cast("bigint").alias("number"), "album_name", "popularity",
                "album_mean", "album_stddev", z.alias("z"))
    )


BREAKTHROUGH_TRACKS_SQL = """
WITH a AS (
  SELECT album_name, avg(popularity) AS m FROM track_listings
  WHERE album_name IS NOT NULL GROUP BY album_name
)
SELECT t.number::BIGINT AS number, t.track_id, t.album_name, t.track_name, t.popularity,
       a.m::DOUBLE AS avg_album_popularity
FROM track_listings t JOIN a ON t.album_name = a.album_name
WHERE t.popularity > 80 AND a.m < 50
"""

BREAKTHROUGH_CONTRAST_SQL = """
WITH a AS (
  SELECT album_name, avg(popularity) AS m FROM track_listings
  WHERE album_name IS NOT NULL GROUP BY album_name
), hits AS (
  SELECT t.*, a.m AS avg_album_popularity
  FROM track_listings t JOIN a ON t.album_name = a.album_name
  WHERE t.popularity > 80 AND a.m < 50
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY number) AS rn FROM hits
  ) WHERE rn = 1
), peers AS (
  SELECT album_name, avg(energy::DOUBLE) AS e, avg(danceability::DOUBLE) AS d,
         avg(valence::DOUBLE) AS v
  FROM track_listings t
  WHERE album_name IS NOT NULL
    AND (track_id IS NULL OR track_id NOT IN (SELECT track_id FROM hits WHERE track_id IS NOT NULL))
  GROUP BY album_name
)
SELECT f.track_id, f.album_name, f.track_name, f.popularity, f.avg_album_popularity::DOUBLE AS avg_album_popularity,
       f.energy::DOUBLE AS energy, p.e AS avg_album_energy, f.energy::DOUBLE - p.e AS energy_diff,
       f.danceability::DOUBLE AS danceability, p.d AS avg_album_danceability,
       f.danceability::DOUBLE - p.d AS danceability_diff,
       f.valence::DOUBLE AS valence, p.v AS avg_album_valence, f.valence::DOUBLE - p.v AS valence_diff
FROM firsts f LEFT JOIN peers p ON f.album_name = p.album_name
"""

LONGEST_DANCEABLE_SQL = """
WITH g AS (SELECT track_genre, avg(popularity) AS m FROM track_listings GROUP BY track_genre),
top AS (
  SELECT * FROM track_listings WHERE danceability::DOUBLE > 0.8
  ORDER BY duration_ms DESC NULLS LAST, number ASC LIMIT 10
)
SELECT t.number::BIGINT AS number, t.track_name, t.track_genre,
       floor((t.duration_ms + 30) / 60)::DOUBLE / 1000 AS duration_min,
       round(t.danceability::DOUBLE, 3) AS danceability, t.popularity,
       round(g.m, 3) AS avg_genre_popularity, t.popularity - g.m AS popularity_diff,
       t.popularity - g.m > 0 AS is_more_popular_than_genre_avg
FROM top t LEFT JOIN g ON t.track_genre = g.track_genre
ORDER BY t.duration_ms DESC NULLS LAST, t.number
"""

POPULARITY_OUTLIERS_IN_ALBUM_SQL = """
WITH r AS (SELECT * FROM track_listings WHERE album_name IS NOT NULL AND popularity IS NOT NULL),
s AS (
  SELECT album_name, count(*)::HUGEINT AS n, avg(popularity) AS m, stddev_samp(popularity) AS sd,
         sum(popularity::HUGEINT) AS sx,
         count(*)::HUGEINT * sum(popularity::HUGEINT * popularity) - sum(popularity::HUGEINT) * sum(popularity::HUGEINT) AS sv
  FROM r GROUP BY album_name
)
SELECT r.number::BIGINT AS number, r.album_name, r.popularity, s.m AS album_mean, s.sd AS album_stddev,
       (r.popularity - s.m) / s.sd AS z
FROM r JOIN s ON r.album_name = s.album_name
WHERE s.n >= 5 AND s.sv > 0
  AND (s.n * r.popularity - s.sx) * (s.n * r.popularity - s.sx) * (s.n - 1) >= 9 * s.n * s.sv
"""
