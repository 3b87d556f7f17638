"""Catalog summaries and data-quality checks over the listing table.

Per-group top-k uses ``row_number() <= k`` over a window, which Spark plans
with a partial per-partition group limit before the shuffle, so a genre that
holds a large share of the rows ships at most k rows per map task.  Ranks
within a genre are computed from a (genre, popularity) histogram instead of a
window over the genre's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.stats import as_double
from cadence.functions.text import normalize_credit, normalize_text
from cadence.functions.credits import credit_names
from cadence.schema import UNIT_FEATURES, VALUE_COLUMNS


def _share_true(flag: str) -> F.Column:
    return F.try_divide(F.count_if(F.col(flag)), F.count(F.col(flag)))


def genre_summary(df: DataFrame) -> DataFrame:
    """One overview row per genre (exact label, NULL a group of its own)."""
    return df.groupBy("track_genre").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct("artists").alias("distinct_credits"),
        F.avg("popularity").alias("avg_popularity"),
        _share_true("explicit").alias("explicit_share"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.avg(as_double("danceability")).alias("avg_danceability"),
        F.avg(as_double("energy")).alias("avg_energy"),
        F.avg(as_double("valence")).alias("avg_valence"),
        F.avg(as_double("tempo")).alias("avg_tempo"),
    )


def album_summary(df: DataFrame, hit_score: int = 80) -> DataFrame:
    """One row per album title (shared titles merge; NULL titles are left out)."""
    return (
        df.where(F.col("album_name").isNotNull())
        .groupBy("album_name")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("track_id").alias("distinct_tracks"),
            F.count_distinct("artists").alias("distinct_credits"),
            F.avg("popularity").alias("avg_popularity"),
            F.max("popularity").alias("max_popularity"),
            F.count_if(F.col("popularity") > hit_score).alias("hit_listings"),
            _share_true("explicit").alias("explicit_share"),
        )
    )


def canonical_tracks(df: DataFrame) -> DataFrame:
    """One row per track id: its lowest-numbered listing, its genres and listing count."""
    return (
        df.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.min(F.struct(
                F.col("number").cast("bigint").alias("number"),
                "artists", "album_name", "track_name", "popularity",
            )).alias("c"),
            F.count(F.lit(1)).alias("listings"),
            F.array_sort(F.collect_set("track_genre")).alias("genres"),
            F.max("popularity").alias("max_popularity"),
        )
        .select("track_id", "c.*", "listings", "genres", "max_popularity")
    )


def cross_genre_tracks(df: DataFrame, min_genres: int = 2) -> DataFrame:
    """Tracks listed under at least ``min_genres`` distinct genres, with their popularity spread."""
    return (
        df.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.array_sort(F.collect_set("track_genre")).alias("genres"),
            F.count(F.lit(1)).alias("listings"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
        )
        .where(F.size("genres") >= min_genres)
        .select(
            "track_id",
            F.size("genres").cast("bigint").alias("genre_count"),
            "genres",
            "listings",
            "min_popularity",
            "max_popularity",
            (F.col("max_popularity") - F.col("min_popularity")).alias("popularity_spread"),
        )
    )


CONFLICT_COLUMNS = ("album_name", "artists", "duration_ms", "explicit", "popularity", "track_name")


def track_copy_conflicts(df: DataFrame, columns=CONFLICT_COLUMNS) -> DataFrame:
    """Tracks whose listings disagree (NULL counting as a value) in any checked column."""
    cols = sorted(columns)

    def differs(c):
        some_null = (F.count(F.lit(1)) > F.count(c)) & (F.count(c) > 0)
        return F.coalesce(F.min(c) != F.max(c), F.lit(False)) | some_null

    agg = (
        df.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
            *[differs(c).alias(f"_d_{c}") for c in cols],
        )
    )
    conflicting = F.array_compact(F.array(*[
        F.when(F.col(f"_d_{c}"), F.lit(c)) for c in cols
    ]))
    return (
        agg.select("track_id", "listings", conflicting.alias("conflicting_columns"),
                   "min_popularity", "max_popularity")
        .where(F.size("conflicting_columns") > 0)
    )


def duplicate_listing_groups(df: DataFrame) -> DataFrame:
    """Groups of listings equal in every column but the listing id (NULL equals NULL)."""
    return (
        df.groupBy(*VALUE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list(F.col("number").cast("bigint"))).alias("numbers"),
        )
        .where(F.col("copies") >= 2)
        .select(F.col("numbers")[0].alias("first_number"), "copies", "numbers")
    )


def listing_quality_rules(df: DataFrame) -> DataFrame:
    """Rows breaking each validity rule; one row per rule."""
    def outside(c, lo, hi):
        return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))

    unit = F.lit(False)
    for f in UNIT_FEATURES:
        unit = unit | F.coalesce(outside(f, 0, 1), F.lit(False))
    rules = [
        ("null_track_id", F.col("track_id").isNull()),
        ("null_artists", F.col("artists").isNull()),
        ("null_popularity", F.col("popularity").isNull()),
        ("null_genre", F.col("track_genre").isNull()),
        ("popularity_range", outside("popularity", 0, 100)),
        ("unit_feature_range", unit),
        ("tempo_positive", F.col("tempo") <= 0),
        ("duration_positive", F.col("duration_ms") <= 0),
        ("key_range", outside("key", 0, 11)),
        ("mode_range", F.col("mode").isNotNull() & ~F.col("mode").isin(0, 1)),
        ("time_signature_range", outside("time_signature", 3, 7)),
    ]
    per_row = df.agg(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.count_if(cond).alias("violations")) for name, cond in rules
    ]).alias("r")).select(F.inline("r"))
    repeated = (
        df.groupBy(*VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("repeated_content").alias("rule"), "violations")
    )
    return per_row.unionByName(repeated)


def top_tracks_per_genre(df: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` most popular distinct tracks (each by its best listing)."""
    best = (
        df.where(F.col("track_genre").isNotNull() & F.col("track_id").isNotNull())
        .groupBy("track_genre", "track_id")
        .agg(F.min(F.struct(
            F.col("popularity").isNull().alias("_pop_null"),
            (-F.col("popularity")).alias("_neg_pop"),
            F.col("number").cast("bigint").alias("number"),
            "track_name",
            "popularity",
        )).alias("b"))
        .select("track_genre", "track_id", "b.number", "b.track_name", "b.popularity")
    )
    w = Window.partitionBy("track_genre").orderBy(
        F.col("popularity").desc_nulls_last(), F.col("number").asc()
    )
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("track_genre", F.col("rank").cast("int"), "track_id", "number", "track_name", "popularity")
    )


def popularity_percentile_in_genre(df: DataFrame) -> DataFrame:
    """Each listing's percentile rank of popularity within its genre.

    rank = 1 + rows of the genre with strictly lower popularity; percentile =
    (rank - 1) / (n - 1), 0 for a genre of one row.  Computed from a
    (genre, popularity) histogram joined back to the rows.
    """
    rows = df.where(F.col("track_genre").isNotNull() & F.col("popularity").isNotNull())
    hist = rows.groupBy("track_genre", "popularity").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("track_genre").orderBy("popularity")
    cum = hist.select(
        "track_genre",
        "popularity",
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("_below"),
        F.sum("_c").over(Window.partitionBy("track_genre")).alias("_n"),
    )
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        F.coalesce(F.col("_below"), F.lit(0)) / (F.col("_n") - 1)
    )
    return rows.join(cum, ["track_genre", "popularity"]).select(
        F.col("number").cast("bigint").alias("number"), "track_genre", "popularity", pct.alias("percentile")
    )


#: Genre profiles in one block of the pairwise comparison.
PROFILE_BLOCK = 1000


def genre_similarity_nearest(df: DataFrame, n: int = 3, features=UNIT_FEATURES) -> DataFrame:
    """For each genre, the ``n`` genres with the closest mean audio profile.

    Profiles are aggregated first (one row per genre), so the pairwise step
    runs over the genre vocabulary, not over listings.  Each genre meets the
    others block by block and keeps its nearest of every block.
    """
    complete = df.where(F.col("track_genre").isNotNull())
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    profiles = complete.groupBy("track_genre").agg(
        F.array(*[F.avg(as_double(f)) for f in features]).alias("p")
    )
    blocks = -(-profiles.count() // PROFILE_BLOCK)
    members = profiles.groupBy(F.pmod(F.xxhash64("track_genre"), F.lit(max(blocks, 1))).alias("block")).agg(
        F.collect_list(F.struct(F.col("track_genre").alias("g"), F.col("p").alias("p"))).alias("all")
    )
    dims = len(features)

    def dist(a, b):
        total = F.lit(0.0)
        for i in range(dims):
            total = total + (a[i] - b[i]) * (a[i] - b[i])
        return F.sqrt(total)

    spread = profiles.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(blocks, 1) - 1).cast("bigint"))))
    near = spread.join(members, "block").select(
        "track_genre",
        F.slice(
            F.array_sort(F.transform(
                F.filter("all", lambda o: o["g"] != F.col("track_genre")),
                lambda o: F.struct(dist(F.col("p"), o["p"]).alias("distance"), o["g"].alias("neighbor_genre")),
            )),
            1, n,
        ).alias("nb"),
    )
    scored = near.groupBy("track_genre").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("nb"))), 1, n).alias("nb")
    )
    return scored.select("track_genre", F.posexplode("nb").alias("i", "x")).select(
        "track_genre",
        (F.col("i") + 1).cast("int").alias("rank"),
        F.col("x.neighbor_genre").alias("neighbor_genre"),
        F.col("x.distance").alias("distance"),
    )


def near_duplicate_tracks(df: DataFrame) -> DataFrame:
    """Different track ids sharing a title and credit after normalisation.

    Text is normalised (NFKC, case folding, white space) once per distinct
    (track, title, credit), not once per listing.
    """
    distinct = (
        df.where(F.col("track_id").isNotNull() & F.col("track_name").isNotNull() & F.col("artists").isNotNull())
        .select("track_id", "track_name", "artists")
        .distinct()
    )
    normed = distinct.select(
        "track_id",
        normalize_text("track_name").alias("norm_track_name"),
        normalize_credit("artists").alias("norm_artists"),
    ).where((F.col("norm_track_name") != "") & (F.col("norm_artists") != ""))
    return (
        normed.groupBy("norm_track_name", "norm_artists")
        .agg(F.array_sort(F.collect_set("track_id")).alias("track_ids"))
        .where(F.size("track_ids") >= 2)
        .withColumn("track_count", F.size("track_ids").cast("bigint"))
    )


def artist_name_variants(df: DataFrame, sep: str = ";") -> DataFrame:
    """Names written in several raw spellings that normalise to the same form."""
    raw = (
        df.where(F.col("artists").isNotNull())
        .select(F.explode(credit_names("artists", sep)).alias("raw"))
        .groupBy("raw")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    normed = raw.select("raw", "n", normalize_text("raw").alias("normalized_name")).where(
        F.col("normalized_name") != ""
    )
    return (
        normed.groupBy("normalized_name")
        .agg(
            F.array_sort(F.collect_list("raw")).alias("variants"),
            F.sum("n").alias("occurrences"),
        )
        .where(F.size("variants") >= 2)
        .select("normalized_name", "variants", F.size("variants").cast("bigint").alias("variant_count"),
                "occurrences")
    )


# ------------------------------------------------------------ equivalent SQL (DuckDB), used by the tests

GENRE_SUMMARY_SQL = """
SELECT track_genre, count(*)::BIGINT AS listings, count(DISTINCT track_id)::BIGINT AS distinct_tracks,
       count(DISTINCT artists)::BIGINT AS distinct_credits, avg(popularity)::DOUBLE AS avg_popularity,
       CASE WHEN count(explicit) > 0 THEN count_if(explicit)::DOUBLE / count(explicit) END AS explicit_share,
       avg(duration_ms)::DOUBLE AS avg_duration_ms, avg(danceability::DOUBLE) AS avg_danceability,
       avg(energy::DOUBLE) AS avg_energy, avg(valence::DOUBLE) AS avg_valence, avg(tempo::DOUBLE) AS avg_tempo
FROM track_listings GROUP BY track_genre
"""

ALBUM_SUMMARY_SQL = """
SELECT album_name, count(*)::BIGINT AS listings, count(DISTINCT track_id)::BIGINT AS distinct_tracks,
       count(DISTINCT artists)::BIGINT AS distinct_credits, avg(popularity)::DOUBLE AS avg_popularity,
       max(popularity) AS max_popularity, (count(*) FILTER (WHERE popularity > 80))::BIGINT AS hit_listings,
       CASE WHEN count(explicit) > 0 THEN count_if(explicit)::DOUBLE / count(explicit) END AS explicit_share
FROM track_listings WHERE album_name IS NOT NULL GROUP BY album_name
"""

CANONICAL_TRACKS_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY number) AS rn
    FROM track_listings WHERE track_id IS NOT NULL
  ) WHERE rn = 1
), g AS (
  SELECT track_id, count(*)::BIGINT AS listings,
         coalesce(list_sort(list_distinct(list(track_genre) FILTER (WHERE track_genre IS NOT NULL))), [])
           AS genres,
         max(popularity) AS max_popularity
  FROM track_listings WHERE track_id IS NOT NULL GROUP BY track_id
)
SELECT f.track_id, f.number::BIGINT AS number, f.artists, f.album_name, f.track_name, f.popularity,
       g.listings, g.genres, g.max_popularity
FROM f JOIN g ON f.track_id = g.track_id
"""

CROSS_GENRE_TRACKS_SQL = """
SELECT track_id, count(DISTINCT track_genre)::BIGINT AS genre_count,
       list_sort(list_distinct(list(track_genre) FILTER (WHERE track_genre IS NOT NULL))) AS genres,
       count(*)::BIGINT AS listings, min(popularity) AS min_popularity, max(popularity) AS max_popularity,
       (max(popularity) - min(popularity))::INT AS popularity_spread
FROM track_listings WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(DISTINCT track_genre) >= 2
"""

TRACK_COPY_CONFLICTS_SQL = """
WITH g AS (
  SELECT track_id, count(*)::BIGINT AS listings, min(popularity) AS min_popularity,
         max(popularity) AS max_popularity,
         list_filter([
           CASE WHEN count(DISTINCT album_name) + max((album_name IS NULL)::INT) > 1 THEN 'album_name' END,
           CASE WHEN count(DISTINCT artists) + max((artists IS NULL)::INT) > 1 THEN 'artists' END,
           CASE WHEN count(DISTINCT duration_ms) + max((duration_ms IS NULL)::INT) > 1 THEN 'duration_ms' END,
           CASE WHEN count(DISTINCT explicit) + max((explicit IS NULL)::INT) > 1 THEN 'explicit' END,
           CASE WHEN count(DISTINCT popularity) + max((popularity IS NULL)::INT) > 1 THEN 'popularity' END,
           CASE WHEN count(DISTINCT track_name) + max((track_name IS NULL)::INT) > 1 THEN 'track_name' END
         ], lambda x: x IS NOT NULL) AS conflicting_columns
  FROM track_listings WHERE track_id IS NOT NULL GROUP BY track_id
)
SELECT track_id, listings, conflicting_columns, min_popularity, max_popularity
FROM g WHERE len(conflicting_columns) > 0
"""

_VALUE_COLS_SQL = ", ".join(f'"{c}"' for c in VALUE_COLUMNS)

DUPLICATE_LISTING_GROUPS_SQL = f"""
SELECT min(number)::BIGINT AS first_number, count(*)::BIGINT AS copies,
       list_sort(list(number::BIGINT)) AS numbers
FROM track_listings GROUP BY {_VALUE_COLS_SQL} HAVING count(*) >= 2
"""

LISTING_QUALITY_RULES_SQL = f"""
SELECT 'null_track_id' AS rule, count_if(track_id IS NULL)::BIGINT AS violations FROM track_listings
UNION ALL SELECT 'null_artists', count_if(artists IS NULL) FROM track_listings
UNION ALL SELECT 'null_popularity', count_if(popularity IS NULL) FROM track_listings
UNION ALL SELECT 'null_genre', count_if(track_genre IS NULL) FROM track_listings
UNION ALL SELECT 'popularity_range', count_if(popularity < 0 OR popularity > 100) FROM track_listings
UNION ALL SELECT 'unit_feature_range', count_if(
  coalesce(danceability < 0 OR danceability > 1, false) OR coalesce(energy < 0 OR energy > 1, false)
  OR coalesce(speechiness < 0 OR speechiness > 1, false) OR coalesce(acousticness < 0 OR acousticness > 1, false)
  OR coalesce(instrumentalness < 0 OR instrumentalness > 1, false) OR coalesce(liveness < 0 OR liveness > 1, false)
  OR coalesce(valence < 0 OR valence > 1, false)) FROM track_listings
UNION ALL SELECT 'tempo_positive', count_if(tempo <= 0) FROM track_listings
UNION ALL SELECT 'duration_positive', count_if(duration_ms <= 0) FROM track_listings
UNION ALL SELECT 'key_range', count_if(key < 0 OR key > 11) FROM track_listings
UNION ALL SELECT 'mode_range', count_if(mode NOT IN (0, 1)) FROM track_listings
UNION ALL SELECT 'time_signature_range', count_if(time_signature < 3 OR time_signature > 7) FROM track_listings
UNION ALL SELECT 'repeated_content', coalesce(sum(n - 1), 0)::BIGINT FROM (
  SELECT count(*) AS n FROM track_listings GROUP BY {_VALUE_COLS_SQL})
"""

TOP_TRACKS_PER_GENRE_SQL = """
WITH best AS (
  SELECT track_genre, track_id,
         arg_min(number, (popularity IS NULL, -popularity, number))::BIGINT AS number,
         arg_min(track_name, (popularity IS NULL, -popularity, number)) AS track_name,
         max(popularity) AS popularity
  FROM track_listings WHERE track_genre IS NOT NULL AND track_id IS NOT NULL
  GROUP BY track_genre, track_id
)
SELECT track_genre, rank::INT AS rank, track_id, number, track_name, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY track_genre ORDER BY popularity DESC NULLS LAST, number) AS rank
  FROM best
) WHERE rank <= 10
"""

POPULARITY_PERCENTILE_IN_GENRE_SQL = """
SELECT number::BIGINT AS number, track_genre, popularity,
       CASE WHEN count(*) OVER (PARTITION BY track_genre) = 1 THEN 0.0
            ELSE percent_rank() OVER (PARTITION BY track_genre ORDER BY popularity) END AS percentile
FROM track_listings WHERE track_genre IS NOT NULL AND popularity IS NOT NULL
"""

GENRE_SIMILARITY_NEAREST_SQL = """
WITH p AS (
  SELECT track_genre, avg(danceability::DOUBLE) AS a1, avg(energy::DOUBLE) AS a2,
         avg(speechiness::DOUBLE) AS a3, avg(acousticness::DOUBLE) AS a4,
         avg(instrumentalness::DOUBLE) AS a5, avg(liveness::DOUBLE) AS a6, avg(valence::DOUBLE) AS a7
  FROM track_listings
  WHERE track_genre IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL
    AND speechiness IS NOT NULL AND acousticness IS NOT NULL AND instrumentalness IS NOT NULL
    AND liveness IS NOT NULL AND valence IS NOT NULL
  GROUP BY track_genre
), d AS (
  SELECT x.track_genre, y.track_genre AS neighbor_genre,
         sqrt((x.a1-y.a1)^2 + (x.a2-y.a2)^2 + (x.a3-y.a3)^2 + (x.a4-y.a4)^2 + (x.a5-y.a5)^2
              + (x.a6-y.a6)^2 + (x.a7-y.a7)^2) AS distance
  FROM p x JOIN p y ON x.track_genre <> y.track_genre
)
SELECT track_genre, rank::INT AS rank, neighbor_genre, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY track_genre ORDER BY distance, neighbor_genre) AS rank FROM d
) WHERE rank <= 3
"""
