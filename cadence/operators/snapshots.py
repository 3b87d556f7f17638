"""Analytics over the popularity snapshot stream, as batch plans.

Redelivered copies share their ``snapshot_id`` and every value, so they are
removed with one keyed de-duplication.  Days and hours are taken from the
epoch microseconds of ``observed_at``, which makes them UTC whatever the
session time zone.  Tracks are strongly skewed, so per-track work is first
reduced to per-(track, day) rows, whose count per track is bounded by the
observation span, before any window or join keyed by track.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.credits import distinct_names
from cadence.operators.components import splittable

US_PER_SECOND = 1_000_000
US_PER_HOUR = 3600 * US_PER_SECOND
US_PER_DAY = 24 * US_PER_HOUR
LATE_AFTER_US = 48 * US_PER_HOUR


def utc_day(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(US_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(US_PER_HOUR)) * F.lit(US_PER_HOUR))


def delay_us() -> Column:
    return F.unix_micros("ingested_at") - F.unix_micros("observed_at")


def is_late(limit_us: int = LATE_AFTER_US) -> Column:
    return delay_us() > F.lit(limit_us)


def dedup(snaps: DataFrame) -> DataFrame:
    """One row per snapshot id (copies are identical, so any survivor will do)."""
    return snaps.dropDuplicates(["snapshot_id"])


def late_snapshot_report(snaps: DataFrame, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Per (UTC day, market): snapshots, late and early arrivals, and the largest delay in seconds."""
    return (
        dedup(snaps)
        .groupBy(utc_day("observed_at").alias("day"), "market")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.count_if(delay_us() > F.lit(late_after_us)).alias("late_snapshots"),
            F.count_if(F.col("ingested_at") < F.col("observed_at")).alias("early_snapshots"),
            F.max(delay_us()).alias("_max_us"),
        )
        .select("day", "market", "snapshots", "late_snapshots", "early_snapshots",
                # Whole seconds, truncated toward zero.
                (F.col("_max_us") / F.lit(US_PER_SECOND)).cast("bigint").alias("max_delay_seconds"))
    )


def daily_market_plays(snaps: DataFrame) -> DataFrame:
    """Per (UTC day, market): snapshots, distinct tracks and total plays, late rows included."""
    return (
        dedup(snaps)
        .groupBy(utc_day("observed_at").alias("day"), "market")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.count_distinct("track_id").alias("distinct_tracks"),
            F.sum("play_count").alias("total_plays"),
        )
    )


def _usable(snaps: DataFrame) -> DataFrame:
    return dedup(snaps).where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull())


def trending_tracks_daily(snaps: DataFrame, k: int = 10) -> DataFrame:
    """Each day, the ``k`` tracks whose daily top popularity rose most since the day before."""
    # Redelivered copies cannot change a maximum, so they need no removal here.
    seen = snaps.where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull())
    daily = seen.groupBy("track_id", utc_day("observed_at").alias("day")).agg(
        F.max("popularity").alias("popularity")
    )
    prev = daily.select(
        "track_id", F.date_add("day", 1).alias("day"), F.col("popularity").alias("previous_popularity")
    )
    gains = daily.join(prev, ["track_id", "day"]).withColumn(
        "gain", F.col("popularity") - F.col("previous_popularity")
    )
    w = Window.partitionBy("day").orderBy(F.col("gain").desc(), F.col("track_id").asc())
    return (
        gains.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "track_id", "popularity", "previous_popularity",
                F.col("gain").cast("int"))
    )


def popularity_trend_slope(snaps: DataFrame) -> DataFrame:
    """Per track: least-squares slope of popularity against time, in points per day."""
    x = F.unix_micros("observed_at") / F.lit(float(US_PER_DAY))
    y = F.col("popularity").cast("double")
    return (
        _usable(snaps)
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.min("observed_at").alias("first_observed"),
            F.max("observed_at").alias("last_observed"),
            F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x)).alias("_slope"),
            F.regr_sxx(y, x).alias("_sxx"),
        )
        .select(
            "track_id", "points", "first_observed", "last_observed",
            F.when(F.col("_sxx") > 0, F.col("_slope")).alias("slope_per_day"),
        )
    )


def _daily_latest(snaps: DataFrame, keys: list[str]) -> DataFrame:
    """Latest usable observation per key and UTC day (greatest time, then greatest id)."""
    return (
        _usable(snaps)
        .groupBy(*keys, utc_day("observed_at").alias("day"))
        .agg(F.max(F.struct("observed_at", "snapshot_id", "popularity")).alias("latest"))
    )


def snapshot_gap_fill_daily(snaps: DataFrame) -> DataFrame:
    """A gap-free daily series per (track, market), carrying the last value over empty days.

    Each observed day is expanded up to the day before the next observed day,
    so the plan needs one window over per-day rows and no join.
    """
    keys = ["track_id", "market"]
    daily = _daily_latest(snaps, keys).select(*keys, "day", F.col("latest.popularity").alias("popularity"))
    w = Window.partitionBy(*keys).orderBy("day")
    spans = daily.withColumn("_next", F.lead("day").over(w))
    last_day = F.coalesce(F.date_sub("_next", 1), F.col("day"))
    return spans.select(
        *keys,
        F.explode(F.sequence(F.col("day"), last_day)).alias("_d"),
        "day",
        "popularity",
    ).select(*keys, F.col("_d").alias("day"), "popularity", (F.col("_d") != F.col("day")).alias("filled"))


def new_tracks_first_seen(snaps: DataFrame, listings: DataFrame) -> DataFrame:
    """First observation time and market of each track, and whether the catalog lists it."""
    first = (
        dedup(snaps)
        .where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.min(F.struct("observed_at", "snapshot_id", "market")).alias("f"))
    )
    catalog = listings.select("track_id").where(F.col("track_id").isNotNull()).distinct().withColumn(
        "_in", F.lit(True)
    )
    return first.join(catalog, "track_id", "left").select(
        "track_id",
        F.col("f.observed_at").alias("first_observed_at"),
        F.col("f.market").alias("first_market"),
        F.coalesce("_in", F.lit(False)).alias("in_catalog"),
    )


def track_genres(listings: DataFrame) -> DataFrame:
    """Distinct (track_id, genre) pairs of the catalog (NULLs dropped)."""
    return (
        listings.where(F.col("track_id").isNotNull() & F.col("track_genre").isNotNull())
        .select("track_id", "track_genre")
        .distinct()
    )


def genre_daily_plays(snaps: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (UTC day, genre): snapshots and plays; a track in two genres counts in both.

    Snapshots are reduced to (track, day) totals before the join to the
    catalog, so the join input no longer grows with a hot track's volume.
    """
    per_track_day = (
        dedup(snaps)
        .where(F.col("track_id").isNotNull())
        .groupBy("track_id", utc_day("observed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("play_count").alias("_plays"))
    )
    return (
        per_track_day.join(track_genres(listings), "track_id")
        .groupBy("day", "track_genre")
        .agg(F.sum("_n").alias("snapshots"), F.sum("_plays").alias("total_plays"))
    )


def popularity_asof_changes(changes: DataFrame, listings: DataFrame, snaps: DataFrame) -> DataFrame:
    """For each popularity update, the track's latest observation not after the change.

    Changes and observations of a track's hour form one row of events in time
    order, along which the latest observation is carried.  Changes without one
    in their hour take the latest of an earlier hour, carried in the same way
    over one row per track and hour.  So no change is ever paired with all
    observations of its track.
    """
    ids = listings.where(F.col("track_id").isNotNull()).select(
        F.col("number").cast("bigint").alias("number"), "track_id"
    )
    upd = (
        changes.where((F.col("op") == "update") & F.col("popularity").isNotNull())
        .select("change_id", F.col("number").cast("bigint").alias("number"), "changed_at",
                F.col("popularity").alias("new_popularity"))
        .join(ids, "number")
    )
    # Redelivered copies cannot change which observation is the latest.
    obs = snaps.where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull()).select(
        "track_id", utc_hour_start("observed_at").alias("hour"),
        F.struct("observed_at", "snapshot_id", "popularity").alias("seen"),
    )
    updates = upd.select(
        "track_id", utc_hour_start("changed_at").alias("hour"),
        F.struct("change_id", "number", "changed_at", "new_popularity").alias("change"),
    )
    in_time = Window.partitionBy("track_id", "hour").orderBy(
        F.coalesce("change.changed_at", "seen.observed_at"), F.col("change").isNotNull(), "seen.snapshot_id"
    )
    within_hour = (
        obs.unionByName(updates, allowMissingColumns=True)
        .withColumn("seen", F.last("seen", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("change").isNotNull())
    )
    hourly = obs.groupBy("track_id", "hour").agg(F.max("seen").alias("latest"))
    # Changes sort before their hour's latest observation, so only earlier hours reach them.
    by_hour = Window.partitionBy("track_id").orderBy("hour", F.col("change").isNull())
    earlier = F.last("latest", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    return (
        within_hour.unionByName(hourly, allowMissingColumns=True)
        .withColumn("found", F.coalesce("seen", earlier))
        .where(F.col("change").isNotNull())
        .select(
            "change.change_id", "change.number", "track_id", "change.changed_at", "change.new_popularity",
            F.col("found.popularity").alias("snapshot_popularity"),
            F.col("found.observed_at").alias("snapshot_observed_at"),
        )
    )


def artist_market_reach(listings: DataFrame, snaps: DataFrame) -> DataFrame:
    """Per artist: mean catalog popularity, and the markets where their tracks are observed, with snapshot counts."""
    credits = listings.select(F.explode(distinct_names("artists")).alias("artist"), "track_id", "popularity")
    # A track has one row per market from here on, however often it is observed.
    seen = dedup(snaps).groupBy("track_id", "market").agg(F.count(F.lit(1)).alias("snapshots"))
    reach = (
        credits.select("artist", "track_id").distinct()
        .join(seen, "track_id")
        .groupBy("artist", "market").agg(F.sum("snapshots").alias("snapshots"))
        .groupBy("artist").agg(
            F.count(F.lit(1)).alias("market_count"),
            F.sum("snapshots").alias("snapshots"),
            F.array_sort(F.collect_list(F.struct("market", "snapshots"))).alias("markets"),
        )
    )
    averages = credits.groupBy("artist").agg(F.avg("popularity").alias("avg_popularity"))
    return averages.join(reach, "artist", "left").select(
        "artist", "avg_popularity",
        F.coalesce("market_count", F.lit(0)).alias("market_count"),
        F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
        F.coalesce("markets", F.array().cast(reach.schema["markets"].dataType)).alias("markets"),
    )


def genre_stream_vs_catalog_daily(snaps: DataFrame, listings: DataFrame) -> DataFrame:
    """Per (UTC day, genre): mean observed popularity against the genre's catalog mean."""
    daily = _usable(snaps).groupBy("track_id", utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("popularity").alias("total")
    )
    observed = daily.join(track_genres(listings), "track_id").groupBy("day", "track_genre").agg(
        F.sum("n").alias("snapshots"), (F.sum("total") / F.sum("n")).alias("avg_observed_popularity")
    )
    catalog = listings.groupBy("track_genre").agg(F.avg("popularity").alias("avg_catalog_popularity"))
    return observed.join(catalog, "track_genre").select(
        "day", "track_genre", "snapshots", "avg_observed_popularity", "avg_catalog_popularity",
        (F.col("avg_observed_popularity") - F.col("avg_catalog_popularity")).alias("popularity_diff"),
    )


def market_daily_top_tracks(snaps: DataFrame, k: int = 5) -> DataFrame:
    """Per (market, UTC day), the ``k`` tracks with the most plays."""
    plays = (
        dedup(snaps)
        .where(F.col("track_id").isNotNull() & F.col("play_count").isNotNull())
        .groupBy("market", utc_day("observed_at").alias("day"), "track_id")
        .agg(F.sum("play_count").alias("plays"))
    )
    w = Window.partitionBy("market", "day").orderBy(F.col("plays").desc(), F.col("track_id").asc())
    return (
        plays.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("market", "day", F.col("rank").cast("int"), "track_id", "plays")
    )


def orphan_snapshots(snaps: DataFrame, listings: DataFrame) -> DataFrame:
    """Tracks seen in the stream that no listing carries (aggregated before the anti-join)."""
    per_track = (
        dedup(snaps)
        .where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.count_distinct("market").alias("markets"),
            F.min("observed_at").alias("first_observed_at"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )
    catalog = listings.select("track_id").where(F.col("track_id").isNotNull())
    return per_track.join(catalog, "track_id", "left_anti")


def listing_popularity_drift(listings: DataFrame, snaps: DataFrame, window_days: int = 7) -> DataFrame:
    """Catalog popularity against the mean of a track's last ``window_days`` of observations."""
    catalog = (
        listings.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.max("popularity").alias("catalog_popularity"))
        .where(F.col("catalog_popularity").isNotNull())
    )
    obs = _usable(snaps)
    latest = obs.groupBy("track_id").agg(F.max("observed_at").alias("_latest"))
    window_us = F.lit(window_days * US_PER_DAY)
    recent = (
        obs.join(splittable(latest), "track_id")
        .where(F.unix_micros("observed_at") > F.unix_micros("_latest") - window_us)
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("recent_snapshots"), F.avg("popularity").alias("recent_avg_popularity"))
    )
    return catalog.join(recent, "track_id").select(
        "track_id", "catalog_popularity", "recent_snapshots", "recent_avg_popularity",
        (F.col("recent_avg_popularity") - F.col("catalog_popularity")).alias("drift"),
    )


def rolling_7day_plays(snaps: DataFrame, days: int = 7) -> DataFrame:
    """Per (track, observed day): that day's plays and the trailing ``days``-day sum."""
    daily = (
        dedup(snaps)
        .where(F.col("track_id").isNotNull())
        .groupBy("track_id", utc_day("observed_at").alias("day"))
        .agg(F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("daily_plays"))
    )
    w = Window.partitionBy("track_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("plays_7d", F.sum("daily_plays").over(w).cast("bigint"))


def latest_popularity(snaps: DataFrame) -> DataFrame:
    """Per track: its latest usable observation over all markets (time, then id)."""
    return (
        _usable(snaps)
        .groupBy("track_id")
        .agg(F.max(F.struct("observed_at", "snapshot_id", "popularity")).alias("l"))
        .select("track_id", F.col("l.popularity").alias("_new_pop"), F.col("l.observed_at").alias("_obs_at"))
    )


def upsert_latest_popularity(listings: DataFrame, snaps: DataFrame) -> DataFrame:
    """The listing table with popularity replaced by each track's latest observation.

    Adds ``previous_popularity`` and ``popularity_observed_at``; other columns
    are untouched.
    """
    latest = latest_popularity(snaps)
    cols = listings.columns
    joined = listings.join(latest, "track_id", "left")
    out = []
    for c in cols:
        if c == "popularity":
            out.append(F.when(F.col("_obs_at").isNotNull(), F.col("_new_pop"))
                       .otherwise(F.col("popularity")).alias("popularity"))
        else:
            out.append(F.col(c))
    return joined.select(
        *out,
        F.col("popularity").alias("previous_popularity"),
        F.col("_obs_at").alias("popularity_observed_at"),
    )


# ------------------------------------------------------------ equivalent SQL (DuckDB), used by the tests

_DEDUP = "(SELECT DISTINCT ON (snapshot_id) * FROM popularity_snapshots ORDER BY snapshot_id)"
_DAY = "(epoch_us(observed_at) // 86400000000)"

SNAPSHOT_DEDUP_SQL = f"SELECT * FROM {_DEDUP}"

LATE_SNAPSHOT_REPORT_SQL = f"""
SELECT (DATE '1970-01-01' + {_DAY}::INT) AS day, market, count(*)::BIGINT AS snapshots,
       count_if(epoch_us(ingested_at) - epoch_us(observed_at) > 172800000000)::BIGINT AS late_snapshots,
       count_if(ingested_at < observed_at)::BIGINT AS early_snapshots,
       trunc(max(epoch_us(ingested_at) - epoch_us(observed_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM {_DEDUP} GROUP BY 1, 2
"""

DAILY_MARKET_PLAYS_SQL = f"""
SELECT (DATE '1970-01-01' + {_DAY}::INT) AS day, market, count(*)::BIGINT AS snapshots,
       count(DISTINCT track_id)::BIGINT AS distinct_tracks, sum(play_count)::BIGINT AS total_plays
FROM {_DEDUP} GROUP BY 1, 2
"""

TRENDING_TRACKS_DAILY_SQL = f"""
WITH d AS (
  SELECT track_id, (DATE '1970-01-01' + {_DAY}::INT) AS day, max(popularity) AS popularity
  FROM {_DEDUP} WHERE track_id IS NOT NULL AND popularity IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT a.day, a.track_id, a.popularity, b.popularity AS previous_popularity,
         (a.popularity - b.popularity)::INT AS gain
  FROM d a JOIN d b ON a.track_id = b.track_id AND b.day = a.day - 1
)
SELECT day, rank::INT AS rank, track_id, popularity, previous_popularity, gain FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, track_id) AS rank FROM g
) WHERE rank <= 10
"""

POPULARITY_TREND_SLOPE_SQL = f"""
SELECT track_id, count(*)::BIGINT AS points, min(observed_at) AS first_observed, max(observed_at) AS last_observed,
       CASE WHEN regr_sxx(popularity::DOUBLE, epoch_us(observed_at) / 86400000000.0) > 0
            THEN regr_slope(popularity::DOUBLE, epoch_us(observed_at) / 86400000000.0) END AS slope_per_day
FROM {_DEDUP} WHERE track_id IS NOT NULL AND popularity IS NOT NULL GROUP BY track_id
"""

MARKET_DAILY_TOP_TRACKS_SQL = f"""
WITH p AS (
  SELECT market, (DATE '1970-01-01' + {_DAY}::INT) AS day, track_id, sum(play_count)::BIGINT AS plays
  FROM {_DEDUP} WHERE track_id IS NOT NULL AND play_count IS NOT NULL GROUP BY 1, 2, 3
)
SELECT market, day, rank::INT AS rank, track_id, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY market, day ORDER BY plays DESC, track_id) AS rank FROM p
) WHERE rank <= 5
"""

ORPHAN_SNAPSHOTS_SQL = f"""
SELECT track_id, count(*)::BIGINT AS snapshots, count(DISTINCT market)::BIGINT AS markets,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM {_DEDUP} s
WHERE track_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM track_listings t WHERE t.track_id = s.track_id)
GROUP BY track_id
"""

NEW_TRACKS_FIRST_SEEN_SQL = f"""
SELECT track_id, min(observed_at) AS first_observed_at,
       arg_min(market, (observed_at, snapshot_id)) AS first_market,
       EXISTS (SELECT 1 FROM track_listings t WHERE t.track_id = s.track_id) AS in_catalog
FROM {_DEDUP} s WHERE track_id IS NOT NULL GROUP BY track_id
"""

GENRE_DAILY_PLAYS_SQL = f"""
WITH g AS (
  SELECT DISTINCT track_id, track_genre FROM track_listings
  WHERE track_id IS NOT NULL AND track_genre IS NOT NULL
)
SELECT (DATE '1970-01-01' + {_DAY}::INT) AS day, g.track_genre, count(*)::BIGINT AS snapshots,
       sum(play_count)::BIGINT AS total_plays
FROM {_DEDUP} s JOIN g ON s.track_id = g.track_id GROUP BY 1, 2
"""

LISTING_POPULARITY_DRIFT_SQL = f"""
WITH c AS (
  SELECT track_id, max(popularity) AS catalog_popularity FROM track_listings
  WHERE track_id IS NOT NULL GROUP BY track_id HAVING max(popularity) IS NOT NULL
), o AS (
  SELECT * FROM {_DEDUP} WHERE track_id IS NOT NULL AND popularity IS NOT NULL
), l AS (SELECT track_id, max(observed_at) AS latest FROM o GROUP BY track_id),
r AS (
  SELECT o.track_id, count(*)::BIGINT AS recent_snapshots, avg(o.popularity)::DOUBLE AS recent_avg_popularity
  FROM o JOIN l ON o.track_id = l.track_id
  WHERE epoch_us(o.observed_at) > epoch_us(l.latest) - 7 * 86400000000
  GROUP BY o.track_id
)
SELECT c.track_id, c.catalog_popularity, r.recent_snapshots, r.recent_avg_popularity,
       r.recent_avg_popularity - c.catalog_popularity AS drift
FROM c JOIN r ON c.track_id = r.track_id
"""

ROLLING_7DAY_PLAYS_SQL = f"""
WITH d AS (
  SELECT track_id, (DATE '1970-01-01' + {_DAY}::INT) AS day, coalesce(sum(play_count), 0)::BIGINT AS daily_plays
  FROM {_DEDUP} WHERE track_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.track_id, a.day, a.daily_plays, sum(b.daily_plays)::BIGINT AS plays_7d
FROM d a JOIN d b ON a.track_id = b.track_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.track_id, a.day, a.daily_plays
"""

SNAPSHOT_GAP_FILL_DAILY_SQL = f"""
WITH d AS (
  SELECT track_id, market, (DATE '1970-01-01' + {_DAY}::INT) AS day,
         arg_max(popularity, (observed_at, snapshot_id)) AS popularity
  FROM {_DEDUP} WHERE track_id IS NOT NULL AND popularity IS NOT NULL GROUP BY 1, 2, 3
), span AS (
  SELECT track_id, market, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1, 2
), grid AS (
  SELECT track_id, market, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span
)
SELECT g.track_id, g.market, g.day,
       (SELECT d.popularity FROM d WHERE d.track_id = g.track_id AND d.market = g.market AND d.day <= g.day
        ORDER BY d.day DESC LIMIT 1) AS popularity,
       NOT EXISTS (SELECT 1 FROM d WHERE d.track_id = g.track_id AND d.market = g.market AND d.day = g.day)
         AS filled
FROM grid g
"""

POPULARITY_ASOF_CHANGES_SQL = f"""
WITH u AS (
  SELECT c.change_id, c.number::BIGINT AS number, t.track_id, c.changed_at, c.popularity AS new_popularity
  FROM listing_changes c JOIN track_listings t ON c.number = t.number
  WHERE c.op = 'update' AND c.popularity IS NOT NULL AND t.track_id IS NOT NULL
), o AS (SELECT * FROM {_DEDUP} WHERE track_id IS NOT NULL AND popularity IS NOT NULL)
SELECT u.*, (SELECT o.popularity FROM o WHERE o.track_id = u.track_id AND o.observed_at <= u.changed_at
             ORDER BY o.observed_at DESC, o.snapshot_id DESC LIMIT 1) AS snapshot_popularity,
       (SELECT max(o.observed_at) FROM o WHERE o.track_id = u.track_id AND o.observed_at <= u.changed_at)
         AS snapshot_observed_at
FROM u
"""

LATEST_POPULARITY_SQL = f"""
  SELECT track_id, arg_max(popularity, (observed_at, snapshot_id)) AS p, max(observed_at) AS at
  FROM {_DEDUP} WHERE track_id IS NOT NULL AND popularity IS NOT NULL GROUP BY track_id
"""

LATEST_POPULARITY_UPSERT_SQL = f"""
WITH l AS ({LATEST_POPULARITY_SQL})
SELECT t.number::BIGINT AS number, t.track_id, CASE WHEN l.at IS NOT NULL THEN l.p ELSE t.popularity END AS popularity,
       t.popularity AS previous_popularity, l.at AS popularity_observed_at
FROM track_listings t LEFT JOIN l ON t.track_id = l.track_id
"""

ARTIST_MARKET_REACH_SQL = f"""
WITH credits AS (
  SELECT DISTINCT number, unnest(string_split(artists, ';')) AS artist, track_id, popularity FROM track_listings
), reach AS (
  SELECT artist, market, count(*) AS n
  FROM (SELECT DISTINCT artist, track_id FROM credits) JOIN {_DEDUP} USING (track_id) GROUP BY artist, market
), markets AS (
  SELECT artist, count(*) AS market_count, sum(n) AS snapshots,
         list({{'market': market, 'snapshots': n}} ORDER BY market) AS markets
  FROM reach GROUP BY artist
)
SELECT artist, avg_popularity, coalesce(market_count, 0)::BIGINT AS market_count,
       coalesce(snapshots, 0)::BIGINT AS snapshots, coalesce(markets, []) AS markets
FROM (SELECT artist, avg(popularity) AS avg_popularity FROM credits WHERE artist <> '' GROUP BY artist)
LEFT JOIN markets USING (artist)
"""

GENRE_STREAM_VS_CATALOG_DAILY_SQL = f"""
WITH observed AS (
  SELECT make_date({_DAY}::INT) AS day, track_genre, count(*) AS snapshots, avg(popularity) AS avg_observed_popularity
  FROM {_DEDUP}
  JOIN (SELECT DISTINCT track_id, track_genre FROM track_listings WHERE track_genre IS NOT NULL) USING (track_id)
  WHERE popularity IS NOT NULL GROUP BY ALL
), catalog AS (
  SELECT track_genre, avg(popularity) AS avg_catalog_popularity FROM track_listings GROUP BY track_genre
)
SELECT day, track_genre, snapshots, avg_observed_popularity, avg_catalog_popularity,
       avg_observed_popularity - avg_catalog_popularity AS popularity_diff
FROM observed JOIN catalog USING (track_genre)
"""
