"""Weekly charts of the most played tracks in each market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.snapshots import _DEDUP, dedup, utc_day


def weekly_charts(snaps: DataFrame, listings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played tracks of every market and week, with their history on that market's charts.

    Weeks start on Monday, UTC, and count observations by when they were made,
    so one that arrives late changes its own week's chart and later ones only.
    Equal plays rank by track id.  Title and credit come from the track's
    listing with the smallest number.
    """
    day = utc_day("observed_at")
    week = F.date_sub(day, F.weekday(day)).alias("week_start")
    played = dedup(snaps).where("track_id IS NOT NULL AND play_count IS NOT NULL")
    plays = played.groupBy("market", week, "track_id").agg(F.sum("play_count").cast("bigint").alias("plays"))
    order = Window.partitionBy("market", "week_start").orderBy(F.desc("plays"), "track_id")
    chart = plays.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    past = Window.partitionBy("market", "track_id").orderBy("week_start")  # one row for each week on the chart
    last = F.lag(F.struct("week_start", "position")).over(past)
    history = chart.withColumns({
        "last": last,
        "peak_position": F.min("position").over(past),
        "weeks_on_chart": F.row_number().over(past).cast("bigint"),
    })
    names = listings.join(chart.select("track_id").distinct(), "track_id", "left_semi").groupBy("track_id").agg(
        F.min(F.struct("number", "track_name", "artists")).alias("listing")
    )
    return history.join(names, "track_id", "left").select(
        "market", "week_start", "position", "track_id", "listing.track_name", "listing.artists", "plays",
        F.when(F.date_add("last.week_start", 7) == F.col("week_start"), F.col("last.position")).alias("previous_position"),
        "peak_position", "weeks_on_chart",
    )


# ------------------------------------------------------------ equivalent SQL (DuckDB), used by the tests

WEEKLY_CHARTS_SQL = f"""
WITH plays AS (
  SELECT market, date_trunc('week', make_timestamp(epoch_us(observed_at)))::DATE AS week_start, track_id, sum(play_count)::BIGINT AS plays
  FROM {_DEDUP} WHERE track_id IS NOT NULL AND play_count IS NOT NULL GROUP BY ALL
), chart AS (
  SELECT *, (row_number() OVER (PARTITION BY market, week_start ORDER BY plays DESC, track_id))::INT AS position
  FROM plays QUALIFY position <= 100
), names AS (
  SELECT DISTINCT ON (track_id) track_id, track_name, artists FROM track_listings ORDER BY track_id, number
)
SELECT c.market, c.week_start, c.position, c.track_id, n.track_name, n.artists, c.plays,
       (SELECT p.position FROM chart p WHERE p.market IS NOT DISTINCT FROM c.market AND p.track_id = c.track_id AND p.week_start = c.week_start - 7),
       (SELECT min(p.position) FROM chart p WHERE p.market IS NOT DISTINCT FROM c.market AND p.track_id = c.track_id AND p.week_start <= c.week_start),
       (SELECT count(*) FROM chart p WHERE p.market IS NOT DISTINCT FROM c.market AND p.track_id = c.track_id AND p.week_start <= c.week_start)
FROM chart c LEFT JOIN names n ON c.track_id = n.track_id
"""
