"""Streaming jobs over a stored table as their source, up to all that is there now.

The table (a file or a folder that files arrive in) is read with
``readStream``.  Progress, state and results stay in a folder of the session's
work folder that belongs to the job and its source, so the next call takes up
where the last one stopped and reads new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.snapshots import track_genres
from cadence.session import stream_folder
from cadence.sources.tables import feed, listings
from cadence.streaming import feed as FS
from cadence.streaming import snapshots as SS


def _source(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def snapshot_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    source = _source(data_dir, "popularity_snapshots")
    state = stream_folder(spark, "snapshot_stream_ingest", source)
    return SS.ingest_snapshots(spark, source, f"{state}/table", f"{state}/checkpoint")


def latest_popularity_per_track_market(spark: SparkSession, data_dir: str) -> DataFrame:
    source = _source(data_dir, "popularity_snapshots")
    state = stream_folder(spark, "latest_popularity_per_track_market", source)
    return SS.latest_popularity_per_track_market(spark, source, f"{state}/log", f"{state}/checkpoint")


def hourly_track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    source = _source(data_dir, "popularity_snapshots")
    state = stream_folder(spark, "hourly_track_popularity", source)
    return SS.hourly_track_popularity(spark, source, f"{state}/windows", f"{state}/checkpoint")


def feed_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take delivered files in the order they were received, each exactly once."""
    state = stream_folder(spark, "feed_incremental_ingest", _source(data_dir, "listing_feed"))
    return FS.ingest_deliveries(feed(spark, data_dir), state)


def genre_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots joined to the catalog's (track, genre) pairs; daily totals per genre."""
    source = _source(data_dir, "popularity_snapshots")
    state = stream_folder(spark, "genre_daily_plays", source, _source(data_dir, "track_listings"))
    return SS.genre_daily_plays(spark, source, track_genres(listings(spark, data_dir)), f"{state}/log", f"{state}/checkpoint")
