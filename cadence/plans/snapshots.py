"""Batch jobs over the popularity snapshot table and its joins to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import snapshots as S
from cadence.operators.charts import weekly_charts
from cadence.session import job_folder
from cadence.sources.sinks import commit_tables
from cadence.sources.tables import changes, listings, snapshots


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dedup(snapshots(spark, data_dir))


def late_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.late_snapshot_report(snapshots(spark, data_dir))


def daily_market_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_market_plays(snapshots(spark, data_dir))


def trending_tracks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.trending_tracks_daily(snapshots(spark, data_dir), k=10)


def popularity_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.popularity_trend_slope(snapshots(spark, data_dir))


def snapshot_gap_fill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.snapshot_gap_fill_daily(snapshots(spark, data_dir))


def new_tracks_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.new_tracks_first_seen(snapshots(spark, data_dir), listings(spark, data_dir))


def popularity_asof_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.popularity_asof_changes(
        changes(spark, data_dir), listings(spark, data_dir), snapshots(spark, data_dir)
    )


def market_daily_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.market_daily_top_tracks(snapshots(spark, data_dir), k=5)


def orphan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.orphan_snapshots(snapshots(spark, data_dir), listings(spark, data_dir))


def listing_popularity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.listing_popularity_drift(listings(spark, data_dir), snapshots(spark, data_dir))


def rolling_7day_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rolling_7day_plays(snapshots(spark, data_dir))


def artist_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.artist_market_reach(listings(spark, data_dir), snapshots(spark, data_dir))


def genre_stream_vs_catalog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.genre_stream_vs_catalog_daily(snapshots(spark, data_dir), listings(spark, data_dir))


def genre_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.genre_daily_plays(snapshots(spark, data_dir), listings(spark, data_dir))


def weekly_market_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hundred most played tracks of every market and week.

    Calling it again after late observations arrived publishes corrected charts in one commit.
    """
    charts = weekly_charts(snapshots(spark, data_dir), listings(spark, data_dir), k=100)
    return commit_tables(spark, {"charts": charts}, job_folder(spark, "weekly_market_charts", data_dir))["charts"]
