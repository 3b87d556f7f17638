"""Jobs that apply the listing change feed and popularity updates to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import changes as CH
from cadence.operators import snapshots as S
from cadence.operators.refresh import compare_verdicts, refresh_catalog
from cadence.operators.timeline import genre_timeline
from cadence.plans.suite import report_plans
from cadence.session import job_folder, run_folder, work_root
from cadence.sources.sinks import commit_tables, publish_table, write_report, write_table
from cadence.sources.tables import changes, listings, snapshots


def catalog_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and publish the merged listing table."""
    merged = CH.merge_changes(listings(spark, data_dir), changes(spark, data_dir))
    return publish_table(spark, merged, work_root(spark), "merged_listings")


def catalog_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full version history of every listing, written as a table."""
    history = CH.version_history(listings(spark, data_dir), changes(spark, data_dir))
    path = write_table(history, run_folder(spark, "catalog_version_history"))
    return spark.read.parquet(path)


def change_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return CH.feed_anomalies(listings(spark, data_dir), changes(spark, data_dir))


def latest_popularity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listing table with popularity set from the latest observations."""
    updated = S.upsert_latest_popularity(listings(spark, data_dir), snapshots(spark, data_dir))
    table = publish_table(spark, updated, work_root(spark), "listings_latest_popularity")
    return table.select(
        F.col("number").cast("bigint").alias("number"), "track_id", "popularity", "previous_popularity",
        "popularity_observed_at",
    )


def genre_catalog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean popularity of each genre at the end of every day of the change feed."""
    return genre_timeline(listings(spark, data_dir), changes(spark, data_dir))


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply listing changes and newest popularity together and publish the catalog, replacing its last version in one commit."""
    fresh = refresh_catalog(listings(spark, data_dir), changes(spark, data_dir), snapshots(spark, data_dir))
    return commit_tables(spark, {"listings": fresh}, job_folder(spark, "catalog", data_dir))["listings"]


def findings_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog, write the eight analysis reports for it, and show which verdicts differ from before."""
    fresh, folder = catalog_refresh(spark, data_dir), run_folder(spark, "findings_after_refresh")
    for name, result, bounded in report_plans(fresh):
        write_report(result, f"{folder}/{name}", single_file=bounded)
    return compare_verdicts(listings(spark, data_dir), fresh)
