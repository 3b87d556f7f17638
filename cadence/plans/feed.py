"""Jobs over the raw CSV feed of listing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.deliveries import update_current_catalog
from cadence.operators.drift import feed_drift
from cadence.session import job_folder, run_folder
from cadence.sources import feed as FD
from cadence.sources.sinks import write_table
from cadence.sources.tables import feed

TYPED_COLUMNS = ["record_id", "source_file", "line_no", *[n for n, _ in FD.FEED_FIELDS], "malformed"]


def load_feed(parsed: DataFrame, typed_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write parsed feed rows as the typed table and their malformed records as quarantine.

    The raw feed is scanned once: the typed table keeps the failure reason and,
    for malformed rows only, the record text; the quarantine table is then
    filtered from it by predicate pushdown.
    """
    staged = parsed.withColumn("record", F.when(F.col("malformed"), F.col("record")))
    write_table(staged, typed_path)
    spark = parsed.sparkSession
    bad = spark.read.parquet(typed_path).where(F.col("malformed")).select(
        "record_id", "source_file", "line_no", "record", "reason"
    )
    write_table(bad, quarantine_path)
    return typed_path, quarantine_path


def feed_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered record under the declared schema; write typed and quarantine tables."""
    run = run_folder(spark, "feed_typed_load")
    typed_path, _ = load_feed(FD.parse_records(feed(spark, data_dir)), f"{run}/typed", f"{run}/quarantine")
    return spark.read.parquet(typed_path).select(*TYPED_COLUMNS)


def feed_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.load_validation(feed(spark, data_dir))


def feed_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.malformed_records(feed(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.file_audit(feed(spark, data_dir))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every delivered file from the whole feed, column by column."""
    return feed_drift(FD.typed_load(feed(spark, data_dir)))


def current_catalog_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid record of each track and genre, kept in a table that later files update."""
    return update_current_catalog(feed(spark, data_dir), job_folder(spark, "current_catalog", data_dir))
