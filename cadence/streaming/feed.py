"""Incremental ingest of delivered listing files into the typed listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.snapshots import utc_hour_start
from cadence.schema import FEED
from cadence.session import path_exists
from cadence.sources import feed as FD
from cadence.streaming.snapshots import _file_source, run_to_end, write_batch

TYPED_COLUMNS = ["record_id", "source_file", "line_no", *[n for n, _ in FD.FEED_FIELDS], "malformed"]


def store_records(batch: DataFrame, batch_id: int, table: str, quarantine: str, done_files: str) -> None:
    """Write a batch's typed rows and malformed records, then the list of files it has finished."""
    # Both writes read the same records: parse them once.
    parsed = FD.parse_records(batch).persist()
    write_batch(parsed.select(*TYPED_COLUMNS), table, batch_id)
    write_batch(
        parsed.where("malformed").select("record_id", "source_file", "line_no", "record", "reason"), quarantine, batch_id
    )
    finished = batch.groupBy("source_file").agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("records"))
    write_batch(finished, done_files, batch_id)
    parsed.unpersist()


def ingest_deliveries(feed: DataFrame, folder: str, max_records: int = 50_000_000) -> DataFrame:
    """Take the files of ``feed`` in the order they were received, each exactly once, and return all typed rows.

    Finished files are listed in ``<folder>/done_files``; a later call, or one
    after a stop, goes on with the rest.  Files received within the same hour
    go together, and so do later hours while a batch stays below
    ``max_records``.  A batch counts once its files are listed: what a stopped
    one left behind is replaced when it is repeated.
    """
    spark, (table, quarantine, done) = feed.sparkSession, (f"{folder}/{name}" for name in ("typed", "quarantine", "done_files"))
    batch_id = 0
    if path_exists(spark, done):
        finished = spark.read.parquet(done)
        batch_id = finished.agg(F.max("batch_id")).first()[0] + 1
        feed = feed.join(finished.select("source_file"), "source_file", "left_anti")
    hour = utc_hour_start("received_at")
    hours = feed.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("records")).orderBy("hour").collect()  # hours of the feed
    first, records = None, 0
    for this, following in zip(hours, [*hours[1:], None]):
        first, records = first or this["hour"], records + this["records"]
        if following is None or records + following["records"] > max_records:
            store_records(feed.where(hour.between(F.lit(first), F.lit(this["hour"]))), batch_id, table, quarantine, done)
            first, records, batch_id = None, 0, batch_id + 1
    if not path_exists(spark, table):
        return FD.parse_records(feed).select(*TYPED_COLUMNS)
    return spark.read.parquet(table).where(F.col("batch_id") < batch_id).select(*TYPED_COLUMNS)


def ingest_feed(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    done_files: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse landing files of raw records as they arrive; write typed rows exactly once.

    Landing files are taken oldest first.  Each micro-batch writes its typed
    rows, its malformed records and the list of delivered files it completed,
    all tagged with the batch id, so a batch replayed after a stop replaces
    its own output; the checkpoint records which landing files are done.
    """
    reader, path = _file_source(spark.readStream.schema(FEED), source)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path)

    def process(batch: DataFrame, batch_id: int) -> None:
        store_records(batch, batch_id, table, quarantine, done_files)

    run_to_end(stream.writeStream.foreachBatch(process), checkpoint)
    return spark.read.parquet(table).select(*TYPED_COLUMNS)
