"""Structured Streaming jobs over the popularity snapshot stream.

Sources are Parquet landing folders (or a single file) read with
``readStream``; progress lives in the query's checkpoint folder, so a stopped
job resumes where it left off.  Sinks are ``foreachBatch`` writers that tag
every row with its micro-batch id and replace only that batch's partitions,
so a batch replayed after a failure overwrites its own earlier attempt
instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.operators.snapshots import LATE_AFTER_US, US_PER_HOUR, delay_us, utc_day, utc_hour_start
from cadence.schema import SNAPSHOTS
from cadence.session import path_exists

# Watermark slack on observed_at.  Rows arrive in ingestion order and a row is
# on time when it arrives within 48 hours of observation, so an on-time row
# is never behind a watermark that trails the newest observation by more.
WATERMARK_DELAY = "50 hours"
#: Batches after which the current values of an update log are written out.
COMPACT_EVERY = 20
#: A window's hour and the 48 hours in which its rows can still arrive on time, in microseconds.
FINAL_AFTER_US = US_PER_HOUR + LATE_AFTER_US


def _file_source(reader, source: str):
    """Reader and path for a landing folder, or for a single stored Parquet file.

    A file stream needs a folder; a single file is matched through a one-file
    glob with its folder as the base path.
    """
    if source.endswith(".parquet"):
        folder = source.rsplit("/", 1)[0] or "/"
        return reader.option("basePath", folder), source[:-1] + "[" + source[-1] + "]"
    return reader, source


def snapshot_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader, path = _file_source(spark.readStream.schema(SNAPSHOTS), source)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch, replacing only the partitions of this batch id (idempotent)."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *(partition_by or []))
        .parquet(table)
    )


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (a restart resumes from the checkpoint)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_snapshots(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    then: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Append the snapshot stream to ``table`` once per snapshot id, across batches and restarts.

    The table is partitioned by micro-batch and observation day.  A batch is
    de-duplicated within itself, then anti-joined on (day, id) against rows of
    earlier batches; copies share their observation time, so only the days
    present in the batch are read from the table.  ``then`` gets each batch's
    stored rows and its id.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["snapshot_id"]).withColumn("observed_day", utc_day("observed_at"))
        if path_exists(spark, table):
            days = [r[0] for r in rows.select("observed_day").distinct().collect()]  # days in one batch
            seen = (
                spark.read.parquet(table)
                .where((F.col("batch_id") < batch_id) & F.col("observed_day").isin(days))
                .select("observed_day", "snapshot_id")
            )
            rows = rows.join(seen, ["observed_day", "snapshot_id"], "left_anti")
        # Few files per observation day and batch; a day too large for one task is split.
        write_batch(rows.hint("rebalance", "observed_day"), table, batch_id, ["observed_day"])
        if then and path_exists(spark, f"{table}/batch_id={batch_id}"):
            then(spark.read.parquet(table).where(F.col("batch_id") == batch_id).drop("batch_id"), batch_id)

    run_to_end(snapshot_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint)
    return read_ingested(spark, table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*SNAPSHOTS.fieldNames())


def _on_time(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("track_id").isNotNull() & (delay_us() <= F.lit(LATE_AFTER_US)))


def _upsert_log(spark: SparkSession, table: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """Write each batch's changed keys to an update log, and now and then all keys' current values beside it."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1 and path_exists(spark, table):
            write_batch(latest_by_key(spark, table, keys), f"{table}_compacted", batch_id)

    return process


def latest_by_key(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Current value of each key in an update log: its row from the latest batch.

    One partial aggregate over the newest compacted values and the batches
    since, so the cost of reading does not grow with the log.
    """
    log = spark.read.parquet(table)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    if path_exists(spark, f"{table}_compacted"):
        compacted = spark.read.parquet(f"{table}_compacted")
        newest = compacted.agg(F.max("batch_id")).first()[0]
        log = log.where(F.col("batch_id") > newest).unionByName(compacted.where(F.col("batch_id") == newest))
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    )


def latest_popularity_per_track_market(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest on-time observation per (track, market), with its count of on-time observations.

    Copies are dropped with watermark-bounded de-duplication state; the
    per-key aggregate state is kept in the checkpoint across restarts, and
    each batch's changed keys are appended to an update log.
    """
    stream = (
        _on_time(snapshot_stream(spark, source, max_files_per_trigger))
        .withWatermark("observed_at", WATERMARK_DELAY)
        .dropDuplicatesWithinWatermark(["snapshot_id"])
    )
    agg = stream.groupBy("track_id", "market").agg(
        F.count(F.lit(1)).alias("observations"),
        F.max(F.when(F.col("popularity").isNotNull(),
                     F.struct("observed_at", "snapshot_id", "popularity"))).alias("l"),
    ).select(
        "track_id", "market", F.col("l.popularity").alias("popularity"),
        F.col("l.observed_at").alias("observed_at"), "observations",
    )
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(_upsert_log(spark, table, ["track_id", "market"])), checkpoint)
    return latest_by_key(spark, table, ["track_id", "market"])


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("track_id", "window_start").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("popularity").alias("avg_popularity"),
        F.max("popularity").alias("max_popularity"), F.sum("play_count").alias("total_plays"),
    )


def _batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A table written batch by batch; empty if no batch has had rows for it."""
    schema = f"{schema}, batch_id bigint"
    return spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)


def hourly_track_popularity(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Tumbling one-hour windows per track over on-time rows: final ones, and open ones with their values so far.

    A window is final once rows have been ingested 48 hours after its end.  It
    is then written to ``<table>/final``, once, and never changes.  The rows of
    open windows wait in ``<table>/open``, about two days of the stream; copies
    are removed among them, and what arrives for a final window is a copy too.
    Each batch leaves the time it has reached in ``<table>/reached``.
    """
    row = "snapshot_id bigint, track_id string, window_start timestamp, popularity int, play_count bigint"
    window = "track_id string, window_start timestamp, observations bigint, avg_popularity double, max_popularity int, total_plays bigint"

    def state(before: int | None = None) -> tuple[DataFrame, int]:
        reached = _batches(spark, f"{table}/reached", "until bigint")
        last = reached.where(F.lit(True) if before is None else F.col("batch_id") < before).orderBy(F.desc("batch_id")).first()
        waiting = _batches(spark, f"{table}/open", row)
        return waiting.where(F.col("batch_id") == (last["batch_id"] if last else -1)).drop("batch_id"), last["until"] if last else 0

    def process(batch: DataFrame, batch_id: int) -> None:
        waiting, before = state(batch_id)
        now = max(before, batch.agg(F.max(F.unix_micros("ingested_at"))).first()[0] or 0)
        closes = F.unix_micros("window_start") + F.lit(FINAL_AFTER_US)
        arrived = _on_time(batch).select("snapshot_id", "track_id", utc_hour_start("observed_at").alias("window_start"), "popularity", "play_count")
        rows = waiting.unionByName(arrived.where(closes > before)).dropDuplicates(["snapshot_id"]).persist()
        write_batch(_hourly(rows.where(closes <= now)), f"{table}/final", batch_id)
        write_batch(rows.where(closes > now), f"{table}/open", batch_id)
        write_batch(spark.range(1).select(F.lit(now).alias("until")), f"{table}/reached", batch_id)
        rows.unpersist()

    run_to_end(snapshot_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint)
    return _batches(spark, f"{table}/final", window).drop("batch_id").unionByName(_hourly(state()[0]))


def genre_daily_plays(
    spark: SparkSession,
    source: str,
    track_genres: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily snapshots and plays per genre: the stream joined to the catalog's (track, genre) pairs.

    Each batch adds its totals over snapshots not stored before, however late
    they arrive; the result sums them over the batches.
    """

    def add_totals(rows: DataFrame, batch_id: int) -> None:
        totals = rows.join(track_genres, "track_id").groupBy(F.col("observed_day").alias("day"), "track_genre")
        write_batch(
            totals.agg(F.count(F.lit(1)).alias("snapshots"), F.sum("play_count").alias("total_plays")), table, batch_id
        )

    ingest_snapshots(spark, source, f"{table}_snapshots", checkpoint, max_files_per_trigger, add_totals)
    added = spark.read.schema("day date, track_genre string, snapshots bigint, total_plays bigint").parquet(table)
    return added.groupBy("day", "track_genre").agg(
        F.sum("snapshots").alias("snapshots"), F.sum("total_plays").alias("total_plays")
    )


LATEST_POPULARITY_PER_TRACK_MARKET_SQL = """
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) * FROM popularity_snapshots
  WHERE track_id IS NOT NULL AND epoch_us(ingested_at) - epoch_us(observed_at) <= 172800000000
  ORDER BY snapshot_id
)
SELECT track_id, market, arg_max(popularity, (observed_at, snapshot_id)) FILTER (WHERE popularity IS NOT NULL)
         AS popularity,
       max(observed_at) FILTER (WHERE popularity IS NOT NULL) AS observed_at, count(*)::BIGINT AS observations
FROM s GROUP BY track_id, market
"""

HOURLY_TRACK_POPULARITY_SQL = """
WITH s AS (
  SELECT DISTINCT ON (snapshot_id) * FROM popularity_snapshots
  WHERE track_id IS NOT NULL AND epoch_us(ingested_at) - epoch_us(observed_at) <= 172800000000
  ORDER BY snapshot_id
)
SELECT track_id, make_timestamp((epoch_us(observed_at) // 3600000000) * 3600000000) AS window_start,
       count(*)::BIGINT AS observations, avg(popularity)::DOUBLE AS avg_popularity,
       max(popularity) AS max_popularity, sum(play_count)::BIGINT AS total_plays
FROM s GROUP BY 1, 2
"""
