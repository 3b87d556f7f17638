"""The current listings of a feed of delivered files, kept up to date file by file.

Records of one track and genre are versions of one listing; the one received
last is current.  Taking the newest version gives the same table in whatever
order files are processed, and also if one is processed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.schema import VALUE_COLUMNS
from cadence.sources.feed import parse_records
from cadence.sources.sinks import commit_tables, committed_tables

CURRENT_COLUMNS = [*VALUE_COLUMNS, "record_id", "source_file", "received_at"]


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version of each (track, genre); many versions of one listing are reduced before they meet."""
    key = ["track_id", "track_genre"]
    rest = [c for c in CURRENT_COLUMNS if c not in key]
    newest = versions.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct("received_at", "record_id")).alias("v"))
    return newest.select(*[F.col(c if c in key else f"v.{c}").alias(c) for c in CURRENT_COLUMNS])


def split_records(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable listing versions of raw records, and the rejected records with a reason."""
    parsed = parse_records(feed, keep=("received_at",))
    reason = F.coalesce("reason", F.when(F.col("track_id").isNull(), F.lit("no_track_id")), F.when(F.col("track_genre").isNull(), F.lit("no_track_genre")))
    ruled = parsed.withColumn("reason", reason)
    rejected = ruled.where(F.col("reason").isNotNull()).select("record_id", "source_file", "line_no", "received_at", "record", "reason")
    return ruled.where(F.col("reason").isNull()).select(CURRENT_COLUMNS), rejected


def file_marks(feed: DataFrame) -> DataFrame:
    """``(source_file, mark)``: a digest of each delivered file's records."""
    record = F.xxhash64("record_id", "received_at", "record").cast("decimal(38,0)")
    return feed.groupBy("source_file").agg(F.sum(record).alias("mark"))


def update_current_catalog(feed: DataFrame, folder: str) -> DataFrame:
    """Bring the current listings under ``folder`` up to date with the files in ``feed`` and return them.

    The current listings, the rejected records and the list of finished files
    are committed together, so a stop loses and repeats nothing.  Only files
    not taken before are parsed; should a finished file have changed since,
    all files given are taken afresh.
    """
    spark = feed.sparkSession
    marks = file_marks(feed)
    state = committed_tables(spark, folder, ["current", "rejected", "files"])
    if state and not state["files"].withColumnRenamed("mark", "old").join(marks, "source_file").where("mark <> old").isEmpty():
        state = None
    if state:
        marks = marks.join(state["files"], "source_file", "left_anti")
        if marks.isEmpty():
            return state["current"]
        feed = feed.join(marks, "source_file", "left_semi")
    versions, rejected = split_records(feed)
    if state:
        versions, rejected, marks = (state[k].unionByName(df) for k, df in (("current", versions), ("rejected", rejected), ("files", marks)))
    return commit_tables(spark, {"current": newest_versions(versions), "rejected": rejected, "files": marks}, folder)["current"]
