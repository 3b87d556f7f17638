"""Catalog tables stored as Parquet, and the typed CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.schema import LISTING_COLUMNS, TRACKS

LISTINGS = "track_listings"
FEED = "listing_feed"
SNAPSHOTS = "popularity_snapshots"
CHANGES = "listing_changes"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTINGS)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOTS)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHANGES)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def read_tracks_csv(spark: SparkSession, path: str, schema=TRACKS, multiline: bool = True) -> DataFrame:
    """Typed scan of listing CSV files with a header, never inferring the schema.

    ``"`` is both quote and escape, so doubled quotes stand for one; fields may
    hold commas and line breaks when ``multiline`` is set (a multi-line file is
    read by one task, so convert it to Parquet once).  Columns bind by
    position; empty or unparseable fields become NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def validate_load(spark: SparkSession, path: str, schema=TRACKS, multiline: bool = True) -> DataFrame:
    """One row: total rows, malformed rows and NULLs per column of a CSV load.

    A row is malformed when Spark's parser could not bind every field to its
    type.  The data columns are aggregated in the same pass as the corrupt
    record column, which also makes the reader parse all of them.
    """
    corrupt = "_corrupt_record"
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(corrupt, T.StringType(), True)])
    df = (
        spark.read.schema(with_corrupt)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .csv(path)
    )
    cols = [c for c in LISTING_COLUMNS if c in schema.fieldNames()]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(corrupt).isNotNull()).alias("malformed_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
    )
