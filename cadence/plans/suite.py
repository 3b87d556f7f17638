"""The full analysis run, and the genre-partitioned copy of the listing table."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import cohorts, collaborations, contrasts, profile, segments
from cadence.schema import TRACKS
from cadence.session import path_exists, work_root
from cadence.sources.sinks import write_profiles, write_report
from cadence.sources.tables import listings


def report_plans(tracks: DataFrame) -> list[tuple[str, DataFrame, bool]]:
    """(name, result, bounded) for the eight analysis reports of a listing table."""
    return [
        ("top_collaborations", collaborations.top_collaborations(tracks, k=10), True),
        ("breakthrough_contrast", contrasts.breakthrough_contrast(tracks), False),
        ("tempo_bands_top_genres", segments.tempo_bands(tracks, n=5), True),
        ("explicit_effect_by_genre", segments.explicit_effect(tracks), False),
        ("longest_danceable_tracks", contrasts.longest_danceable(tracks, k=10), True),
        ("valence_by_popularity_bin", segments.valence_by_popularity(tracks, width=10), True),
        ("consistent_artists", cohorts.consistent_artists(tracks), False),
        ("cohort_comparison", cohorts.cohort_comparison(tracks), True),
    ]


def _finished(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """The finished output at ``path``, written first if there is none.

    Spark marks a folder when its output is complete.  What an interrupted
    attempt left behind stays as it is; the next attempt gets its own folder.
    """
    attempts = (path if n == 0 else f"{path}-retry{n}" for n in count())
    for attempt in attempts:
        if path_exists(spark, f"{attempt}/_SUCCESS"):
            return attempt
        if not path_exists(spark, attempt):
            write(attempt)
            return attempt


def run_suite(spark: SparkSession, tracks: DataFrame, out: str) -> DataFrame:
    """Write every column profile and the eight reports under ``out``; resumable.

    A rerun after a stop keeps finished outputs and redoes only the rest.
    Returns a manifest: one row per output with its folder and row count.
    """
    out = out.rstrip("/")
    done = [("column_profiles", _finished(spark, f"{out}/column_profiles", lambda path: write_profiles(profile.profile_table(tracks), path)))]
    for name, result, bounded in report_plans(tracks):
        done.append((name, _finished(spark, f"{out}/{name}", lambda path, r=result, b=bounded: write_report(r, path, single_file=b))))
    manifest = spark.createDataFrame(done, "output string, path string")
    counts = [
        spark.read.json(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name, path in done
    ]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return manifest.join(total, "output")


def input_version(tracks: DataFrame) -> str:
    """A digest of the files behind a table: their paths, sizes and times of change."""
    files = tracks.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    total = files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha256(str(total).encode()).hexdigest()[:16]


def analysis_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the listings and write all eight reports into one results folder for each version of the input."""
    tracks = listings(spark, data_dir)
    return run_suite(spark, tracks, f"{work_root(spark)}/suite/{input_version(tracks)}")


def write_by_genre(df: DataFrame, path: str) -> DataFrame:
    """Store a new copy of the listings partitioned by genre under ``path`` and read it back.

    The partition value is the label behind a mark, since an empty label alone
    would be read as NULL; the label itself stays a column, exactly as stored.
    """
    copy = f"{path.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    marked = df.withColumn("genre_partition", F.concat(F.lit("genre:"), "track_genre"))
    marked.hint("rebalance", "genre_partition").write.partitionBy("genre_partition").parquet(copy)
    return df.sparkSession.read.parquet(copy).select(*[F.col(c) for c in TRACKS.fieldNames()])


def listings_genre_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_by_genre(listings(spark, data_dir), f"{work_root(spark)}/tables/listings_by_genre")
