"""Jobs for the catalog analyses and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import cohorts, collaborations, contrasts, profile, segments
from cadence.schema import NUMERIC_COLUMNS
from cadence.session import run_folder
from cadence.sources.sinks import write_profiles, write_report
from cadence.sources.tables import listings


def _report(spark: SparkSession, job: str, result: DataFrame, single_file: bool = False, order: tuple[Column, ...] = ()) -> DataFrame:
    """Write ``result`` as a JSON report into a new run folder and read it back, in ``order`` however many files it has."""
    path = write_report(result, run_folder(spark, job), single_file=single_file)
    written = spark.read.schema(result.schema).json(path)
    return written.orderBy(*order) if order else written


# Collaborations -----------------------------------------------------------------

def top_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent teams against their least popular member; JSON report."""
    result = collaborations.top_collaborations(listings(spark, data_dir), k=10)
    return _report(spark, "top_collaborations", result, single_file=True)


def collaboration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaborations.collaboration_stats(listings(spark, data_dir))


def solo_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaborations.solo_popularity(listings(spark, data_dir))


def artist_popularity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaborations.artist_popularity_summary(listings(spark, data_dir))


def artist_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaborations.artist_pair_cooccurrence(listings(spark, data_dir))


# Contrasts ----------------------------------------------------------------------

def breakthrough_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return contrasts.breakthrough_tracks(listings(spark, data_dir))


def breakthrough_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakthrough tracks against their album peers; JSON report."""
    result = contrasts.breakthrough_contrast(listings(spark, data_dir))
    return _report(spark, "breakthrough_contrast", result)


def longest_danceable_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten longest danceable listings against their genre; JSON report in duration order."""
    result = contrasts.longest_danceable(listings(spark, data_dir), k=10)
    return _report(spark, "longest_danceable_tracks", result, single_file=True)


def popularity_outliers_in_album(spark: SparkSession, data_dir: str) -> DataFrame:
    return contrasts.popularity_outliers_in_album(listings(spark, data_dir))


# Segments -----------------------------------------------------------------------

def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.top_genres(listings(spark, data_dir), n=5)


def tempo_bands_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tempo bands within the five most popular genres; JSON report."""
    result = segments.tempo_bands(listings(spark, data_dir), n=5)
    return _report(spark, "tempo_bands_top_genres", result, single_file=True)


def tempo_sweet_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.tempo_sweet_spot(listings(spark, data_dir), n=5)


def tempo_band_lift_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.tempo_band_lift(listings(spark, data_dir))


def explicit_valence_gap_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.explicit_valence_gap_by_genre(listings(spark, data_dir), width=10)


def explicit_split_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.explicit_split(listings(spark, data_dir))


def explicit_effect_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit split, correlation and effect label per genre; JSON report."""
    result = segments.explicit_effect(listings(spark, data_dir))
    return _report(spark, "explicit_effect_by_genre", result, order=(F.col("track_genre").asc_nulls_first(),))


def valence_by_popularity_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valence of explicit and other listings per popularity bin; JSON report."""
    result = segments.valence_by_popularity(listings(spark, data_dir), width=10)
    return _report(spark, "valence_by_popularity_bin", result, single_file=True)


def valence_gap_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.valence_gap_consistency(listings(spark, data_dir), width=10)


def duration_bands_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.duration_bands_by_genre(listings(spark, data_dir))


def genre_key_mode_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.genre_key_mode_rollup(listings(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.feature_histograms(listings(spark, data_dir))


def feature_popularity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.feature_popularity_correlations(listings(spark, data_dir))


# Cohorts ------------------------------------------------------------------------

def consistent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits with stable popularity and their genres; JSON report."""
    result = cohorts.consistent_artists(listings(spark, data_dir))
    return _report(spark, "consistent_artists", result, order=cohorts.steadiest_first())


def consistency_specialization_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.consistency_specialization_correlation(listings(spark, data_dir))


def genre_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.genre_cohorts(listings(spark, data_dir))


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrumental against vocal-heavy genres; one JSON document."""
    result = cohorts.cohort_comparison(listings(spark, data_dir))
    return _report(spark, "cohort_comparison", result, single_file=True)


# Profiles -----------------------------------------------------------------------

def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(listings(spark, data_dir), NUMERIC_COLUMNS)


def column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.quartiles(listings(spark, data_dir), NUMERIC_COLUMNS, relative_error=0.01)


def string_column_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_values(listings(spark, data_dir), k=5)


def boolean_column_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.boolean_frequencies(listings(spark, data_dir), "explicit")


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(listings(spark, data_dir))


def column_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every listing column and write one JSON document per column."""
    result = profile.profile_table(listings(spark, data_dir))
    path = write_profiles(result, run_folder(spark, "column_profile_report"))
    return spark.read.schema(result.schema).json(path).select(*result.columns)
