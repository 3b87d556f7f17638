"""Jobs for catalog summaries and listing data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import albums, catalog, cleaning
from cadence.session import job_folder
from cadence.sources.sinks import commit_tables
from cadence.sources.tables import listings


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.genre_summary(listings(spark, data_dir))


def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.album_summary(listings(spark, data_dir))


def canonical_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.canonical_tracks(listings(spark, data_dir))


def cross_genre_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.cross_genre_tracks(listings(spark, data_dir))


def track_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.track_copy_conflicts(listings(spark, data_dir))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.duplicate_listing_groups(listings(spark, data_dir))


def listing_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.listing_quality_rules(listings(spark, data_dir))


def top_tracks_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.top_tracks_per_genre(listings(spark, data_dir), k=10)


def popularity_percentile_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.popularity_percentile_in_genre(listings(spark, data_dir))


def genre_similarity_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.genre_similarity_nearest(listings(spark, data_dir), n=3)


def near_duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.near_duplicate_tracks(listings(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.artist_name_variants(listings(spark, data_dir))


def album_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums told apart where several share a title, with their counts and mean popularity."""
    return albums.album_identities(listings(spark, data_dir))


def clean_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean listings and the rejected ones, each with the rule it breaks, in one commit."""
    clean, rejected = cleaning.clean_listings(listings(spark, data_dir))
    folder = job_folder(spark, "clean_catalog", data_dir)
    return commit_tables(spark, {"clean": clean, "rejected": rejected}, folder)["clean"]
