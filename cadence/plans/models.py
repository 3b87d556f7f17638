"""Jobs for sketches, sampling and learned models over the listings."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import approx, effects, forecast, learning, neighbors
from cadence.session import cut_lineage, job_folder, work_root
from cadence.sources.sinks import commit_tables, publish_table
from cadence.sources.tables import listings, snapshots


def approx_distinct_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_by_genre(listings(spark, data_dir))


def approx_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quantiles_by_genre(listings(spark, data_dir))


def frequent_artists_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.frequent_artists(listings(spark, data_dir), support=0.001)


def genre_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.stratified_sample(listings(spark, data_dir), k=100)


def popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.popularity_regression(listings(spark, data_dir))


def explicit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.explicit_classifier(listings(spark, data_dir))


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.genre_classifier(listings(spark, data_dir))


def track_feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.track_feature_clusters(listings(spark, data_dir))


def popularity_prediction_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every listing and publish the predictions as a table."""
    scored = learning.score_popularity(listings(spark, data_dir))
    return publish_table(spark, scored, work_root(spark), "listing_popularity_predictions")


def audio_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.audio_neighbors(listings(spark, data_dir), k=10)


def popularity_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What explicit lyrics, collaboration, length and each audio feature add to popularity within a genre."""
    return effects.popularity_effects(listings(spark, data_dir))


def popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every track's forecast for the two weeks ahead; return the forecast's errors on the last two weeks."""
    daily = cut_lineage(forecast.daily_popularity(snapshots(spark, data_dir)))
    last = daily.agg({"day": "max"}).first()[0]
    if last is None:
        return forecast.forecast_errors(daily, None, forecast.UNTRIED)
    tomorrow = last + datetime.timedelta(days=1)
    ahead = forecast.next_days(daily, last, forecast.learn_pull(daily, tomorrow))
    commit_tables(spark, {"forecasts": ahead}, job_folder(spark, "popularity_forecast", data_dir))
    start = tomorrow - datetime.timedelta(days=forecast.HORIZON)
    return forecast.forecast_errors(daily, start, forecast.learn_pull(daily, start))
