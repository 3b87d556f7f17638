"""Jobs over the artist co-credit graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import graph
from cadence.sources.tables import listings


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(listings(spark, data_dir))


def artist_collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(listings(spark, data_dir))


def collaboration_hops_from_top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.hops_from_top_artist(listings(spark, data_dir))
