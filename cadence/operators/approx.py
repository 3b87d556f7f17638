"""Sketch-based summaries and sampling.

Distinct counts use HyperLogLog++ and percentiles use Spark's quantile
sketch; both merge partial states across tasks, so memory per group is a
fixed sketch whatever the group's size.  Frequent names are counted exactly
with a partial aggregate, which already meets the error bounds.  The
stratified sample ranks rows by a seeded random key with ``row_number() <= k``,
which Spark evaluates as a per-partition group limit before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.credits import credit_names


def approx_distinct_by_genre(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per genre: exact listing count and approximate distinct tracks, credits and albums."""
    return df.groupBy("track_genre").agg(
        F.count(F.lit(1)).alias("listings"),
        F.approx_count_distinct("track_id", rsd).alias("tracks"),
        F.approx_count_distinct("artists", rsd).alias("credits"),
        F.approx_count_distinct("album_name", rsd).alias("albums"),
    )


def approx_quantiles_by_genre(
    df: DataFrame, probabilities=(0.1, 0.5, 0.9), relative_error: float = 0.01
) -> DataFrame:
    """Per genre: approximate percentiles of popularity and tempo (values of the column)."""
    accuracy = max(100, int(math.ceil(10.0 / relative_error)))
    ps = list(probabilities)
    labels = [f"p{int(round(p * 100))}" for p in ps]
    agg = (
        df.where(F.col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(
            F.count("popularity").alias("count_popularity"),
            F.percentile_approx("popularity", ps, accuracy).alias("_pop"),
            F.count("tempo").alias("count_tempo"),
            F.percentile_approx("tempo", ps, accuracy).alias("_tempo"),
        )
    )
    return agg.select(
        "track_genre",
        "count_popularity",
        *[F.col("_pop")[i].alias(f"popularity_{lab}") for i, lab in enumerate(labels)],
        "count_tempo",
        *[F.col("_tempo")[i].alias(f"tempo_{lab}") for i, lab in enumerate(labels)],
    )


def frequent_artists(df: DataFrame, support: float = 0.001, sep: str = ";") -> DataFrame:
    """Names credited on at least ``support`` of all credit slots, with their counts."""
    occ = (
        df.where(F.col("artists").isNotNull())
        .select(F.explode(credit_names("artists", sep)).alias("artist"))
        .where(F.col("artist") != "")
    )
    counts = occ.groupBy("artist").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") >= F.lit(support) * total)


def stratified_sample(df: DataFrame, k: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``k`` listings per genre, drawn uniformly without replacement."""
    w = Window.partitionBy("track_genre").orderBy(F.col("_r"), F.col("number"))
    return (
        df.where(F.col("track_genre").isNotNull())
        .select(F.col("number").cast("bigint").alias("number"), "track_genre", "track_id", "popularity",
                F.rand(seed).alias("_r"))
        .withColumn("_k", F.row_number().over(w))
        .where(F.col("_k") <= k)
        .drop("_r", "_k")
    )
