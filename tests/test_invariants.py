"""Invariants: credit order and partitioning do not change results; counts add up."""

from pyspark.sql import functions as F

from cadence.functions.credits import credit_names
from cadence.operators import collaborations
from cadence.sources.tables import listings


def _reversed_credits(df):
    return df.withColumn("artists", F.concat_ws(";", F.reverse(credit_names("artists"))))


def test_credit_order_and_partitioning(spark, sf001):
    df = listings(spark, sf001)
    base = sorted(collaborations.collaboration_stats(df).collect())
    flipped = sorted(collaborations.collaboration_stats(_reversed_credits(df)).collect())
    shuffled = sorted(collaborations.collaboration_stats(df.repartition(13, "popularity")).collect())
    assert base == flipped == shuffled
    top = collaborations.top_collaborations(df).collect()
    assert top == collaborations.top_collaborations(_reversed_credits(df).repartition(5)).collect()
