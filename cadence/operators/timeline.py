"""How each genre of the catalog developed from day to day, replayed from the change feed.

No day's table is built.  A listing's changes of one day come down to its state
at the end of that day; the difference to its state before is a loss for one
genre and a gain for another, and running totals of those over the calendar
give every day's figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.changes import DELETE, INSERT, UPDATE
from cadence.operators.snapshots import utc_day

_TRACKED = ["track_genre", "popularity"]


def _day_ends(changes: DataFrame) -> DataFrame:
    """Per listing and day with changes: whether they leave it in the catalog, and the values they set.

    ``is_listed`` is NULL if they leave that as it was, and so is a value;
    values set to NULL are structs that hold it.
    """
    at = F.struct("changed_at", "change_id")
    resets = F.max(F.when(F.col("op").isin(INSERT, DELETE), F.struct(at.alias("at"), "op", *_TRACKED))).alias("reset")
    updates = [F.max(F.when((F.col("op") == UPDATE) & F.col(c).isNotNull(), F.struct(at.alias("at"), c))).alias(f"new_{c}") for c in _TRACKED]
    last = changes.groupBy(F.col("number").cast("bigint").alias("number"), utc_day("changed_at").alias("day")).agg(resets, *updates)

    def value(c: str) -> Column:
        updated = F.col(f"new_{c}.at").isNotNull() & (F.col("reset").isNull() | (F.col(f"new_{c}.at") > F.col("reset.at")))
        return F.when(updated, F.struct(F.col(f"new_{c}.{c}").alias("v"))).when(F.col("reset").isNotNull(), F.struct(F.col(f"reset.{c}").alias("v")))

    return last.select("number", "day", (F.col("reset.op") == INSERT).alias("is_listed"), *[value(c).alias(c) for c in _TRACKED])


def _figures(sign: int, listed: str, genre: str, popularity: str) -> Column:
    entry = F.struct(
        F.col(f"{genre}.v").alias("track_genre"), F.lit(sign).cast("bigint").alias("listings"),
        (F.coalesce(F.col(f"{popularity}.v"), F.lit(0)) * sign).cast("bigint").alias("popularity"),
        (F.col(f"{popularity}.v").isNotNull().cast("int") * sign).cast("bigint").alias("rated"),
    )
    return F.when(F.col(listed), entry)


def genre_timeline(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """``(day, track_genre, listings, avg_popularity)`` at the end of every day from the first change to the last.

    Changes apply in the order of ``changed_at``, then ``change_id``.  Days
    without changes are included, genres without listings left out.  A listing
    adds at most one row per day to any task, however often it changes.
    """
    first, last = changes.agg(F.min(utc_day("changed_at")), F.max(utc_day("changed_at"))).first()
    ends = _day_ends(changes)
    stored = listings.select(F.col("number").cast("bigint").alias("number"), *_TRACKED)
    before = stored.join(ends.select("number").distinct(), "number", "left_semi").select(
        "number", F.lit(None).cast("date").alias("day"), F.lit(True).alias("is_listed"), *[F.struct(F.col(c).alias("v")).alias(c) for c in _TRACKED]
    )
    by_day = Window.partitionBy("number").orderBy(F.col("day").asc_nulls_first())
    states = before.unionByName(ends).select("number", "day", *[F.last(c, ignorenulls=True).over(by_day).alias(c) for c in ["is_listed", *_TRACKED]])
    moves = states.select("*", *[F.lag(c).over(by_day).alias(f"old_{c}") for c in ["is_listed", *_TRACKED]]).where(F.col("day").isNotNull())
    entries = F.array_compact(F.array(_figures(-1, "old_is_listed", "old_track_genre", "old_popularity"), _figures(1, "is_listed", "track_genre", "popularity")))
    moved = moves.select("day", F.explode(entries).alias("e")).select("day", "e.*")
    opening = stored.groupBy("track_genre").agg(
        F.count(F.lit(1)).alias("listings"), F.coalesce(F.sum("popularity"), F.lit(0)).alias("popularity"), F.count("popularity").alias("rated")
    )
    figures = ["listings", "popularity", "rated"]
    steps = opening.withColumn("day", F.lit(first).cast("date")).unionByName(moved).groupBy("track_genre", "day").agg(*[F.sum(c).alias(c) for c in figures])
    by_genre = Window.partitionBy("track_genre").orderBy("day")
    totals = steps.select(
        "track_genre", "day", F.coalesce(F.date_sub(F.lead("day").over(by_genre), 1), F.lit(last).cast("date")).alias("until"),
        *[F.sum(c).over(by_genre.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in figures],
    )
    return totals.where("listings > 0").select(
        F.explode(F.sequence("day", "until")).alias("day"), "track_genre", "listings",
        F.try_divide(F.col("popularity").cast("double"), F.col("rated")).alias("avg_popularity"),
    )
