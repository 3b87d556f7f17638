"""Forecasts of each track's daily popularity from its observed trend.

A track's line through its daily means is fitted by least squares with its
slope pulled towards zero, so that a few noisy days make no steep trend.  How
strongly is learnt from the data: the pull with the smallest error on the last
training days is taken for all tracks.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.components import splittable
from cadence.operators.snapshots import dedup, utc_day

#: Days to forecast, and length of the test period.
HORIZON = 14
#: Candidate pulls, in squared days that are added to the spread of the observed days.
PULLS = [0.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0, 3000.0, 10000.0, 100000.0]
#: Pull to take when there are too few days to try any.
UNTRIED = 300.0


def daily_popularity(snapshots: DataFrame) -> DataFrame:
    """``(track_id, day, popularity)``: mean over a track's snapshots of a UTC day, copies counted once."""
    usable = dedup(snapshots).where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull())
    return usable.groupBy("track_id", utc_day("observed_at").alias("day")).agg(F.avg("popularity").alias("popularity"))


def _number(day: str) -> Column:
    return F.unix_date(day).cast("double")


def fit_trends(daily: DataFrame) -> DataFrame:
    """Per track: mean day and popularity, their centred products, and the value of the last day."""
    x, y = _number("day"), F.col("popularity")
    return daily.groupBy("track_id").agg(
        F.avg(x).alias("middle"), F.avg(y).alias("level"), F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"),
        F.max_by("popularity", "day").alias("last"),
    )


def forecast(pull: float, day: str = "day") -> Column:
    """Popularity on ``day`` by the fitted trend, within 0 to 100; a track seen on one day only keeps its level."""
    slope = F.coalesce(F.try_divide(F.col("sxy"), F.col("sxx") + F.lit(pull)), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("level") + slope * (_number(day) - F.col("middle"))))


def _ahead(daily: DataFrame, start: datetime.date) -> DataFrame:
    """Points of the ``HORIZON`` days from ``start`` on, with the trends of the days before."""
    end = start + datetime.timedelta(days=HORIZON)
    points = daily.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))
    return points.join(splittable(fit_trends(daily.where(F.col("day") < F.lit(start)))), "track_id")


def learn_pull(daily: DataFrame, start: datetime.date) -> float:
    """The pull that forecasts the last ``HORIZON`` days before ``start`` best from those before them."""
    points = _ahead(daily.where(F.col("day") < F.lit(start)), start - datetime.timedelta(days=HORIZON))
    errors = points.agg(*[F.avg(F.abs(F.col("popularity") - forecast(pull))) for pull in PULLS]).first()
    known = [(error, pull) for error, pull in zip(errors, PULLS) if error is not None]
    return min(known)[1] if known else UNTRIED


def forecast_errors(daily: DataFrame, start: datetime.date | None, pull: float) -> DataFrame:
    """One row: tracks and points of the test period, and the mean absolute errors of the forecast and of the last value."""
    points = _ahead(daily, start or datetime.date(1970, 1, 1))  # no start: no days to test
    return points.agg(
        F.count_distinct("track_id").alias("tracks"), F.count(F.lit(1)).alias("test_points"),
        F.avg(F.abs(F.col("popularity") - forecast(pull))).alias("model_mae"),
        F.avg(F.abs(F.col("popularity") - F.col("last"))).alias("baseline_mae"),
    )


def next_days(daily: DataFrame, last: datetime.date, pull: float) -> DataFrame:
    """``(track_id, day, popularity)``: forecasts for every track and each of the ``HORIZON`` days after ``last``."""
    days = F.explode(F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), HORIZON)))
    return fit_trends(daily).withColumn("day", days).select("track_id", "day", forecast(pull).alias("popularity"))
