"""Popularity forecasts: better than repeating the last value, and defined for short histories."""

import datetime
import os

from cadence.operators import forecast as FC
from cadence.plans import models
from cadence.session import job_folder
from cadence.sources.sinks import committed_tables
from cadence.sources.tables import snapshots


def test_beats_the_last_value_and_publishes_two_weeks(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    errors = models.popularity_forecast(spark, d).first()
    assert errors["test_points"] >= 500 and errors["model_mae"] < errors["baseline_mae"]
    ahead = committed_tables(spark, job_folder(spark, "popularity_forecast", d), ["forecasts"])["forecasts"]
    daily = FC.daily_popularity(snapshots(spark, d))
    last = daily.agg({"day": "max"}).first()[0]
    assert ahead.count() == FC.HORIZON * daily.select("track_id").distinct().count()
    low, high, first, end = ahead.selectExpr("min(popularity)", "max(popularity)", "min(day)", "max(day)").first()
    assert 0 <= low <= high <= 100 and (first, end) == (last + datetime.timedelta(days=1), last + datetime.timedelta(days=14))


def test_trend_is_followed_and_single_days_keep_their_level(spark):
    start = datetime.date(2026, 3, 1)
    rows = [("up", start + datetime.timedelta(days=k), 10.0 + k) for k in range(30)] + [("once", start, 42.0)]
    ahead = FC.next_days(spark.createDataFrame(rows, "track_id string, day date, popularity double"), start + datetime.timedelta(days=29), 0.0)
    got = {(r["track_id"], r["day"]): r["popularity"] for r in ahead.collect()}
    assert abs(got["up", start + datetime.timedelta(days=43)] - 53) < 1e-9 and got["once", start + datetime.timedelta(days=30)] == 42


def test_no_snapshots(spark, sf0001):
    daily = FC.daily_popularity(snapshots(spark, sf0001).limit(0))
    assert tuple(FC.forecast_errors(daily, None, 1.0).first()) == (0, 0, None, None)
