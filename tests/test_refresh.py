"""Refreshing the catalog from changes and observations, the findings that change with it, and weekly charts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadence.operators import refresh
from cadence.operators.charts import weekly_charts
from cadence.plans import changes as jobs
from cadence.sources.tables import changes, listings, snapshots
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshing_again_changes_nothing(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    once = jobs.catalog_refresh(spark, d)
    again = refresh.refresh_catalog(once, changes(spark, d), snapshots(spark, d))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_newest_popularity_wins_whichever_feed_it_came_from(spark, sf0001):
    tracks = listings(spark, sf0001)
    first = tracks.first()
    base = spark.createDataFrame([first.asDict() | {"number": n, "track_id": t, "popularity": 10} for n, t in enumerate("abcd")], tracks.schema)
    blank = {f.name: None for f in changes(spark, sf0001).schema}
    feed = spark.createDataFrame(
        [blank | {"change_id": i, "op": "update", "number": n, "changed_at": dt.datetime(2026, 4, 5), "popularity": 20} for i, n in enumerate([0, 1])],
        changes(spark, sf0001).schema,
    )
    blank = {f.name: None for f in snapshots(spark, sf0001).schema}
    seen = spark.createDataFrame(
        [blank | {"snapshot_id": i, "track_id": t, "observed_at": dt.datetime(2026, 4, n), "popularity": 30} for i, (t, n) in enumerate([("a", 4), ("b", 6), ("c", 1)])],
        snapshots(spark, sf0001).schema,
    )
    got = refresh.refresh_catalog(base, feed, seen).orderBy("number").select("popularity", F.dayofmonth("popularity_at")).collect()
    assert [tuple(r) for r in got] == [(20, 5), (30, 6), (30, 1), (10, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_findings_match_sql_on_both_tables(spark, data_root, tmp_path, folder):
    d = os.path.join(data_root, folder)
    got = {(r.analysis, r.subject): (r.verdict_before, r.verdict_after, r.changed) for r in jobs.findings_after_refresh(spark, d).collect()}
    pq.write_table(jobs.catalog_refresh(spark, d).drop("popularity_at").toArrow(), tmp_path / "track_listings.parquet")
    before, after = ({(a, s): v for a, s, v in duckdb_rows(str(x), refresh.VERDICTS_SQL)} for x in (d, tmp_path))
    want = {k: (before.get(k), after.get(k), before.get(k) != after.get(k)) for k in before | after}
    assert got == want


def test_no_feeds_change_no_verdict(spark, sf001):
    tracks = listings(spark, sf001)
    same = refresh.refresh_catalog(tracks, changes(spark, sf001).limit(0), snapshots(spark, sf001).limit(0))
    assert refresh.compare_verdicts(tracks, same).where("changed").isEmpty()


def test_late_observation_changes_no_earlier_chart(spark, sf001):
    snaps, tracks = snapshots(spark, sf001), listings(spark, sf001)
    top = snaps.where("track_id IS NOT NULL AND market IS NOT NULL").first()
    late = spark.createDataFrame(
        [top.asDict() | {"snapshot_id": 10**15, "observed_at": dt.datetime(2026, 4, 15), "play_count": 10**6}], snaps.schema
    )
    before, after = (set(weekly_charts(x, tracks).collect()) for x in (snaps, snaps.unionByName(late)))
    first = min(after ^ before, key=lambda r: (r.week_start, r.position if r in after else 101))
    assert (first.week_start, first.position, first.track_id) == (dt.date(2026, 4, 13), 1, top.track_id)
