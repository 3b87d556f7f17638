"""Physical plan shapes: single scans, no Python or Cartesian steps, limits before shuffles."""

import pytest

from cadence.operators import catalog, cohorts, snapshots
from cadence.plans import analyses as A
from cadence.sources.tables import listings
from cadence.sources.tables import snapshots as snapshot_table


def _plan(df) -> str:
    df.collect()  # run this very plan, so the adaptive one is final
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString()


def _final(plan: str) -> str:
    # Adaptive plans print the final plan first, then the initial one.
    return plan.split("+- == Initial Plan ==")[0]


def _scans(plan: str) -> int:
    return _final(plan).count("FileScan parquet")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _final(_plan(cohorts.consistent_artists(listings(spark, sf001))))
    assert "IsNotNull(artists)" in plan and "GreaterThan(popularity,0)" in plan
    assert "ReadSchema: struct<artists:string,popularity:int,track_genre:string>" in plan


@pytest.mark.parametrize("make", [
    lambda s, d: catalog.top_tracks_per_genre(listings(s, d)),
    lambda s, d: snapshots.market_daily_top_tracks(snapshot_table(s, d)),
    lambda s, d: snapshots.trending_tracks_daily(snapshot_table(s, d)),
])
def test_top_k_limits_before_shuffle(spark, sf001, make):
    plan = _plan(make(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan.split("WindowGroupLimit", 2)[1][:200] or \
        plan.count("WindowGroupLimit") >= 2, plan


def test_frequency_profile_scans_twice_at_most(spark, sf001):
    plan = _plan(A.string_column_frequencies(spark, sf001))
    assert _scans(plan) <= 2


def test_merge_reads_the_table_once(spark, sf001):
    from cadence.operators import changes as CH
    from cadence.sources.tables import changes as change_table

    plan = _final(_plan(CH.merge_changes(listings(spark, sf001), change_table(spark, sf001))))
    assert plan.count("track_listings.parquet") == 1


def test_asof_lookup_is_equi_join_and_window(spark, sf001):
    from cadence.sources.tables import changes as change_table

    df = snapshots.popularity_asof_changes(change_table(spark, sf001), listings(spark, sf001), snapshot_table(spark, sf001))
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Window" in plan


def test_asof_lookup_never_pairs_changes_with_observations(spark, sf001):
    from cadence.sources.tables import changes as change_table

    df = snapshots.popularity_asof_changes(change_table(spark, sf001), listings(spark, sf001), snapshot_table(spark, sf001))
    assert _final(_plan(df)).count("Join") == 1  # of changes and listings
