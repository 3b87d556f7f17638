"""Jobs that publish tables or reports: round trips, reruns and resumption."""

import os
import tempfile

from pyspark.sql import functions as F

from cadence.operators import snapshots as S
from cadence.plans import changes as CJ
from cadence.plans import models as MJ
from cadence.plans import suite
from cadence.sources.tables import listings
from tests.compare import assert_same_rows, duckdb_rows


def test_genre_partitioned_round_trip(spark, data_root):
    d = os.path.join(data_root, "odd")
    src = listings(spark, d)
    path = os.path.join(tempfile.mkdtemp(prefix="by-genre-"), "table")
    back = suite.write_by_genre(src, path)
    assert back.schema == src.schema or [f.name for f in back.schema] == src.columns
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert back.where(F.col("track_genre").isNull()).count() == src.where(F.col("track_genre").isNull()).count()
    again = suite.write_by_genre(src, path)  # replaces the first copy
    assert again.count() == src.count()
    assert again.exceptAll(src).count() == 0


def test_suite_resumes(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="suite-"), "results")
    first = {r["output"]: r["rows"] for r in suite.run_suite(spark, listings(spark, d), out).collect()}
    assert len(first) == 9 and first["column_profiles"] == 20 and first["cohort_comparison"] == 1
    marker = os.path.join(out, "top_collaborations", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    second = {r["output"]: r["rows"] for r in suite.run_suite(spark, listings(spark, d), out).collect()}
    assert second == first
    assert os.path.getmtime(marker) == stamp  # finished outputs are not redone


def test_suite_finishes_after_interrupted_write(spark, data_root):
    tracks = listings(spark, os.path.join(data_root, "sf0.001"))
    out = os.path.join(tempfile.mkdtemp(prefix="suite-"), "results")
    os.makedirs(os.path.join(out, "consistent_artists"))  # left without its marker
    rows = {r["output"]: r["path"] for r in suite.run_suite(spark, tracks, out).collect()}
    assert len(rows) == 9 and rows["consistent_artists"].endswith("consistent_artists-retry1")


def test_inputs_get_their_own_results(spark, data_root):
    a, b = (suite.input_version(listings(spark, os.path.join(data_root, d))) for d in ("sf0.001", "sf0.01"))
    assert a != b and a == suite.input_version(listings(spark, os.path.join(data_root, "sf0.001")))


def test_empty_genre_survives_partitioning(spark, data_root):
    one = listings(spark, os.path.join(data_root, "sf0.001")).limit(1)
    path = os.path.join(tempfile.mkdtemp(prefix="by-genre-"), "table")
    back = suite.write_by_genre(one.withColumn("track_genre", F.lit("")), path)
    assert [r["track_genre"] for r in back.collect()] == [""]


def test_merge_republish_is_stable(spark, sf001):
    a = CJ.catalog_merge_changes(spark, sf001)
    rows_a = a.collect()
    b = CJ.catalog_merge_changes(spark, sf001)
    assert sorted(rows_a) == sorted(b.collect())


def test_latest_popularity_upsert_matches_sql(spark, sf001):
    got = CJ.latest_popularity_upsert(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, S.LATEST_POPULARITY_UPSERT_SQL))


def test_scoring_and_clusters(spark, sf001):
    scored = MJ.popularity_prediction_scoring(spark, sf001)
    assert scored.count() == listings(spark, sf001).count()
    assert scored.where(F.col("predicted_popularity").isNull()).count() == 0
    clusters = MJ.track_feature_clusters(spark, sf001)
    assert clusters.select("track_id").distinct().count() == clusters.count()
    assert clusters.select("cluster").distinct().count() == 8
