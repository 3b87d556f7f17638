"""Streaming jobs: final results equal the batch answer, across stops and restarts."""

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq

from cadence.operators import snapshots as S
from cadence.plans import streaming as jobs
from cadence.sources import feed as FD
from cadence.sources.tables import feed, listings, snapshots
from cadence.streaming import feed as FS
from cadence.streaming import snapshots as SS
from tests.compare import assert_same_rows, duckdb_rows


def _landing(table_path, parts, with_copies=False):
    """Split a stored table into ``parts`` landing files in stored order."""
    folder = tempfile.mkdtemp(prefix="landing-")
    t = pq.read_table(table_path)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = t.slice(i * step, step)
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    if with_copies:
        # A later file redelivers rows of the first one.
        p = os.path.join(folder, f"part-{parts:03d}.parquet")
        pq.write_table(t.slice(0, min(50, t.num_rows)), p)
        paths.append(p)
    return folder, paths


def _staged(paths, upto):
    """A landing folder holding the first ``upto`` files (more arrive later)."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    for p in paths[:upto]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def _add(folder, paths, upto):
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_snapshot_ingest_survives_restart(spark, sf001):
    _, paths = _landing(os.path.join(sf001, "popularity_snapshots.parquet"), 4, with_copies=True)
    out = tempfile.mkdtemp(prefix="ingest-")
    src = _staged(paths, 2)
    SS.ingest_snapshots(spark, src, f"{out}/table", f"{out}/ckpt", max_files_per_trigger=1)
    _add(src, paths, len(paths))  # the job was stopped; the rest arrives, then it restarts
    got = SS.ingest_snapshots(spark, src, f"{out}/table", f"{out}/ckpt", max_files_per_trigger=1)
    want = S.dedup(snapshots(spark, sf001))
    assert got.count() == want.count() == got.select("snapshot_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_latest_per_track_market_matches_sql(spark, sf001):
    _, paths = _landing(os.path.join(sf001, "popularity_snapshots.parquet"), 3, with_copies=True)
    out = tempfile.mkdtemp(prefix="latest-")
    src = _staged(paths, 1)
    SS.latest_popularity_per_track_market(spark, src, f"{out}/log", f"{out}/ckpt", max_files_per_trigger=1)
    _add(src, paths, len(paths))
    got = SS.latest_popularity_per_track_market(spark, src, f"{out}/log", f"{out}/ckpt", max_files_per_trigger=1)
    want = duckdb_rows(sf001, SS.LATEST_POPULARITY_PER_TRACK_MARKET_SQL)
    assert_same_rows(got.select("track_id", "market", "popularity", "observed_at", "observations").collect(), want)


def test_hourly_windows_match_sql(spark, sf001):
    _, paths = _landing(os.path.join(sf001, "popularity_snapshots.parquet"), 3, with_copies=True)
    out = tempfile.mkdtemp(prefix="hourly-")
    got = SS.hourly_track_popularity(spark, os.path.dirname(paths[0]), f"{out}/log", f"{out}/ckpt",
                                     max_files_per_trigger=1)
    want = duckdb_rows(sf001, SS.HOURLY_TRACK_POPULARITY_SQL)
    assert_same_rows(got.collect(), want)


def test_feed_ingest_exactly_once(spark, sf001):
    _, paths = _landing(os.path.join(sf001, "listing_feed.parquet"), 3)
    out = tempfile.mkdtemp(prefix="feed-")
    src = _staged(paths, 1)
    args = (f"{out}/typed", f"{out}/quarantine", f"{out}/done", f"{out}/ckpt")
    FS.ingest_feed(spark, src, *args, max_files_per_trigger=1)
    _add(src, paths, len(paths))
    got = FS.ingest_feed(spark, src, *args, max_files_per_trigger=1)
    want = FD.typed_load(feed(spark, sf001))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    done = spark.read.parquet(f"{out}/done")
    assert done.select("source_file").distinct().count() == feed(spark, sf001).select("source_file").distinct().count()


def test_genre_daily_plays_matches_sql(spark, sf001):
    _, paths = _landing(os.path.join(sf001, "popularity_snapshots.parquet"), 3, with_copies=True)
    out = tempfile.mkdtemp(prefix="genre-")
    src = _staged(paths, 1)
    genres = S.track_genres(listings(spark, sf001))
    SS.genre_daily_plays(spark, src, genres, f"{out}/log", f"{out}/ckpt", max_files_per_trigger=1)
    _add(src, paths, len(paths))
    got = SS.genre_daily_plays(spark, src, genres, f"{out}/log", f"{out}/ckpt", max_files_per_trigger=1)
    assert_same_rows(got.collect(), duckdb_rows(sf001, S.GENRE_DAILY_PLAYS_SQL))


def test_genre_daily_plays_counts_very_late_rows_once(spark):
    """Rows made up for the test: one arrives a month after newer ones, and again as a copy."""
    out = tempfile.mkdtemp(prefix="late-")
    columns = "snapshot_id bigint, track_id string, market string, observed_at timestamp, ingested_at timestamp, popularity int, play_count bigint"
    row = lambda i, day: (i, "t", "SE", datetime(2026, *day), datetime(2026, 5, 2), 10, 5)
    genres = spark.createDataFrame([("t", "folk")], "track_id string, track_genre string")
    for rows in ([row(1, (5, 1))], [row(2, (4, 1))], [row(2, (4, 1)), row(1, (5, 1))]):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{out}/source")
        got = SS.genre_daily_plays(spark, f"{out}/source", genres, f"{out}/log", f"{out}/ckpt")
    assert sorted((str(r["day"]), r["snapshots"], r["total_plays"]) for r in got.collect()) == [("2026-04-01", 1, 5), ("2026-05-01", 1, 5)]


def test_final_windows_are_written_once_and_never_change(spark, sf001):
    _, paths = _landing(os.path.join(sf001, "popularity_snapshots.parquet"), 4, with_copies=True)
    out, final, still_open = tempfile.mkdtemp(prefix="hourly-"), {}, []
    src = _staged(paths, 1)
    for upto in range(1, len(paths) + 1):
        _add(src, paths, upto)
        got = SS.hourly_track_popularity(spark, src, f"{out}/windows", f"{out}/ckpt")
        now = {(r["track_id"], r["window_start"]): tuple(r) for r in spark.read.parquet(f"{out}/windows/final").drop("batch_id").collect()}
        assert final.items() <= now.items() and (upto > 4 or len(now) > len(final))
        assert len(now) == spark.read.parquet(f"{out}/windows/final").count()
        still_open.append(got.count() - len(now))
        final = now
    assert min(still_open) >= 0 < max(still_open)
    assert_same_rows(got.collect(), duckdb_rows(sf001, SS.HOURLY_TRACK_POPULARITY_SQL))


def test_jobs_resume_when_called_again(spark, sf001):
    """Each registered stream reads only files that arrived since its last call."""
    folder = tempfile.mkdtemp(prefix="tables-")
    _, paths = _landing(os.path.join(sf001, "popularity_snapshots.parquet"), 2)
    os.symlink(os.path.join(sf001, "track_listings.parquet"), f"{folder}/track_listings.parquet")
    os.mkdir(f"{folder}/popularity_snapshots.parquet")
    cases = [
        (jobs.snapshot_stream_ingest, S.SNAPSHOT_DEDUP_SQL), (jobs.hourly_track_popularity, SS.HOURLY_TRACK_POPULARITY_SQL),
        (jobs.latest_popularity_per_track_market, SS.LATEST_POPULARITY_PER_TRACK_MARKET_SQL), (jobs.genre_daily_plays, S.GENRE_DAILY_PLAYS_SQL),
    ]
    for upto in (1, 2):
        _add(f"{folder}/popularity_snapshots.parquet", paths, upto)
        results = [job(spark, folder).collect() for job, _ in cases]
    again = [sorted(map(str, job(spark, folder).collect())) for job, _ in cases]
    for (_, sql), rows, repeated in zip(cases, results, again):
        assert_same_rows(rows, duckdb_rows(sf001, sql))
        assert sorted(map(str, rows)) == repeated


def test_update_log_is_compacted(spark, monkeypatch):
    monkeypatch.setattr(SS, "COMPACT_EVERY", 2)
    table = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    write = SS._upsert_log(spark, table, ["k"])
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        write(spark.createDataFrame(rows, "k string, v int"), batch_id)
    assert os.path.exists(f"{table}_compacted/batch_id=1")
    assert sorted(map(tuple, SS.latest_by_key(spark, table, ["k"]).collect())) == [("a", 2), ("b", 1), ("c", 3)]


def test_deliveries_are_taken_in_order_and_once(spark, sf001):
    folder, raw = tempfile.mkdtemp(prefix="deliveries-"), feed(spark, sf001)
    files = [r["source_file"] for r in raw.groupBy("source_file").agg({"received_at": "min"}).orderBy("min(received_at)", "source_file").collect()]
    FS.ingest_deliveries(raw.where(raw.source_file.isin(files[:1])), folder, max_records=1)
    # A batch that stopped before its files were listed leaves rows behind.
    FD.parse_records(raw.limit(5)).select(*FS.TYPED_COLUMNS).write.parquet(f"{folder}/typed/batch_id=1")
    got = FS.ingest_deliveries(raw, folder, max_records=1)
    want = FD.typed_load(raw).select(*got.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    done = spark.read.parquet(f"{folder}/done_files").orderBy("batch_id", "received_at", "source_file").collect()
    assert [r["source_file"] for r in done] == files and len({r["batch_id"] for r in done}) > 1
    assert FS.ingest_deliveries(raw, folder).count() == want.count()
