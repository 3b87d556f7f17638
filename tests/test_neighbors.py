"""Approximate neighbours against brute force: exact distances and recall of the true 10."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from cadence.operators import neighbors
from cadence.schema import UNIT_FEATURES
from cadence.sources.tables import listings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recall_and_distances(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(d, "track_listings.parquet"), columns=["number", "track_id", *UNIT_FEATURES]).to_pylist()
    best = {}
    for r in rows:
        if r["track_id"] is None:
            continue
        if r["track_id"] not in best or r["number"] < best[r["track_id"]]["number"]:
            best[r["track_id"]] = r
    reps = [r for r in best.values() if all(r[c] is not None for c in UNIT_FEATURES)]
    ids = np.array([r["track_id"] for r in reps])
    x = np.array([[float(np.float32(r[c])) for c in UNIT_FEATURES] for r in reps])
    pos = {t: i for i, t in enumerate(ids)}
    got = neighbors.audio_neighbors(listings(spark, d), k=10).collect()
    by_track = {}
    for r in got:
        by_track.setdefault(r["track_id"], []).append(r)
        i, j = pos[r["track_id"]], pos[r["neighbor_track_id"]]
        assert i != j
        assert abs(r["distance"] - float(np.linalg.norm(x[i] - x[j]))) < 1e-9
    assert set(by_track) == set(ids)
    recalls = []
    for t, found in by_track.items():
        i = pos[t]
        dist = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        dist[i] = np.inf
        tenth = np.sort(dist)[9]
        truth = set(np.nonzero(dist < tenth - 1e-12)[0])
        ties = set(np.nonzero(np.abs(dist - tenth) <= 1e-12)[0])
        hit = {pos[f["neighbor_track_id"]] for f in found}
        need = 10 - len(truth)
        recalls.append((len(hit & truth) + min(need, len(hit & ties))) / 10)
        assert [f["rank"] for f in sorted(found, key=lambda f: f["rank"])] == list(range(1, len(found) + 1))
    assert np.mean(recalls) >= 0.9, np.mean(recalls)


def test_only_tracks_are_shuffled(spark, sf0001):
    """Once to find each track's listing and once to its regions; candidates stay in their task."""
    plan = neighbors.audio_neighbors(listings(spark, sf0001))._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert plan.count("Exchange ") == 2


def test_splits_between_regions_keep_neighbours(spark, sf001, monkeypatch):
    monkeypatch.setattr(neighbors, "REGION", 1_000)
    found = neighbors.audio_neighbors(listings(spark, sf001)).collect()
    monkeypatch.undo()
    best = {(r["track_id"], r["rank"]): r["distance"] for r in neighbors.audio_neighbors(listings(spark, sf001)).collect()}
    assert {(r["track_id"], r["rank"]) for r in found} == set(best)
    assert np.mean([r["distance"] <= best[r["track_id"], r["rank"]] + 1e-12 for r in found]) > 0.8
