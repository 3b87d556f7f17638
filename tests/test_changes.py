"""Change-feed jobs against a sequential, row-by-row replay in plain Python."""

import os

import pyarrow.parquet as pq
import pytest

from cadence.operators import changes as CH
from cadence.schema import VALUE_COLUMNS
from cadence.sources.tables import changes, listings


def _rows(path):
    return pq.read_table(path).to_pylist()


def _replay(data_dir):
    base = {r["number"]: tuple(r[c] for c in VALUE_COLUMNS) for r in _rows(os.path.join(data_dir, "track_listings.parquet"))}
    feed = sorted(_rows(os.path.join(data_dir, "listing_changes.parquet")), key=lambda r: (r["changed_at"], r["change_id"]))
    state = dict(base)
    versions = {n: [[0, None, None, v]] for n, v in base.items()}
    counters = {n: 0 for n in base}
    exists_before = {}
    for ch in feed:
        n, op, t = ch["number"], ch["op"], ch["changed_at"]
        vals = tuple(ch[c] for c in VALUE_COLUMNS)
        before = state.get(n)
        exists_before[ch["change_id"]] = before is not None
        if op == "insert":
            after = vals
        elif op == "update":
            after = None if before is None else tuple(v if v is not None else b for v, b in zip(vals, before))
        else:
            after = None
        if after is None:
            state.pop(n, None)
        else:
            state[n] = after
        if before is not None and after != before:
            versions[n][-1][2] = t  # ends the open version
        if after is not None and after != before:
            counters[n] = counters.get(n, 0) + 1
            versions.setdefault(n, []).append([counters[n], t, None, after])
    return state, versions, exists_before, feed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_replay(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want, _, _, _ = _replay(d)
    got = CH.merge_changes(listings(spark, d), changes(spark, d)).collect()
    got = {r["number"]: tuple(r[c] for c in VALUE_COLUMNS) for r in got}
    assert got.keys() == want.keys()
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_replay(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    _, versions, _, _ = _replay(d)
    want = {(n, v[0]): (v[1], v[2], v[3]) for n, vs in versions.items() for v in vs}
    got = CH.version_history(listings(spark, d), changes(spark, d)).collect()
    got_map = {(r["number"], r["version"]): (r["valid_from"], r["valid_to"], tuple(r[c] for c in VALUE_COLUMNS))
               for r in got}
    assert len(got) == len(got_map)
    assert set(got_map) == set(want)
    for k, (vf, vt, vals) in want.items():
        g = got_map[k]
        strip = lambda x: None if x is None else x.replace(tzinfo=None)
        assert (strip(g[0]), strip(g[1])) == (strip(vf), strip(vt)), k
        assert g[2] == vals, k
    for r in got:
        assert r["is_current"] == (r["valid_to"] is None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_anomalies_match_replay(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    _, _, exists_before, feed = _replay(d)
    by_arrival = sorted(feed, key=lambda r: r["change_id"])
    want = {}
    for i, ch in enumerate(by_arrival):
        labels = set()
        key = (ch["number"], ch["op"], ch["changed_at"], tuple(ch[c] for c in VALUE_COLUMNS))
        for other in by_arrival:
            if other["number"] != ch["number"] or other["change_id"] == ch["change_id"]:
                continue
            okey = (other["number"], other["op"], other["changed_at"], tuple(other[c] for c in VALUE_COLUMNS))
            if other["change_id"] < ch["change_id"] and okey == key:
                labels.add("replay")
            if other["changed_at"] == ch["changed_at"] and okey[1:] != key[1:] and okey[3:] + okey[1:2] != key[3:] + key[1:2]:
                labels.add("tie")
            if other["change_id"] < ch["change_id"] and other["changed_at"] > ch["changed_at"]:
                labels.add("late_arrival")
        ex = exists_before[ch["change_id"]]
        if ch["op"] == "insert" and ex:
            labels.add("insert_existing")
        if ch["op"] == "update" and not ex:
            labels.add("update_missing")
        if ch["op"] == "delete" and not ex:
            labels.add("delete_missing")
        if labels:
            want[ch["change_id"]] = sorted(labels)
    got = {r["change_id"]: list(r["anomalies"]) for r in CH.feed_anomalies(listings(spark, d), changes(spark, d)).collect()}
    assert got == want
