"""Graph jobs against plain-Python union-find, linear-algebra PageRank and BFS."""

import os
from collections import defaultdict, deque

import numpy as np
import pyarrow.parquet as pq
import pytest

from cadence.operators import graph
from cadence.sources.tables import listings


def _credits(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "track_listings.parquet"), columns=["artists"]).to_pylist()
    out = []
    for r in rows:
        if r["artists"] is None:
            continue
        names = sorted({x for x in r["artists"].split(";") if x != ""})
        if names:
            out.append(names)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, _credits(d)


def test_components(spark, case):
    d, credits = case
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for names in credits:
        for n in names:
            find(n)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["artist"]: (r["component"], r["component_size"]) for r in graph.connected_components(listings(spark, d)).collect()}
    assert got == want


def test_pagerank(spark, case):
    d, credits = case
    w = defaultdict(int)
    for names in credits:
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                w[(a, b)] += 1
                w[(b, a)] += 1
    nodes = sorted({a for a, _ in w})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for (a, b), x in w.items():
        out[a] += x
    for (a, b), x in w.items():
        m[idx[b], idx[a]] = x / out[a]
    s = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r["artist"]: r["score"] for r in graph.pagerank(listings(spark, d)).collect()}
    assert set(got) == set(nodes)
    for name, i in idx.items():
        assert abs(got[name] - s[i]) <= 1e-8 * s[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_needs_few_steps(spark, data_root):
    context = spark.sparkContext
    context.setJobGroup("ranking", "count the jobs of a ranking")
    try:
        graph.pagerank(listings(spark, os.path.join(data_root, "sf0.001"))).collect()
        assert len(context.statusTracker().getJobIdsForGroup("ranking")) < 60
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_hops(spark, case):
    d, credits = case
    count = defaultdict(int)
    adj = defaultdict(set)
    for names in credits:
        for a in names:
            count[a] += 1
            adj[a].update(x for x in names if x != a)
    source = min(count, key=lambda a: (-count[a], a))
    dist = {source: 0}
    q = deque([source])
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    got = {r["artist"]: r["hops"] for r in graph.hops_from_top_artist(listings(spark, d)).collect()}
    assert got == dist
