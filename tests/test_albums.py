"""Albums that share a title, against a plain union-find."""

import os
from collections import defaultdict

import pytest

from cadence.operators.albums import album_identities
from cadence.sources.tables import listings


def by_union_find(rows):
    parent = {r["number"]: r["number"] for r in rows if r["album_name"] is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first, albums = {}, defaultdict(list)
    names = lambda r: {n for n in (r["artists"] or "").split(";") if n}
    for r in rows:
        if r["album_name"] is not None:
            for mark in [("name", n) for n in names(r)] + [("track", r["track_id"])] * (r["track_id"] is not None):
                other = first.setdefault((r["album_name"], mark), r["number"])
                a, b = root(other), root(r["number"])
                parent[max(a, b)] = min(a, b)
    for r in rows:
        if r["album_name"] is not None:
            albums[root(r["number"])].append(r)
    for number, own in albums.items():
        rated = [r["popularity"] for r in own if r["popularity"] is not None]
        yield (
            number, own[0]["album_name"], len(own), len({r["track_id"] for r in own} - {None}), len(set().union(*map(names, own))),
            sum(rated) / len(rated) if rated else None, sum(p > 80 for p in rated),
        )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_albums_equal_union_find(spark, data_root, folder):
    tracks = listings(spark, os.path.join(data_root, folder))
    got = sorted(tuple(r) for r in album_identities(tracks).collect())
    assert got == sorted(by_union_find(tracks.collect()))


def test_bare_listings_are_albums_of_their_own(spark):
    rows = [(1, "A", None, None, 10), (2, "A", None, ";", 20), (3, "A", "t", "x", None), (4, "A", "u", "y;x", 90), (5, "B", "t", "x", 5), (6, None, "t", "x", 5)]
    tracks = spark.createDataFrame(rows, "number long, album_name string, track_id string, artists string, popularity int")
    got = sorted(tuple(r) for r in album_identities(tracks).collect())
    assert got == [(1, "A", 1, 0, 0, 10.0, 0), (2, "A", 1, 0, 0, 20.0, 0), (3, "A", 2, 2, 2, 90.0, 1), (5, "B", 1, 1, 1, 5.0, 0)]
