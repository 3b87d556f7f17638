"""Sketches, sampling, learned models and normalisation-based matching."""

import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from cadence.operators import approx, catalog, learning
from cadence.schema import MODEL_NUMERIC_FEATURES
from cadence.sources.tables import listings


def _table(d, cols=None):
    return pq.read_table(os.path.join(d, "track_listings.parquet"), columns=cols).to_pylist()


def test_approx_distinct_within_bounds(spark, sf001):
    rows = _table(sf001)
    exact = defaultdict(lambda: [0, set(), set(), set()])
    for r in rows:
        e = exact[r["track_genre"]]
        e[0] += 1
        for i, c in enumerate(["track_id", "artists", "album_name"], 1):
            if r[c] is not None:
                e[i].add(r[c])
    got = approx.approx_distinct_by_genre(listings(spark, sf001)).collect()
    errors = []
    for g in got:
        e = exact[g["track_genre"]]
        assert g["listings"] == e[0]
        for i, c in enumerate(["tracks", "credits", "albums"], 1):
            n = len(e[i])
            if n == 0:
                assert g[c] == 0
            else:
                errors.append(abs(g[c] - n) / n)
    assert max(errors) <= 0.15
    assert sum(x <= 0.05 for x in errors) >= 0.95 * len(errors)


def test_quantiles_rank_error(spark, sf001):
    rows = _table(sf001, ["track_genre", "popularity", "tempo"])
    vals = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["track_genre"] is None:
            continue
        for c in ("popularity", "tempo"):
            if r[c] is not None:
                vals[r["track_genre"]][c].append(r[c])
    for g in approx.approx_quantiles_by_genre(listings(spark, sf001)).collect():
        for c in ("popularity", "tempo"):
            xs = sorted(vals[g["track_genre"]][c])
            n = len(xs)
            assert g[f"count_{c}"] == n
            for p in (0.1, 0.5, 0.9):
                q = g[f"{c}_p{int(p * 100)}"]
                positions = [i + 1 for i, x in enumerate(xs) if abs(x - q) < 1e-6]
                assert positions, (c, q)
                assert min(abs(r - p * n) for r in positions) <= 0.01 * n + 1


def test_frequent_artists_exact_counts(spark, sf001):
    occ = Counter(x for r in _table(sf001, ["artists"]) if r["artists"] is not None
                  for x in r["artists"].split(";") if x != "")
    total = sum(occ.values())
    got = {r["artist"]: r["occurrences"] for r in approx.frequent_artists(listings(spark, sf001)).collect()}
    assert got == {a: n for a, n in occ.items() if n >= 0.001 * total}


def test_stratified_sample_sizes(spark, data_root):
    d = os.path.join(data_root, "odd")
    sizes = Counter(r["track_genre"] for r in _table(d, ["track_genre"]) if r["track_genre"] is not None)
    got = approx.stratified_sample(listings(spark, d)).collect()
    assert len({r["number"] for r in got}) == len(got)
    assert Counter(r["track_genre"] for r in got) == {g: min(100, n) for g, n in sizes.items()}
    by_number = {r["number"]: r for r in _table(d)}
    for r in got:
        src = by_number[r["number"]]
        assert (src["track_genre"], src["track_id"], src["popularity"]) == (r["track_genre"], r["track_id"], r["popularity"])


def test_models_beat_baselines(spark, sf001):
    df = listings(spark, sf001)
    reg = learning.popularity_regression(df).first()
    assert reg["model_rmse"] < reg["baseline_rmse"]
    clf = learning.explicit_classifier(df).first()
    assert clf["test_auc"] >= 0.65
    gen = learning.genre_classifier(df).first()
    assert gen["accuracy"] > gen["majority_accuracy"]


def _norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_and_variants(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = _table(d, ["track_id", "track_name", "artists"])
    groups = defaultdict(set)
    variants = defaultdict(set)
    occurrences = Counter()
    for r in rows:
        if r["artists"] is not None:
            for raw in r["artists"].split(";"):
                n = _norm(raw)
                if n:
                    variants[n].add(raw)
                    occurrences[n] += 1
        if r["track_id"] is None or r["track_name"] is None or r["artists"] is None:
            continue
        t = _norm(r["track_name"])
        a = ";".join(sorted({_norm(x) for x in r["artists"].split(";")} - {""}))
        if t and a:
            groups[(t, a)].add(r["track_id"])
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r["norm_track_name"], r["norm_artists"]): list(r["track_ids"])
           for r in catalog.near_duplicate_tracks(listings(spark, d)).collect()}
    assert got == want
    want_v = {n: (sorted(v), occurrences[n]) for n, v in variants.items() if len(v) >= 2}
    got_v = {r["normalized_name"]: (list(r["variants"]), r["occurrences"])
             for r in catalog.artist_name_variants(listings(spark, d)).collect()}
    assert got_v == want_v


def test_explicit_model_keeps_genre_indicators_sparse(spark):
    genres = [f"genre {k:03d}" for k in range(200)]  # made-up labels: a full vector would hold an entry for each
    rows = [(g, k % 3 == 0, *[float(k + i) for i in range(len(MODEL_NUMERIC_FEATURES))]) for k, g in enumerate(genres)]
    df = spark.createDataFrame(rows, ["track_genre", "explicit", *MODEL_NUMERIC_FEATURES])
    train = learning._prepared(df, list(MODEL_NUMERIC_FEATURES)).withColumn("_label", F.col("explicit").cast("double"))
    held = learning.explicit_model().fit(train).transform(train).select("_features").collect()
    assert max(r["_features"].toArray().size for r in held) > 200
    assert all(isinstance(r["_features"], SparseVector) for r in held)
