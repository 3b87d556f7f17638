"""Collocations, whitening and set similarity against plain versions, over the stored tables and odd rows."""

import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cadence.llm import collocations, queries, similar_sets, whitening

DOCS = "doc_id long, text string, lang string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_collocations(rows, least=30, top=2000):
    """Every phrase counted in memory."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = lambda p: (p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1))
        absorbed = {q for p, a in found.items() for q in inner(p) if 100 * a >= 80 * f[q]}
        scored = []
        for p, a in found.items():
            if p not in absorbed:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_equal_plain_counts(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{d}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, queries.phrase_collocations(spark, d).collect())) == plain_collocations(docs)


def test_dealt_suffixes_are_smaller_than_their_texts(spark):
    rng = np.random.default_rng(5)
    rows = [(" ".join(f"word{k}" for k in np.minimum(rng.zipf(1.3, 400), 9000)), "en") for _ in range(500)]  # made up
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    dealt = collocations._deal(docs, [], [np.zeros(0, np.uint64)] * 2, 50, 4)
    size = dealt.selectExpr("sum(length(words) + length(suffix))").first()[0]
    assert size < sum(len(text) for text, _ in rows)


def test_collocations_of_odd_rows_with_small_groups(spark):
    texts = ["New York is big. new york, NEW YORK! in new york city", "a a a a a a", "", None, ".,;", "x\ty  x y\vx y", "é ü é ü", "word" * 500]
    rows = [(i, t, lang) for i, t in enumerate(texts * 3) for lang in ("en", None, "und", "")]
    docs = spark.createDataFrame(rows, DOCS)
    want = plain_collocations([("" if t is None else t, "und" if lang is None else lang or "") for _, t, lang in rows if lang != ""], least=2)
    got = collocations.mine_collocations(docs.where("lang IS NULL OR lang <> ''"), least=2)
    assert sorted(map(tuple, got.collect())) == want
    # A budget of one suffix extends every prefix as far as it goes.
    counts = [{(r["lang"], r["phrase"]): r["n"] for r in collocations.phrase_counts(docs, 2, budget=b)[0].collect()} for b in (1, 1000)]
    assert counts[0] == counts[1] and counts[0]["en", "new york"] == 12
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_whitening_equals_eigenvectors(spark, sf001):
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    x = np.floor(256 * np.array(list(vectors.values()), float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - sums / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    away = dict(zip(vectors, ((n * x - sums) ** 2).sum(1).tolist()))
    rows = queries.whitened_embeddings(spark, sf001).collect()
    got = np.zeros((len(x), 4))
    place = {v: i for i, v in enumerate(vectors)}
    for r in rows:
        got[place[r["vec_id"]], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == away[r["vec_id"]] and r["n"] == n and r["identity_error"] < 1e-9
        assert math.isclose(r["explained"], values[-r["component"]] / values.sum(), rel_tol=1e-9)
    assert len(rows) == 4 * len(x) and np.allclose(np.abs(got), np.abs(white), atol=1e-8)


def test_whitening_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [1.0, None, 0.0], [nan, 0.0, 0.0], [inf, 0.0, 0.0], [1.0, 2.0], [0.0, 0.0, 0.0], [0.5, 0.5, 0.0], [0.5, 0.5, 0.0], [-1.0, -1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    rows = whitening.whiten(table).collect()
    assert sorted(r["vec_id"] for r in rows) == [6, 7, 8, 9]  # all on one line, so there is one component
    assert {(r["component"], r["n"]) for r in rows} == {(1, 3)} and abs(rows[0]["explained"] - 1) < 1e-12
    assert whitening.whiten(table.where("vec_id IN (7, 8)")).count() == whitening.whiten(table.limit(0)).count() == 0


def test_cholesky_and_rotations_split_any_scatter():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (5, 5), (8, 3), (17, 16)):
        a = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-3, 3, rank)
        axes = whitening.orthogonal_columns(whitening.pivoted_cholesky(a @ a.T))
        assert axes.shape == (size, rank) and np.allclose(axes @ axes.T, a @ a.T, rtol=1e-9)
        assert np.allclose(np.sort((axes**2).sum(0)), np.linalg.eigvalsh(a @ a.T)[-rank:], rtol=1e-6)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def plain_groups(rows):
    """Every pair of documents compared."""
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for (i, a), (j, b) in combinations(sets.items(), 2):
        if a and 85 * max(len(a), len(b)) <= 100 * min(len(a), len(b)) and 100 * len(a & b) >= 85 * len(a | b):
            parent[max(root(i), root(j))] = min(root(i), root(j))
    return sorted((i, len(s), root(i), root(i) == i) for i, s in sets.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_documents_equal_all_pairs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, queries.similar_documents(spark, d).collect())) == plain_groups(rows)


def test_crowded_nodes_and_blocks_lose_nothing(spark, monkeypatch):
    """Edited copies of one made-up text, with limits so small that nodes branch and families are cut."""
    monkeypatch.setattr(similar_sets, "LEAF", 8)
    monkeypatch.setattr(similar_sets, "BLOCK", 10_000)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "one two one two"), (7, "one two one two one")]
    for i in range(8, 150):
        words = list(base)
        for at in rng.integers(0, 120, rng.integers(0, 7)):
            words[at] = f"x{i}-{at}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_sets.similar_documents(docs).collect())) == plain_groups(rows)
    assert similar_sets.similar_documents(docs.limit(0)).count() == 0


def test_rows_without_ids_follow_their_copies(spark):
    rows = [(None, "a b c d"), (4, "A b  c d"), (9, "a b c d"), (None, "alone here now"), (None, None)]
    got = similar_sets.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 2, 4, False), (4, 2, 4, True), (9, 2, 4, False), (None, 1, None, False), (None, 0, None, False)], key=str)
