"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector over hashed n-grams of its letters, scaled to length one.
Each language has a few centroids, found by clustering its training texts, so
that a language with several kinds of text is not forced through one mean.  A
text gets the language of the centroid with the largest cosine; a text farther
from that centroid than the cluster's own texts lie is flagged as rejected.

Document frequencies cover every training text.  Clustering uses a bounded
random sample of each language's texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import text as tx

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
BITS = 13
SIZES = (1, 2, 3)


class LanguageModel(NamedTuple):
    """Centroids (one row each), their languages, rejection distances, and n-gram weights."""

    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray
    idf: np.ndarray


def _counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashed n-gram counts, one row per text, a few hundred texts at a time."""
    for texts in tx.steps(column, max_rows=256):
        points = tx.letters(tx.code_points(texts))
        total = np.zeros(len(texts) << BITS, np.float32)
        for size in SIZES:
            bucket, row = tx.char_ngrams(points, size, BITS)
            total += np.bincount((row.astype(np.int64) << BITS) + bucket, minlength=len(total))
        yield total.reshape(len(texts), -1)


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = counts * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from farthest-first seeds: unit centroids and each vector's cluster."""
    seeds = [vectors.mean(axis=0)]
    for _ in range(k - 1):
        seeds.append(vectors[np.argmin(np.max(vectors @ np.stack(seeds).T, axis=1))])
    centroids = _unit(np.stack(seeds), np.float32(1))
    for _ in range(12):
        own = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.stack([vectors[own == j].sum(axis=0) if (own == j).any() else c for j, c in enumerate(centroids)])
        centroids = _unit(centroids, np.float32(1))
    return centroids, np.argmax(vectors @ centroids.T, axis=1)


def fit_languages(
    train: DataFrame,
    text: str = "text",
    lang: str = "lang",
    centroids_per_language: int = 3,
    sample_per_language: int = 300,
    slack: float = 1.5,
) -> LanguageModel:
    """Learn centroids from the rows of ``train`` whose text and language are not NULL.

    About ``sample_per_language`` random texts of each language are clustered.
    A cluster's rejection distance is ``slack`` times that of its farthest text
    but one in a hundred.  Without a single labelled text the model is empty
    and every text stays undetermined.
    """
    tx.bounded_batches(train.sparkSession)
    labelled = train.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel(np.zeros((0, 1 << BITS), np.float32), [], np.zeros(0), np.ones(1 << BITS, np.float32))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for counts in _counts(batch.column(0)):
                seen += (counts > 0).sum(axis=0)
        at = np.flatnonzero(seen)
        yield pa.record_batch({"bucket": at, "n": seen[at]})

    idf = np.full(1 << BITS, np.log(1 + sum(totals.values())) + 1, np.float32)
    for r in labelled.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        idf[r["bucket"]] = np.log((1 + sum(totals.values())) / (1 + r["n"])) + 1

    def centroids(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = np.concatenate([_unit(c, idf) for c in _counts(pa.array(frame["text"], pa.string()))])
        found, own = _cluster(vectors, min(centroids_per_language, len(vectors)))
        distance = 1 - np.einsum("ij,ij->i", vectors, found[own])
        rows = [(frame["lang"].iloc[0], c.astype("<f4").tobytes(), slack * float(np.quantile(distance[own == j], 0.99)) if (own == j).any() else 0.0) for j, c in enumerate(found)]
        return pd.DataFrame(rows, columns=["lang", "centroid", "radius"])

    sample = labelled.sampleBy("lang", {k: min(1.0, max(sample_per_language, 1) / n) for k, n in totals.items()}, seed=11)
    rows = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, radius double").orderBy("lang", "centroid").collect()
    vectors = np.stack([np.frombuffer(r["centroid"], "<f4") for r in rows]) if rows else np.zeros((0, 1 << BITS), np.float32)
    return LanguageModel(vectors, [r["lang"] for r in rows], np.array([r["radius"] for r in rows]), idf)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to every row.

    A text that is NULL or has no letter is ``und`` with score 0 and rejected.
    Any other text gets its nearest language, rejected or not.  Existing
    columns of these names are replaced.
    """
    tx.bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("struct<at int, score double>")
    def nearest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = LanguageModel(*shared.value)
        for column in columns:
            at, score = [np.zeros(0, np.int32)], [np.zeros(0)]
            for counts in _counts(column):
                cosine = _unit(counts, m.idf) @ m.centroids.T
                at.append(np.argmax(cosine, axis=1).astype(np.int32))
                score.append(np.clip(cosine.max(axis=1), 0, 1).astype(float))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(at)), pa.array(np.concatenate(score))], ["at", "score"])

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "rejected": F.lit(True)})
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    names, radii = F.array(*map(F.lit, model.languages)), F.array(*[F.lit(float(r)) for r in model.radii])
    found = docs.withColumns({"_readable": readable, "_nearest": nearest(F.col(text))})
    return found.withColumns({
        "lang_pred": F.when(F.col("_readable"), names[F.col("_nearest.at")]).otherwise(UNDETERMINED),
        "score": F.when(F.col("_readable"), F.col("_nearest.score")).otherwise(0.0),
        "rejected": ~F.col("_readable") | (1 - F.col("_nearest.score") > radii[F.col("_nearest.at")]),
    }).drop("_readable", "_nearest")
