"""Toxicity scores from a character n-gram model scaled by naive Bayes ratios.

A text is the counts of its hashed character n-grams, damped by a logarithm.
Each n-gram carries the log ratio of its smoothed frequency in toxic and in
clean training texts, drawn towards zero where few texts speak for it, and a
logistic classifier learns how much weight each scaled n-gram deserves.  Every
n-gram counts, however rare.

The ratios count every labelled training text.  The classifier's weights are
fitted on a bounded random sample of them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.llm.linear import fit_logistic, sigmoid

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 18
SIZE = 5
#: A ratio is halved where the classes differ by as many standard errors as the root of this.
DOUBT = 16.0


class ToxicityModel(NamedTuple):
    """Weight of each n-gram bucket (ratio times learnt weight) and the intercept."""

    weights: np.ndarray
    bias: float


def _ngrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct n-gram buckets of each text: (texts, buckets, rows, damped counts)."""
    for texts in tx.steps(column):
        bucket, row = tx.char_ngrams(tx.letters(tx.code_points(texts)), SIZE, BITS)
        pairs, times = np.unique((row.astype(np.int64) << BITS) + bucket, return_counts=True)
        yield len(texts), pairs & ((1 << BITS) - 1), pairs >> BITS, np.log1p(times)


def fit_toxicity(
    train: DataFrame,
    text: str = "text",
    label: str = "toxic",
    sample_per_class: int = 2000,
) -> ToxicityModel:
    """Learn from rows with a label of 0 or 1; NULL texts count as empty, other labels are ignored.

    About ``sample_per_class`` random texts of each class fit the weights.
    With only one class present every score is that class's certainty, and
    without any labelled text every score is 0.
    """
    tx.bounded_batches(train.sparkSession)
    labelled = train.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("y")).where("y in (0, 1)")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros((2, 1 << BITS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            y, lo = batch.column(1).to_numpy(), 0
            for n, bucket, row, _ in _ngrams(batch.column(0)):
                own = y[lo : lo + n]
                texts += np.bincount(own, minlength=2)
                for k in (0, 1):
                    seen[k] += np.bincount(bucket[own[row] == k], minlength=1 << BITS)
                lo += n
        at = np.flatnonzero(seen.any(axis=0))
        yield pa.record_batch({"bucket": np.append(at, -1), "clean": np.append(seen[0, at], texts[0]), "toxic": np.append(seen[1, at], texts[1])})

    counts = labelled.mapInArrow(presence, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    texts = counts.loc[counts["bucket"] == -1, ["clean", "toxic"]].sum().to_numpy()
    if not texts.all():
        return ToxicityModel(np.zeros(1 << BITS), 30.0 if texts[1] else -30.0)
    counts = counts[counts["bucket"] >= 0]
    bucket, seen = counts["bucket"].to_numpy(), counts[["clean", "toxic"]].to_numpy(float)
    share = (seen + 1) / (texts + 2)
    pooled = (seen.sum(axis=1) + 1) / (texts.sum() + 2)
    gap = (share[:, 1] - share[:, 0]) ** 2 / (pooled * (1 - pooled) * (1 / texts).sum() + 1e-12)
    scale = np.zeros(1 << BITS)
    scale[bucket] = np.log(share[:, 1] / share[:, 0]) * gap / (gap + DOUBT)

    def design(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y, lo = batch.column(1).to_numpy(), 0
            for n, found, row, value in _ngrams(batch.column(0)):
                ends = np.searchsorted(row, np.arange(n + 1))
                ends = pa.array(ends, pa.int32())
                at = pa.ListArray.from_arrays(ends, pa.array(found, pa.int32()))
                yield pa.record_batch({"y": pa.array(y[lo : lo + n], pa.int32()), "at": at, "value": pa.ListArray.from_arrays(ends, pa.array(value, pa.float32()))})
                lo += n

    fractions = {k: min(1.0, sample_per_class / int(n)) for k, n in enumerate(texts)}
    sample = labelled.sampleBy("y", fractions, seed=5).mapInArrow(design, "y int, at array<int>, value array<float>").toArrow()
    lists = sample["at"].combine_chunks()
    rows = np.repeat(np.arange(len(lists), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    cols = lists.flatten().to_numpy()
    values = scale.astype(np.float32)[cols] * sample["value"].combine_chunks().flatten().to_numpy()
    w, bias = fit_logistic(rows, cols, values, sample["y"].to_numpy().astype(float), 1 << BITS, penalty=1e-3, batch=256)
    return ToxicityModel(w * scale, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5 on) to every row.

    NULL texts are scored as empty ones, which carry only the intercept.
    Existing columns of these names are replaced.
    """
    tx.bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value
        for column in columns:
            parts = [np.zeros(0)]
            for n, bucket, row, value in _ngrams(column):
                parts.append(sigmoid(np.bincount(row, weights[bucket] * value, n) + bias))
            yield pa.array(np.concatenate(parts))

    return docs.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
