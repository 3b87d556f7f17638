"""Document quality learnt without labels, from overlapping heuristics.

Each heuristic votes good or bad on the texts it has an opinion on.  How often
the votes agree over the whole corpus reveals how accurate each heuristic is:
expectation-maximisation alternates between estimating the quality behind each
pattern of votes and the accuracy of each voter.  The resulting probabilities
then train a linear scorer over hashed character n-grams, which also judges
texts the heuristics say little about.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.llm.linear import fit_logistic, sigmoid
from cadence.llm.quality_rules import text_statistics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 14
SIZE = 3


def votes(text: str | Column = "text") -> Column:
    """The heuristics' votes as a string, one character each: ``+`` good, ``-`` bad, ``.`` no opinion.

    Needs the ``stats`` column of :func:`cadence.llm.quality_rules.text_statistics`.
    """
    words = F.greatest(F.col("stats.n_words"), F.lit(1))
    length = F.col("stats.word_chars") / words
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    exclaimed = (F.length(body) - F.length(F.replace(body, F.lit("!")))) / words
    stops = (F.length(body) - F.length(F.replace(body, F.lit(".")))) / words
    mark_runs = F.regexp_count(body, F.lit(r"([^\s\p{L}\p{N}.])\1\1"))  # the same mark three times, as in ***
    bare_marks = F.regexp_count(body, F.lit(r"(^|\s)[^\s\p{L}\p{N}]+(?=\s|$)"))  # words without a letter or digit
    never = F.lit(False)
    opinions = [  # (good, bad)
        (F.col("stats.n_words") >= 100, F.col("stats.n_words") < 15),
        (F.col("stats.n_symbols") == 0, F.col("stats.n_symbols") > 0.2 * words),
        (F.col("stats.n_repeat_words") <= 0.1 * words, F.col("stats.n_repeat_words") > 0.5 * words),
        (never, F.col("stats.n_dup_lines") >= 4),
        (length.between(3.5, 10), (length < 2) | (length > 20)),
        (never, exclaimed > 0.2),
        (stops.between(0.02, 0.3), never),
        (mark_runs == 0, mark_runs > 0.1 * words),
        (bare_marks <= 0.05 * words, bare_marks > 0.2 * words),
    ]
    return F.concat(*[F.when(bad, "-").when(good, "+").otherwise(".") for good, bad in opinions])


def estimate_quality(patterns: list[str], counts: np.ndarray) -> np.ndarray:
    """Probability of good quality behind each pattern of votes, by expectation-maximisation.

    Each voter has its own rates of good votes, bad votes and abstentions on
    good and on bad texts.  The start counts a text with any bad vote as likely
    bad, which fixes which of the two classes is the good one.
    """
    vote = np.array([["+-.".index(v) for v in pattern] for pattern in patterns])
    good = np.where((vote == 1).any(axis=1), 0.1, 0.9)
    for _ in range(200):
        log_odds = np.full(len(vote), np.log((counts @ good + 1) / (counts @ (1 - good) + 1)))
        for voter in vote.T:
            given = [np.bincount(voter, counts * side, 3) + 0.1 for side in (good, 1 - good)]
            log_odds += np.log((given[0] / given[0].sum()) / (given[1] / given[1].sum()))[voter]
        new = sigmoid(log_odds)
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


class QualityModel(NamedTuple):
    """Probability of good quality by vote pattern, and weights and intercept of the scorer."""

    patterns: dict[str, float]
    weights: np.ndarray
    bias: float


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct n-gram buckets of each text with the root of their share: (texts, rows, buckets, values)."""
    for texts in tx.steps(column):
        bucket, row = tx.char_ngrams(tx.code_points(texts), SIZE, BITS)
        pairs, times = np.unique((row.astype(np.int64) << BITS) + bucket, return_counts=True)
        row = pairs >> BITS
        yield len(texts), row, pairs & ((1 << BITS) - 1), np.sqrt(times / np.bincount(row, times)[row])


def fit_quality(docs: DataFrame, text: str = "text", sample_per_side: int = 3000) -> QualityModel:
    """Learn voter accuracies from all texts, and the scorer from about ``sample_per_side`` random good and bad ones."""
    tx.bounded_batches(docs.sparkSession)
    voted = text_statistics(docs.select(F.col(text).alias("text")), "text").select("text", votes().alias("votes"))
    found = voted.groupBy("votes").count().orderBy("votes").collect()  # at most 3 to the number of voters
    if not found:
        return QualityModel({}, np.zeros(1 << BITS), 0.0)
    counts = np.array([r["count"] for r in found], float)
    good = estimate_quality([r["votes"] for r in found], counts)
    patterns = {r["votes"]: float(p) for r, p in zip(found, good, strict=True)}
    rates = [min(1.0, sample_per_side / max(counts @ side, 1)) for side in (good < 0.5, good >= 0.5)]

    def design(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target, done = np.array([patterns[v] for v in batch.column(1).to_pylist()]), 0
            for n, row, bucket, value in _features(batch.column(0)):
                ends = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (bucket, value)]
                yield pa.record_batch({"target": target[done : done + n], "at": lists[0], "value": lists[1]})
                done += n

    chosen = voted.sampleBy("votes", {v: rates[p >= 0.5] for v, p in patterns.items()}, seed=3)
    sample = chosen.mapInArrow(design, "target double, at array<bigint>, value array<double>").toArrow()
    lists = sample["at"].combine_chunks()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    values = sample["value"].combine_chunks().flatten().to_numpy()
    return QualityModel(patterns, *fit_logistic(rows, lists.flatten().to_numpy(), values, sample["target"].to_numpy(), 1 << BITS))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is of good quality, and ``kept`` from 0.5 on.

    NULL texts are scored as empty ones.  Existing columns of these names are
    replaced.
    """
    tx.bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value
        for column in columns:
            parts = [np.zeros(0)]
            for n, row, bucket, value in _features(column):
                parts.append(sigmoid(np.bincount(row, weights[bucket] * value, n) + bias))
            yield pa.array(np.concatenate(parts))

    return docs.withColumn("score", score(F.col(text))).withColumn("kept", F.col("score") >= 0.5)
