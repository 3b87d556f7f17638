"""Pseudo-likelihood of documents under a bidirectional window network.

Every word is masked in turn and predicted from the two words on either side.
The network predicts the word's class: frequent words are classes of their own,
the others share classes.  Within its class a word has its share of the
corpus's counts.  A document's score is the sum of the log probabilities of all
its words.

Word counts cover the whole corpus.  Those of the most frequent words are sent
to every task; the full table stays in Spark and is joined with the rarer words
of the texts.  Training is spread over the data: each task trains a copy of the
network in numpy on its own windows, and the copies' parameters are averaged
after every round.  The rounds take turns, so every window is used once.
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
from cadence.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Classes of frequent words, and classes shared by the others.
FREQUENT, SHARED = 191, 64
CLASSES = 1 + FREQUENT + SHARED  # class 0 stands beyond a text's ends
#: Words whose counts every task holds; those of rarer ones are joined.
VOCABULARY = 1 << 16
AROUND = (-2, -1, 1, 2)
HIDDEN = 32


class MaskedModel(NamedTuple):
    """Frequent words (sorted keys) with class and log share of it, log total count per class, the network, and all words' counts.

    The network's rows: inputs by position and class, then output weights by
    class, each followed by that class's output bias.
    """

    keys: np.ndarray
    classes: np.ndarray
    log_share: np.ndarray
    log_size: np.ndarray
    rows: np.ndarray
    counts: DataFrame | None = None  # stays with the driver


def _shared_class(keys: np.ndarray) -> np.ndarray:
    return 1 + FREQUENT + (keys % np.uint64(SHARED)).astype(np.int64)


def _classes(model: MaskedModel, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each word, its log share of the class, and whether it is rare: then the share lacks the word's log count."""
    own, rare = _shared_class(keys), np.ones(len(keys), bool)
    share = -model.log_size[own]
    if len(model.keys):
        at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
        rare = model.keys[at] != keys
        own, share = np.where(rare, own, model.classes[at]), np.where(rare, share, model.log_share[at])
    return own, share, rare


def _contexts(classes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Classes around every word, one column per position; 0 beyond its text."""
    found = np.zeros((len(classes), len(AROUND)), np.int64)
    for k, step in enumerate(AROUND):
        own = slice(max(-step, 0), max(len(classes) - max(step, 0), 0))
        near = slice(own.start + step, max(own.stop + step, 0))
        if own.start < own.stop:
            found[own, k] = np.where(row[near] == row[own], classes[near], 0)
    return found


def _hidden(rows: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Hidden values of each context, and a 1 that the output biases go with."""
    total = rows.take(context[:, 0], axis=0)
    for k in range(1, len(AROUND)):
        total += rows.take(k * CLASSES + context[:, k], axis=0)
    np.tanh(total, out=total)
    total[:, HIDDEN] = 1
    return total


def _space(batch: int) -> np.ndarray:
    """Room for the logits of a batch; fresh memory for each would cost more than the arithmetic."""
    return np.empty((batch, CLASSES), np.float32)


def _logits(rows: np.ndarray, hidden: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Logits of all classes, in ``space``, shifted where their exponentials could overflow."""
    out = rows[len(AROUND) * CLASSES :]
    logits = np.matmul(hidden, out.T, out=space[: len(hidden)])
    if np.abs(out).sum(axis=1).max() > 80:  # hidden values lie between -1 and 1
        logits -= logits.max(axis=1, keepdims=True)
    return logits


def _log_p(rows: np.ndarray, context: np.ndarray, target: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Log probability of each target class in its context."""
    logits = _logits(rows, _hidden(rows, context), space)
    own = logits[np.arange(len(target)), target]
    return own - np.log(np.exp(logits, out=logits).sum(axis=1))


def _train_step(rows: np.ndarray, memory: np.ndarray, context: np.ndarray, target: np.ndarray, rate: float, space: np.ndarray) -> None:
    """One Adagrad step on a batch of windows, in place."""
    hidden = _hidden(rows, context)
    error = _logits(rows, hidden, space)
    np.exp(error, out=error)
    total = error @ np.ones((CLASSES, 1), np.float32)
    error[np.arange(len(target)), target] -= total[:, 0]
    scale = 1 / (len(target) * total)  # of each window's errors; applied to the smaller factors below
    top = len(AROUND) * CLASSES
    grad = np.empty_like(rows)
    np.matmul(error.T, hidden * scale, out=grad[top:])
    back = ((error @ rows[top:]) * (scale * (1 - hidden**2))).ravel()  # 0 for the constant
    width = np.arange(HIDDEN + 1)
    for k in range(len(AROUND)):
        cell = context[:, k, None] * (HIDDEN + 1) + width
        grad[k * CLASSES : (k + 1) * CLASSES] = np.bincount(cell.ravel(), back, CLASSES * (HIDDEN + 1)).reshape(CLASSES, -1)
    memory += grad**2
    grad *= np.float32(rate)
    grad /= np.sqrt(memory + np.float32(1e-8))
    rows -= grad


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(key, n)``: how often each word occurs in all texts, words named by their 64-bit keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [tx.words(texts, lower=True).key for texts in tx.steps(batch.column(0))]
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
            yield pa.record_batch({"key": found.view(np.int64), "n": n})

    return docs.select(text).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _vocabulary(docs: DataFrame, text: str) -> MaskedModel:
    """Classes and shares of words, from their counts over all texts."""
    counts = cut_lineage(count_words(docs, text))
    top = counts.orderBy(F.col("n").desc(), "key").limit(VOCABULARY).toPandas()
    group = F.pmod("key", F.lit(SHARED))  # SHARED divides 2**64, so the sign does not matter
    groups = counts.groupBy(group.alias("g")).agg(F.sum("n").alias("n")).toPandas()
    keys, n = top["key"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(float)
    own = np.where(np.arange(len(keys)) < FREQUENT, 1 + np.arange(len(keys)), _shared_class(keys))
    size = np.ones(CLASSES)  # one more in shared classes, so that words never seen have a share
    size[1 + FREQUENT + groups["g"].to_numpy(int)] += groups["n"]
    size -= np.bincount(_shared_class(keys[:FREQUENT]), n[:FREQUENT], CLASSES)
    size[own[:FREQUENT]] = n[:FREQUENT]
    order = np.argsort(keys)
    start = np.random.default_rng(1).normal(0, 0.1, ((len(AROUND) + 1) * CLASSES, HIDDEN + 1)).astype(np.float32)
    return MaskedModel(keys[order], own[order], np.log(n / size[own])[order], np.log(size), start, counts)


def fit_masked(docs: DataFrame, text: str = "text", every: int = 2, batch: int = 512, rate: float = 0.1) -> MaskedModel:
    """Count all words, then train on all windows in ``every`` rounds of averaging, each on every ``every``-th window."""
    tx.bounded_batches(docs.sparkSession)
    model = _vocabulary(docs, text)
    names = [f"c{k}" for k in range(HIDDEN + 1)]

    schema = "row bigint, weight double, " + ", ".join(f"{c} double" for c in names)

    def trainer(model: MaskedModel, turn: int):
        shared = docs.sparkSession.sparkContext.broadcast(tuple(model)[:-1])

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = MaskedModel(*shared.value)
            rows, memory, space, trained = own.rows.copy(), np.full_like(own.rows, 1e-4), _space(batch), 0
            for data in batches:
                for texts in tx.steps(data.column(0)):
                    w = tx.words(texts, lower=True)
                    classes, _, _ = _classes(own, w.key)
                    around = _contexts(classes, w.row)
                    picked = np.random.default_rng(len(classes)).permutation(np.arange(turn % every, len(classes), every))
                    for k in range(0, len(picked), batch):
                        at = picked[k : k + batch]
                        _train_step(rows, memory, around[at], classes[at], rate, space)
                        trained += len(at)
            if trained:
                yield pa.record_batch({"row": np.arange(len(rows)), "weight": np.full(len(rows), float(trained)), **{c: rows[:, k].astype(float) * trained for k, c in enumerate(names)}})

        return train

    for turn in range(every):
        means = docs.select(text).mapInArrow(trainer(model, turn), schema).groupBy("row").agg(*[(F.sum(c) / F.sum("weight")).alias(c) for c in names])
        found = means.orderBy("row").toPandas()
        if len(found):
            model = model._replace(rows=found[names].to_numpy(np.float32))
    return model


def score_masked(docs: DataFrame, model: MaskedModel, text: str = "text") -> DataFrame:
    """Add ``log_likelihood``, the sum over all words of their log probability given both sides, and ``n_words``.

    NULL and wordless texts have 0 of both.  Existing columns of these names
    are replaced.
    """
    tx.bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model)[:-1])

    @F.arrow_udf("struct<total:double,words:bigint,rare:bigint>")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m, space = MaskedModel(*shared.value), _space(512)
        for column in columns:
            total, words, rares = [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for texts in tx.steps(column):
                w = tx.words(texts, lower=True)
                classes, log_p, rare = _classes(m, w.key)
                around = _contexts(classes, w.row)
                for k in range(0, len(classes), 512):
                    log_p[k : k + 512] += _log_p(m.rows, around[k : k + 512], classes[k : k + 512], space)
                total.append(np.bincount(w.row, log_p, len(texts)))
                words.append(np.bincount(w.row, minlength=len(texts)))
                rares.append(np.bincount(w.row[rare], minlength=len(texts)))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (total, words, rares)], ["total", "words", "rare"])

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = MaskedModel(*shared.value)
        for batch in batches:
            done = 0
            for texts in tx.steps(batch.column(0)):
                w = tx.words(texts, lower=True)
                rare = _classes(m, w.key)[2]
                yield pa.record_batch({"_text": batch.column(1).take(pa.array(w.row[rare] + done)), "key": w.key[rare].view(np.int64)})
                done += len(texts)

    # Equal texts share one digest: their mean is the same however many there are.
    digest = F.unhex(F.md5(F.col(text).cast("binary"))).alias("_text")
    rare = docs.select(F.col(text), digest).where(F.col(text).isNotNull()).mapInArrow(rare_words, "_text binary, key bigint")
    log_n = F.log(F.coalesce("n", F.lit(1)))
    means = rare.join(model.counts, "key", "left").groupBy("_text").agg(F.avg(log_n).alias("_mean"))
    found = docs.withColumns({"_score": score(F.col(text)), "_text": digest}).join(means, "_text", "left")
    total = F.col("_score.total") + F.col("_score.rare") * F.coalesce("_mean", F.lit(0.0))
    return found.withColumns({"log_likelihood": total, "n_words": F.col("_score.words")}).drop("_score", "_text", "_mean")
