"""Benchmark decontamination: n-gram seeds, then word alignment.

Every three-word n-gram of a test item is a seed, however common it is: in an
edited copy any of them may be the only one left.  Wherever a document holds a
seed, the item is aligned with the surrounding passage by Smith-Waterman over
words, so copies with replaced, added or missing words are scored as well as
exact ones.  Items too short for a seed count where they make up a whole line.

Test items are sent to the executors in blocks of bounded size; any number of
blocks is applied in one pass over the documents.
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

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED_WORDS = 3
ITEMS_PER_BLOCK = 20_000
#: Places of items in texts that are looked at together (a phrase may lie in many items).
PLACES = 1 << 18
MATCH, MISMATCH, GAP = 2, -1, -1


class Items(NamedTuple):
    """Words of a block of test items, their n-grams by key (item and position of each), and the items too short for one."""

    keys: np.ndarray
    starts: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray
    short: np.ndarray
    short_item: np.ndarray


def _short_runs(w: tx.Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and first words of those runs of words, beginning at ``starts``, that are shorter than a seed."""
    keys, firsts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in range(1, SEED_WORDS):
        first = starts[np.diff(starts, append=len(w.key)) == size]
        key, at = tx.windows(w, size)
        keys.append(key[np.searchsorted(at, first)])
        firsts.append(first)
    return np.concatenate(keys), np.concatenate(firsts)


def index_items(texts: list[str]) -> Items:
    """All n-grams of the items and all short items, sorted by key."""
    parts = list(tx.steps(pa.array(texts, pa.string()), max_rows=len(texts), max_bytes=1 << 62))
    w = tx.words(parts[0], lower=True)
    seeds, at = tx.windows(w, SEED_WORDS)
    starts = np.searchsorted(w.row, np.arange(len(texts) + 1))
    order = np.argsort(seeds, kind="stable")
    item = w.row[at][order]
    short, first = _short_runs(w, np.unique(starts[starts < len(w.key)]))
    by_key = np.argsort(short, kind="stable")
    return Items(w.key, starts, seeds[order], item, at[order] - starts[item], short[by_key], w.row[first][by_key])


def _short_lines(texts: tx.Texts, w: tx.Words, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, 1.0) of every short item that is a whole line of a text."""
    line = np.cumsum(texts.data == 10)[w.start]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (w.row[1:] != w.row[:-1])
    keys, first = _short_runs(w, np.flatnonzero(new))
    low = np.searchsorted(items.short, keys)
    times = np.searchsorted(items.short, keys, "right") - low
    pick = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return w.row[np.repeat(first, times)], items.short_item[pick], np.ones(len(pick))


def _hits(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Indices of ``keys`` that occur in the sorted ``seeds``."""
    if not len(seeds):
        return np.zeros(0, np.int64)
    table = np.zeros(1 << 16, bool)
    table[(seeds & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(table[(keys & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(seeds, keys[maybe]), len(seeds) - 1)
    return maybe[seeds[at] == keys[maybe]]


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of each row of word keys ``items`` within the same row of ``passages``; 0 pads both."""
    steps = np.arange(passages.shape[1] + 1, dtype=np.int32) * -GAP
    row = np.zeros((len(items), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for column in range(items.shape[1]):
        word = items[:, column : column + 1]
        new = np.zeros_like(row)
        same = (passages == word) & (word != 0)
        new[:, 1:] = np.maximum(row[:, :-1] + np.where(same, MATCH, MISMATCH), row[:, 1:] + GAP)
        new = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + steps, axis=1) - steps, 0)  # gaps along the passage
        best = np.maximum(best, new.max(axis=1))
        row = new
    return best


def _pad(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    at = starts[:, None] + np.arange(max(int((ends - starts).max()), 1))
    return np.where(at < ends[:, None], keys[np.minimum(at, len(keys) - 1)], np.uint64(0))


def _matches(texts: tx.Texts, items: Items, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, score) of every item that aligns with a passage of a text at ``least`` or better."""
    w = tx.words(texts, lower=True)
    keys, at = tx.windows(w, SEED_WORDS)
    hit = _hits(keys, items.seeds)
    low, high = np.searchsorted(items.seeds, keys[hit]), np.searchsorted(items.seeds, keys[hit], "right")
    part = np.cumsum(high - low) // PLACES
    cuts = np.flatnonzero(np.diff(part)) + 1
    found = [_aligned(w, items, *some, least) for some in zip(*(np.split(x, cuts) for x in (at[hit], low, high)), strict=True)]
    if len(items.short):
        found.append(_short_lines(texts, w, items))
    row, item, score = (np.concatenate(x) for x in zip(*found, strict=True))
    best = np.lexsort((-score, item, row))
    row, item, score = row[best], item[best], score[best]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
    return row[new], item[new], score[new]


def _aligned(w: tx.Words, items: Items, at: np.ndarray, low: np.ndarray, high: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, score) of good alignments around the words ``at``, which begin the seeds from ``low`` to ``high``."""
    times = high - low  # one seed may lie in several items
    pick = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    item = items.seed_item[pick]
    length = (items.starts[item + 1] - items.starts[item]).astype(np.int64)
    first = np.repeat(at, times) - items.seed_at[pick]  # where the item would begin
    row = w.row[np.repeat(at, times)]
    text_start, text_end = np.searchsorted(w.row, row), np.searchsorted(w.row, row, "right")
    spot = (first - text_start) // length
    _, one = np.unique(np.stack([row, item, spot], axis=1), axis=0, return_index=True)
    start = np.maximum(text_start + spot * length - length // 2, text_start)[one]
    end = np.minimum(text_start + (spot + 2) * length + length // 2 + 1, text_end)[one]
    row, item, length = row[one], item[one], length[one]
    score = np.zeros(len(one))
    order = np.argsort(length, kind="stable")
    for k in range(0, len(order), 256):
        some = order[k : k + 256]
        aligned = align(_pad(items.keys, items.starts[item[some]], items.starts[item[some] + 1]), _pad(w.key, start[some], end[some]))
        score[some] = aligned / (MATCH * length[some])
    good = score >= least
    return row[good], item[good], score[good]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.5, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add ``leaks``: (item_id, score) of each test item that a document contains, exactly or edited.

    The score is the best alignment's share of the score of an exact copy.
    An edited copy is found if three of its words in a row are unchanged.
    Items of one or two words occur by chance within sentences, so they count
    only as a whole line.  NULL texts and items without a word match nothing.
    Repeated items each count.  An existing ``leaks`` column is replaced.
    """
    tx.bounded_batches(docs.sparkSession)
    kind = f"array<struct<item_id:{benchmark.schema[item_id].dataType.simpleString()},score:double>>"
    listed = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    blocks = -(-listed.count() // ITEMS_PER_BLOCK)
    found = F.array().cast(kind)
    for k in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        if rows:
            items = index_items([r["text"] for r in rows])
            found = F.concat(found, _search(docs, items, [r["item_id"] for r in rows], least, kind)(F.col(text)))
    return docs.withColumn("leaks", found)


def _search(docs: DataFrame, items: Items, ids: list, least: float, kind: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast((tuple(items), ids))

    @F.arrow_udf(kind)
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items, names = Items(*shared.value[0]), pa.array(shared.value[1])
        for column in columns:
            rows, which, scores, done = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], 0
            for texts in tx.steps(column):
                row, item, score = _matches(texts, items, least)
                rows.append(row + done)
                which.append(item)
                scores.append(score)
                done += len(texts)
            ends = np.searchsorted(np.concatenate(rows), np.arange(len(column) + 1))
            found = pa.StructArray.from_arrays([names.take(pa.array(np.concatenate(which))), pa.array(np.concatenate(scores))], ["item_id", "score"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    return search
