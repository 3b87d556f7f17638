"""Vectorised access to whole text columns inside tasks.

Text operators run as Arrow UDFs: a task gets a column of texts as UTF-8
buffers and works on the bytes or code points of many documents at once with
numpy, so no per-character Python runs.  NULL texts read as empty.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship these helpers to Python workers by value, so executors need no copy of
# this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text handled in one vectorised step (a longer document is one step).
STEP_BYTES = 1 << 18
#: Bytes of text Spark sends to a Python worker at once.
BATCH_BYTES = 8 << 20
#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def bounded_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches sent to Python by bytes, so long texts cannot fill a worker."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key, str(2**31 - 1))) > BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))


def join_by_size(left: DataFrame, right: DataFrame, on: str, how: str = "inner", max_rows: int = 2_000_000) -> DataFrame:
    """Join, broadcasting ``right`` (a few numbers per row) only when it is counted to be small."""
    small = right.count() <= max_rows
    return left.join(F.broadcast(right) if small else right, on, how)


def per_worker(key: object, make: Callable[[], object]) -> object:
    """A value made once in each Python worker and kept between its tasks of one stage.

    Workers outlive stages, so what earlier stages have left goes first.
    """
    worker = sys.modules.setdefault("_cadence_worker", types.ModuleType("_cadence_worker"))
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if getattr(worker, "stage", None) != stage or not hasattr(worker, "made"):
        worker.stage, worker.made = stage, {}
    if key not in worker.made:
        worker.made[key] = make()
    return worker.made[key]


class Texts(NamedTuple):
    """Joined UTF-8 bytes of some texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Number of set mask bytes in each text."""
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(sums[self.offsets])


def steps(column: pa.Array, max_rows: int = 4096, max_bytes: int = STEP_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``max_bytes``."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offs, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offs, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), lo + max_rows, len(column))
        yield Texts(raw[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def slices(column: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Cut a text column into runs of whole texts of about ``max_bytes``, as Arrow columns."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(), dtype=np.int64)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + max_bytes, "right"))
        yield column.slice(lo, max(hi - lo, 1))
        lo = max(hi, lo + 1)


class Parts(NamedTuple):
    """Texts cut at every space: text ``i`` has the parts ``distinct[codes[offsets[i]:offsets[i + 1]]]``, at least one."""

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def parts(column: pa.Array) -> Parts:
    """Cut a text column without NULLs at every space, so that work on a part is done once however often it occurs."""
    cut = pc.split_pattern(column, " ")
    coded = cut.flatten().dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy(), dtype=np.int64)])
    return Parts(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), offsets)


def join_rows(rows: list[Sequence[int]], codes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """For each text the numbers in ``rows`` of all its parts, in order; parts as in :class:`Parts`."""
    ends = np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)))
    flat = np.fromiter(chain.from_iterable(rows), np.int32, ends[-1] if len(ends) else 0)
    found = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(flat)).take(pa.array(codes))
    return pa.ListArray.from_arrays(found.offsets.take(pa.array(offsets)), found.values)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""

    def make(size: int) -> tuple[np.ndarray, np.ndarray]:
        out = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            out.append(np.cumprod(p, dtype=np.uint64))
        return out[0], out[1]

    size = 1 << max(19, (n + 1).bit_length())
    if size > 1 << 22:
        return make(size)  # a very long document: not kept
    return per_worker(("powers", size), lambda: make(size))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of each byte span; equal bytes have equal keys wherever they lie."""
    power, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words(NamedTuple):
    """Words of some texts: byte spans, the text each belongs to, and a 64-bit key."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray


def words(texts: Texts, lower: bool = False) -> Words:
    """Runs of non-white-space bytes (ASCII white space), never crossing texts."""
    data = _LOWER[texts.data] if lower else texts.data
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = texts.offsets[:-1]
    first[heads] = inside[heads]  # a text starts a new word even after a word
    start = np.flatnonzero(first)
    stop = inside.copy()
    stop[:-1] &= ~inside[1:] | first[1:]
    end = np.flatnonzero(stop) + 1
    row = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(start, end, row, span_keys(data, start, end))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every run of ``size`` words within a text, and each run's first word."""
    n = len(w.key) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    key = w.key[:n].copy()
    for k in range(1, size):
        key = key * np.uint64(_BASE) + w.key[k : n + k]
    at = np.flatnonzero(w.row[:n] == w.row[size - 1 :])
    return mix(key[at]), at


def _lower_table() -> np.ndarray:
    return np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(0xD800)], np.uint32)


def code_points(texts: Texts, lower: bool = True) -> Texts:
    """The same texts as code points instead of bytes, in lower case unless told otherwise."""
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    if lower:
        table = per_worker("lower", _lower_table)
        small = points < len(table)
        points = np.where(small, table[np.where(small, points, 0)], points)
    return Texts(points, starts[texts.offsets])


def _letter_table() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x30000)])


def letters(points: Texts) -> Texts:
    """The same code points with every run of non-letters as one space."""
    table = per_worker("letters", _letter_table)
    letter = table[np.minimum(points.data, len(table) - 1)]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    sums = np.concatenate([[0], np.cumsum(keep)])
    return Texts(np.where(letter, points.data, 32)[keep], sums[points.offsets])


def char_ngrams(points: Texts, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets (of ``2**bits``) of all character n-grams within texts, and their texts' indices."""
    n = len(points.data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = points.data[:n].astype(np.uint64)
    for k in range(1, size):
        key = key * np.uint64(0x100000001B3) + points.data[k : n + k]
    row = np.repeat(np.arange(len(points), dtype=np.int32), np.diff(points.offsets))
    same = row[:n] == row[size - 1 :]
    bucket = (key * np.uint64(_BASE)) >> np.uint64(64 - bits)
    return bucket[same].astype(np.int64), row[:n][same]
