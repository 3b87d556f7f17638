"""Token ids of documents in compact binary files, in document order.

A file holds the ids of a run of documents in blocks of 256 (patched frame of
reference): each block keeps its smallest id, the differences to it packed at a
width that fits most of them, and a list of the exceptions that do not fit.  An
index of block starts ends the file, so any range of ids is read without the
rest.

Layout, little-endian: blocks; block starts, 8 bytes each, and the end of the
last block; number of ids, 8 bytes.  A block is its smallest id (4 bytes), bit
width (1), number of exceptions (1), 32 bytes of packed differences per bit of
width, exception positions (1 each) and exception differences (4 each).
"""

from __future__ import annotations

import os
import sys
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.session import cut_lineage, run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 256
#: Ids packed at once, a multiple of the block.
STEP = 1 << 20
#: Share of a block's differences that fit its packed width, in percent.
FITTING = 90
#: Encoded text parts that a worker keeps before those not used since the last such moment go.
REMEMBERED = 300_000


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 256 numbers at ``width`` bits each: rows of ``4 * width`` 64-bit words."""
    columns = np.ascontiguousarray(values.T).astype(np.uint64)
    words = np.zeros((4 * width + 1, len(values)), np.uint64)
    for k in range(BLOCK if width else 0):
        word, bit = divmod(k * width, 64)
        words[word] |= columns[k] << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= columns[k] >> np.uint64(64 - bit)
    return np.ascontiguousarray(words[:-1].T)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """Inverse of :func:`_pack`."""
    columns = np.ascontiguousarray(np.pad(words, ((0, 0), (0, 1))).T)
    out = np.zeros((BLOCK, len(words)), np.uint64)
    for k in range(BLOCK if width else 0):
        word, bit = divmod(k * width, 64)
        out[k] = columns[word] >> np.uint64(bit)
        if bit + width > 64:
            out[k] |= columns[word + 1] << np.uint64(64 - bit)
    return (out & np.uint64((1 << width) - 1)).T.astype(np.uint32)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks that hold a row of ids from 0 to 2**32 - 1; only the last may be filled up."""
    n = len(ids)
    padded = np.append(ids, np.full(-n % BLOCK, ids[-1] if n else 0)).astype(np.uint32).reshape(-1, BLOCK)
    least = padded.min(axis=1, keepdims=True) if n else np.zeros((0, 1), np.uint32)
    above = padded - least
    fitting = np.partition(above, BLOCK * FITTING // 100, axis=1)[:, BLOCK * FITTING // 100] if n else above.sum(axis=1)
    widths = np.where(fitting > 0, np.frexp(fitting.astype(float))[1], 0).astype(np.uint8)
    over = above >> widths[:, None].astype(np.uint64) > 0
    counts = over.sum(axis=1).astype(np.uint8)
    positions = np.nonzero(over)[1].astype(np.uint8)
    patches = above[over].astype("<u4")
    first = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    blocks: list[bytes] = [b""] * len(padded)
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        packed = _pack(np.where(over[at], 0, above[at]), width).astype("<u8")
        for k, words in zip(at.tolist(), packed):
            patch = slice(first[k], first[k + 1])
            head = int(least[k, 0]).to_bytes(4, "little") + bytes((width, counts[k]))
            blocks[k] = head + words.tobytes() + positions[patch].tobytes() + patches[patch].tobytes()
    return blocks


class TokenWriter:
    """Writes ids to one file, block by block as they fill; memory holds one step of ids and a number for each block."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.n = out, 0
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.sizes = [np.zeros(1, np.int64)]

    def write(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n += len(ids)
        if self.n_waiting >= STEP:
            self._flush(self.n_waiting // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate([np.zeros(0, np.uint32), *self.waiting])
        for k in range(0, count, STEP):
            blocks = encode_blocks(ids[k : min(k + STEP, count)])
            self.out.write(b"".join(blocks))
            self.sizes.append(np.array([len(block) for block in blocks]))
        self.waiting, self.n_waiting = [ids[count:].copy()], len(ids) - count

    def finish(self) -> None:
        """Write what is left, and the index."""
        self._flush(self.n_waiting)
        self.out.write(np.cumsum(np.concatenate(self.sizes)).astype("<u8").tobytes() + self.n.to_bytes(8, "little"))


class TokenFile:
    """Reads ranges of ids from one file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        self.n = int.from_bytes(source.read_at(8, size - 8), "little")
        n_starts = -(-self.n // BLOCK) + 1
        self.starts = np.frombuffer(source.read_at(8 * n_starts, size - 8 - 8 * n_starts), "<u8").astype(np.int64)

    def read(self, first: int, count: int) -> np.ndarray:
        """The ``count`` ids from number ``first`` on."""
        if count <= 0:
            return np.zeros(0, np.uint32)
        low, high = first // BLOCK, -(-(first + count) // BLOCK)
        base = self.starts[low]
        data = np.frombuffer(self.source.read_at(int(self.starts[high] - base), int(base)), np.uint8)
        at = self.starts[low : high + 1] - base
        widths, out = data[at[:-1] + 4], np.zeros((high - low, BLOCK), np.uint32)
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            body = data[(at[own] + 6)[:, None] + np.arange(32 * width)]
            out[own] = _unpack(np.ascontiguousarray(body).view("<u8").reshape(len(own), -1), width)
        for k in np.flatnonzero(data[at[:-1] + 5]).tolist():
            n, p = int(data[at[k] + 5]), at[k] + 6 + 32 * int(widths[k])
            out[k, data[p : p + n]] = data[p + n : p + 5 * n].copy().view("<u4")
        out += data[at[:-1, None] + np.arange(4)].copy().view("<u4")
        return out.ravel()[first - low * BLOCK : first - low * BLOCK + count]


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder URI or local path."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


class WordEncoder:
    """A tokenizer that drops white space, applied once to each distinct part of the texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ids = list(range(self.tokenizer.get_vocab_size()))  # one object for each id, shared by all remembered parts
        ending = self.tokenizer.model.end_of_word_suffix
        self.last = {token for name, token in self.tokenizer.get_vocab().items() if ending and name.endswith(ending)}
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, tuple[int, ...]] = {}
        self.old: dict[str, tuple[int, ...]] = {}

    def _learn(self, parts: set[str]) -> None:
        """Encode new parts; a full stop or comma after a letter or digit is a token of its own and goes separately."""
        known = self.known
        marked = {part for part in parts if part[-1:] in (".", ",") and part[-2:-1].lower()[-1:].isalnum()}
        new = (parts - marked).union(part[:-1] for part in marked).union(".,").difference(known)
        plain = [part for part in new if part.isalpha() and part.lower().isalpha()]
        # One text of plain words is cheaper than many texts; each word has one token that ends it.
        ids = self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids
        ends = [i + 1 for i, token in enumerate(ids) if token in self.last]
        if len(ends) == len(plain):
            for part, a, b in zip(plain, [0, *ends], ends):
                known[part] = tuple([self.ids[token] for token in ids[a:b]])
            new.difference_update(plain)
        new = list(new)
        for part, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[part] = tuple([self.ids[token] for token in coded.ids])
        for part in marked:
            known[part] = known[part[:-1]] + known[part[-1]]

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Ids of each text in a column without NULLs, without special tokens."""
        lower = pc.ascii_lower(column)
        for mark in self.special:  # in capitals it is ordinary text
            lower = pc.if_else(pc.match_substring(lower, mark), column, lower)
        found = tx.parts(pc.replace_substring(lower, "\n", " "))
        if len(self.known) > REMEMBERED:
            self.old, self.known = self.known, {}
        known, old = self.known, self.old
        new = set()
        for part in found.distinct:
            if part not in known:
                if part in old:
                    known[part] = old[part]
                else:
                    new.add(part)
        if new:
            self._learn(new)
        return tx.join_rows(list(map(known.__getitem__, found.distinct)), found.codes, found.offsets)


class TokenFiles(NamedTuple):
    """Where documents' ids lie: ``(doc_id, part, first, n_tokens, path)``, one row per document in file order."""

    index: DataFrame


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None, text: str = "text", doc_id: str = "doc_id") -> TokenFiles:
    """Encode every text, end it with ``end_id`` and write all ids to files in ascending order of ``doc_id``.

    ``tokenizer`` is a file for the tokenizers library that every worker can
    read; it must drop white space.  NULL texts are empty and NULL ids come
    first; rows with one id are ordered by a hash of their text.  A task's
    retry writes a new file, and the index names only files of finished tasks.
    ``folder`` must be shared by all executors; by default it is a new one in
    the session's shared folder.
    """
    spark = docs.sparkSession
    tx.bounded_batches(spark)
    folder = folder or run_folder(spark, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tx.per_worker(("word encoder", tokenizer), lambda: WordEncoder(tokenizer))
        batch = next(batches, None)
        if batch is None:
            return
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.tokens"
        with system.open_output_stream(f"{root}/{name}") as out:
            file = TokenWriter(out)
            for batch in chain([batch], batches):
                ids = encoder.encode(batch.column(1))
                ends, size = ids.offsets.to_numpy()[1:], len(ids)
                counts = np.diff(ends, prepend=0).astype(np.int64) + 1
                first = file.n + np.cumsum(counts) - counts
                file.write(np.insert(ids.values.to_numpy().view(np.uint32), ends, np.uint32(end_id)))
                yield pa.record_batch({"doc_id": batch.column(0), "part": np.full(size, part), "first": first, "n_tokens": counts, "path": [f"{folder}/{name}"] * size})
            file.finish()

    kind = docs.schema[doc_id].dataType.simpleString()
    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    return TokenFiles(cut_lineage(ordered.mapInArrow(write, f"doc_id {kind}, part bigint, first bigint, n_tokens bigint, path string")))


def read_token_digests(files: TokenFiles) -> DataFrame:
    """Read every document's ids back: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    over the ids as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in batches:
            sums = []
            for name, first, count in zip(*(batch.column(k).to_pylist() for k in ("path", "first", "n_tokens"))):
                if name != path:
                    system, at = _file_system(name)
                    path, source = name, TokenFile(system.open_input_file(at))
                    cached_from, cached = 0, np.zeros(0, np.uint32)
                if not cached_from <= first <= first + count <= cached_from + len(cached):
                    cached_from = first  # read ahead: documents follow each other in the file
                    cached = source.read(first, min(max(count, 1 << 20), source.n - first))
                sums.append(zlib.crc32(cached[first - cached_from : first - cached_from + count].astype("<u4")))
            yield pa.record_batch({**{k: batch.column(k) for k in ("doc_id", "part", "first", "n_tokens")}, "ids_crc32": pa.array(sums, pa.int64())})

    kind = files.index.schema["doc_id"].dataType.simpleString()
    found = files.index.mapInArrow(read, f"doc_id {kind}, part bigint, first bigint, n_tokens bigint, ids_crc32 bigint")
    sizes = files.index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return found.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
