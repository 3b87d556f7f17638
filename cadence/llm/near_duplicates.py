"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles.  Fingerprints that differ in few bits are linked, and
linked ones form a group.

Distances between random fingerprints are all close to 32 bits, so one tree
over them can prune almost nothing.  The fingerprints therefore go to a forest:
the bits are cut into ``max_bits + 2`` segments, and two fingerprints within
``max_bits`` agree on two whole segments at least.  Each tree handles one pair
of segments and splits first by agreement on them, then, inside a shard, by
Hamming distance to vantage points; the triangle inequality bounds which points
near a split must be compared across it.  Every pair within ``max_bits`` meets
in some shard, so the links are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.operators.components import connected_groups, splittable
from cadence.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
#: Fingerprints in a block; a shard with more is cut into pairs of blocks.
BLOCK = 4096
#: Largest set of fingerprints that is compared directly.
LEAF = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles: ASCII lower case, words without ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.append(0, gaps + 1)
    ends = np.append(gaps, len(joined))
    n = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > n
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle: int) -> Column:
    """Fingerprint column (a long, its bits as in two's complement); 0 for NULL and wordless texts."""

    @F.arrow_udf("long")
    def simhashes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            prints = [fingerprint(value, shingle) if value else 0 for value in column.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return simhashes(F.col(text) if isinstance(text, str) else text)


class _Tree:
    """Links that join all points within ``bits`` of each other, found by vantage points."""

    def __init__(self, points: np.ndarray, bits: int):
        self.points, self.bits = points, bits
        self.group = np.arange(len(points))
        self.links: list[tuple[int, int]] = []
        self.visit(np.arange(len(points)))

    def compare(self, i: int, others: np.ndarray) -> None:
        """Link point ``i`` with the groups of all close points; points already in its group need no link."""
        close = others[np.bitwise_count(self.points[i] ^ self.points[others]) <= self.bits]
        close = close[self.group[close] != self.group[i]]
        if len(close):
            groups, first = np.unique(self.group[close], return_index=True)
            self.links += [(i, j) for j in close[first].tolist()]
            self.group[np.isin(self.group, groups)] = self.group[i]

    def visit(self, own: np.ndarray) -> None:
        away = np.bitwise_count(self.points[own] ^ self.points[own[0]]).astype(int)
        middle = int(np.median(away))
        inner = away <= middle
        if len(own) <= LEAF or min(inner.sum(), (~inner).sum()) < len(own) // 16:
            for k, i in enumerate(own.tolist()):
                self.compare(i, own[k + 1 :])
            return
        self.visit(own[inner])
        self.visit(own[~inner])
        border = own[~inner & (away <= middle + self.bits)]
        for i in own[inner & (away > middle - self.bits)].tolist():
            self.compare(i, border)


def _shard_links(shards: pa.ListArray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within each list of distinct fingerprints: (list, fingerprint, fingerprint)."""
    points = shards.flatten().to_numpy().view(np.uint64)
    offsets = shards.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    end = np.repeat(offsets[1:], sizes)
    small = np.flatnonzero(np.repeat(sizes <= LEAF, sizes))
    left, right = [], []
    for step in range(1, LEAF):  # all small lists at once: each point with the one `step` places on
        small = small[small + step < end[small]]
        if not len(small):
            break
        near = small[np.bitwise_count(points[small] ^ points[small + step]) <= bits]
        left.append(near)
        right.append(near + step)
    for k in np.flatnonzero(sizes > LEAF):
        links = np.array(_Tree(points[offsets[k] : offsets[k + 1]], bits).links, np.int64).reshape(-1, 2) + offsets[k]
        left.append(links[:, 0])
        right.append(links[:, 1])
    i, j = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (left, right))
    return np.searchsorted(offsets, i, "right") - 1, points[i].view(np.int64), points[j].view(np.int64)


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Not every close pair is returned: of a dense group only enough links to
    hold it together.
    """
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    segments = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    masks = np.array([a | b for a, b in combinations(segments, 2)], np.uint64).view(np.int64).tolist()
    trees = F.explode(F.array(*[F.struct(F.lit(t).alias("tree"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(masks)]))
    keyed = prints.select("fp", trees.alias("t")).select("fp", "t.tree", "t.key")
    shared = keyed.groupBy("tree", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fp"), blocks)
    cells = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    placed = keyed.join(splittable(shared), ["tree", "key"]).withColumns({"blocks": blocks, "own": own}).withColumn("other", cells)
    cell = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    shards = placed.groupBy("tree", "key", *cell).agg(F.collect_list("fp").alias("fps"))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            row, a, b = _shard_links(column, max_bits)
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(len(column) + 1))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(a[order]), pa.array(b[order])], ["a", "b"]))

    return shards.select(F.explode(search("fps")).alias("link")).select("link.*").distinct()


def group_fingerprints(prints: DataFrame, max_bits: int, doc_id: str = "doc_id") -> DataFrame:
    """``(fp, component_id)``: the smallest id among all documents whose fingerprints are linked to ``fp``."""
    ids = cut_lineage(prints.groupBy("fp").agg(F.min(doc_id).alias("least")))
    roots = connected_groups(linked_fingerprints(ids.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = ids.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rooted.join(splittable(least), "root").select("fp", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle: int, max_bits: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, text_hash, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id of the row's group, NULL if none of its
    rows has one.  NULL and wordless texts have fingerprint 0 and are linked
    like any other.
    """
    tx.bounded_batches(docs.sparkSession)
    prints = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), simhash(text, shingle).alias("fp")))
    return prints.join(splittable(group_fingerprints(prints, max_bits)), "fp")


def drop_near_duplicates(docs: DataFrame, shingle: int, max_bits: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, a NULL id coming last.

    Rows that repeat an id and text count as copies.  All columns are kept.
    """
    tx.bounded_batches(docs.sparkSession)
    prints = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), simhash(text, shingle).alias("fp")))
    ids = cut_lineage(prints.groupBy("fp").agg(F.min(F.struct(F.col("doc_id").isNull().alias("blank"), "doc_id", "text_hash")).alias("first")))
    roots = connected_groups(linked_fingerprints(ids.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    first = ids.join(roots, "fp", "left").groupBy(F.coalesce("root", "fp").alias("root")).agg(F.min("first").alias("first"))
    kept = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    marked = docs.withColumn("_text_hash", F.xxhash64(text))
    found = marked.join(kept, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    once = Window.partitionBy(doc_id, "_text_hash").orderBy(F.lit(1))
    return found.withColumn("_copy", F.row_number().over(once)).where("_copy = 1").drop("_copy", "_text_hash")
