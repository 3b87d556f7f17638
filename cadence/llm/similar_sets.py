"""Near-duplicate documents by a chosen-path similarity join of their shingle sets.

A document is the set of its distinct word shingles; two documents are linked
when their sets overlap enough (Jaccard similarity).  Candidates come from a
forest of branching trees (Christiani and Pagh, "Set Similarity Search Beyond
MinHash", 2017): the root of a tree deals documents by one minwise token, and
each node with too many documents picks further tokens and deals its documents
by those, 1 / similarity of them on average, so that a similar pair stays
together on some path.  Small nodes compare all their documents by sketches.
Several independent trees bring the chance of missing a pair close to zero.

Sketches only decide which documents meet.  Those that may be similar form
families; each family's whole texts are read once and compared exactly.  Equal
sets are joined beforehand and count as one document.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.operators.components import connected_groups, splittable
from cadence.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Independent trees.  At similarity 0.85 a pair is missed by one tree in 0.15 (leaf at the root) to
#: 0.4 (four levels down) of cases, so by all twelve in less than 2 of 100,000.
TREES = 12
#: Minwise tokens in a sketch.  Nodes deal documents by two bytes of a token and compare them by one.
TOKENS = 64
#: Most documents of a node that are compared with each other.
LEAF = 2048
#: Levels of a tree.  Documents that still share a crowded node then share this many tokens, and go to one family.
DEPTH = 6
#: Shingles in a block of a family; a family with more is compared block by block.
BLOCK = 250_000
#: Shingles that any document counts for, which bounds the documents in a block.
LEAST_WEIGHT = 500

_SEEDS = np.random.default_rng(11).integers(1, 2**63, TOKENS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: tx.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the distinct shingles of each text, sorted, and where each text's keys end.

    A text with fewer than ``size`` words has one shingle, all its words; a
    text without words has none.
    """
    w = tx.words(texts, lower=True)
    keys, at = tx.windows(w, size)
    row = w.row[at]
    count = np.bincount(w.row, minlength=len(texts))
    for few in range(1, size):
        if (count == few).any():
            more, at = tx.windows(w, few)
            whole = count[w.row[at]] == few
            keys, row = np.append(keys, more[whole]), np.append(row, w.row[at][whole])
    order = np.argsort(row, kind="stable")
    keys, row = keys[order], row[order]
    ends = np.searchsorted(row, np.arange(len(texts)), "right")
    for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return keys[new], np.append(0, np.cumsum(new))[ends]


def _described(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n, digest, roots, tokens, sketch)`` of each document's set; all but the first two are NULL for an empty set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in tx.steps(batch["text"]):
                keys, ends = shingle_sets(texts, size)
                n = np.diff(ends, prepend=0)
                full = np.flatnonzero(n)
                starts = (ends - n)[full]
                least = np.zeros((len(full), TOKENS), np.uint64)
                digest = np.zeros((len(full), 2), np.uint64)
                if len(full):
                    for k in range(TOKENS):
                        least[:, k] = np.minimum.reduceat(keys * _SEEDS[k], starts)
                    for k, spread in enumerate((keys, keys * _SEEDS[-1])):
                        digest[:, k] = np.add.reduceat(tx.mix(spread), starts)
                tokens = tx.mix(least)
                place = np.full(len(texts), -1)
                place[full] = np.arange(len(full))
                pick = pa.array(place, mask=place < 0)
                fixed = lambda x: pa.FixedSizeBinaryArray.from_buffers(pa.binary(x.shape[1] * x.itemsize), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary())
                roots = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * TREES, pa.int32()), pa.array(tokens[:, :TREES].ravel().view(np.int64)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(done, len(texts)), "n": n.astype(np.int64),
                    "digest": fixed(digest).take(pick), "roots": roots.take(pick), "tokens": fixed((tokens >> np.uint64(48)).astype(np.uint16)).take(pick), "sketch": fixed(tokens.astype(np.uint8)).take(pick),
                })
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"doc_id {kind}, n long, digest binary, roots array<long>, tokens binary, sketch binary")


def _labels(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's group, for a stack of symmetric link matrices."""
    k = linked.shape[-1]
    label = np.broadcast_to(np.arange(k, dtype=np.int32), linked.shape[:-1]).copy()
    while True:
        least = np.where(linked, label[..., None, :], np.int32(k)).min(axis=-1)
        least = np.minimum(least, label)
        if (least == label).all():
            return label
        label = least


def _maybe_similar(similarity: int) -> Callable:
    """Links ``(a, b)`` that hold together the documents of each node whose sketches agree in half their tokens or more.

    Members come sorted by id and links lead to the smallest, so that different trees agree on it.
    Of 64 tokens, documents of similarity 0.85 agree in fewer than half in one case in a billion.
    """

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def compare(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            members, ends = column.flatten(), np.cumsum(column.value_lengths().to_numpy())
            ids, n = members.field("id").to_numpy(), members.field("n").to_numpy().astype(np.float32)
            sketch = np.frombuffer(b"".join(members.field("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
            sizes = np.diff(ends, prepend=0)
            root = np.arange(len(ids))
            for k in np.unique(sizes[sizes > 1]).tolist():
                nodes = (ends - sizes)[sizes == k]
                for some in np.array_split(nodes, -(-len(nodes) * k * k // (1 << 16))):
                    at = some[:, None] + np.arange(k)
                    alike = np.zeros((len(some), k, k), np.uint8)
                    for t in range(TOKENS):
                        token = sketch[at, t]
                        alike += token[:, :, None] == token[:, None, :]
                    size = n[at]
                    near = np.minimum(size[:, :, None], size[:, None, :]) >= (similarity / 100 - 1e-4) * np.maximum(size[:, :, None], size[:, None, :])
                    root[at] = some[:, None] + _labels(near & (alike >= TOKENS // 2))
            moved = np.flatnonzero(root != np.arange(len(ids)))
            cuts = np.searchsorted(moved, np.append(0, ends))
            links = pa.StructArray.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])
            yield pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), links)

    return compare


def _families(sets: DataFrame, similarity: int) -> DataFrame:
    """``(node, root)``: groups of sets that may be similar, found by the trees.

    Only ids travel down the trees; sketches and tokens join them where
    documents are compared or dealt again.
    """
    sketches, tokens = sets.select("id", "n", "sketch"), sets.select("id", "tokens")
    rows = sets.select("id", F.posexplode("roots").alias("tree", "token")).select("id", F.xxhash64("tree", "token").alias("node"))
    links = None
    for depth in range(DEPTH):
        crowds = rows.groupBy("node").agg(F.count(F.lit(1)).alias("crowd"), F.min("id").alias("first")).where("crowd > 1")
        placed = cut_lineage(rows.join(splittable(crowds), "node"))
        small = placed.where(F.col("crowd") <= LEAF).select("id", "node").join(sketches, "id")
        small = small.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("id", "n", "sketch"))).alias("members"))
        found = small.select(F.explode(_maybe_similar(similarity)("members")).alias("link")).select("link.*")
        links = found if links is None else links.unionByName(found)
        rows = placed.where(F.col("crowd") > LEAF)
        if rows.isEmpty() or depth == DEPTH - 1:
            break
        # A node picks one token, or two so often that they are 100 / similarity on average.
        second = F.pmod(F.shiftright("node", 8), F.lit(similarity)) < 100 - similarity
        picks = F.array(F.pmod("node", F.lit(TOKENS)), F.when(second, F.pmod(F.shiftright("node", 20), F.lit(TOKENS))))
        rows = rows.select("id", "node", F.explode(F.array_distinct(F.array_compact(picks))).alias("pick")).join(tokens, "id")
        rows = rows.select("id", F.xxhash64("node", "pick", F.expr("substring(tokens, cast(2 * pick + 1 AS int), 2)")).alias("node"))
    crowded = rows.select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_groups(cut_lineage(links.unionByName(crowded).distinct()))


def _exact_links(size: int, similarity: int) -> Callable[[pa.Table], pa.Table]:
    """Compare all whole texts of a block and return links that hold its similar documents together."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")  # links lead to the smallest id, so different blocks agree
        ids, parts = table["id"].to_numpy(), []
        for column in table["text"].chunks:
            for texts in tx.steps(column):
                keys, ends = shingle_sets(texts, size)
                parts += np.split(keys, ends[:-1])
        n = np.array([len(x) for x in parts])
        _, place, often = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(n)), n), often[place] > 1
        row, place = row[shared], np.unique(place[shared], return_inverse=True)[1]
        common = np.zeros((len(n), len(n)), np.float32)
        order = np.argsort(place, kind="stable")
        row, place = row[order], place[order]
        width = max(1, (1 << 24) // len(n) // 4)
        for lo in range(0, int(place[-1]) + 1 if len(place) else 0, width):
            a, b = np.searchsorted(place, (lo, lo + width))
            held = np.zeros((len(n), min(width, int(place[-1]) + 1 - lo)), np.float32)
            held[row[a:b], place[a:b] - lo] = 1
            common += held @ held.T
        either = n[:, None] + n[None, :] - common
        label = _labels(100 * common.astype(np.float64) >= similarity * either)
        moved = np.flatnonzero(label != np.arange(len(n)))
        return pa.table({"a": pa.array(ids[moved], pa.int64()), "b": pa.array(ids[label[moved]], pa.int64())})

    return link


def similar_documents(docs: DataFrame, shingle: int = 3, similarity: int = 85, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Texts are lower-cased (A to Z) and cut into words at ASCII white space.
    Documents are linked when their sets of distinct ``shingle``-word shingles
    overlap in ``similarity`` percent of their union or more;
    ``component_id`` is the smallest id that links lead to, and the row with
    that id is kept.

    NULL, empty and wordless texts have no shingles and are linked with
    nothing.  Rows that share an id count as one document for links, each with
    its own ``n_shingles``.  A row without an id belongs to the group of its
    exact copies, if one has an id, and is not kept.  Long texts are read
    whole, one at a time.  An empty table gives no rows; other columns play no
    part.
    """
    tx.bounded_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = cut_lineage(_described(docs, shingle))
    same = ["n", "digest"]
    sets = described.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("roots").alias("roots"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch"))
    sets = cut_lineage(sets)
    families = _families(sets.dropna(subset="id"), similarity).select(F.col("node").alias("id"), F.col("root").alias("family"))

    weighed = families.join(sets.select("id", F.greatest("n", F.lit(LEAST_WEIGHT)).alias("weight")), "id")
    blocks = weighed.groupBy("family").agg(F.ceil(F.sum("weight") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = families.join(splittable(blocks), "family").withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("id", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    read = docs.withColumnRenamed("doc_id", "id").join(placed, "id")
    links = read.groupBy("family", "low", "high").applyInArrow(_exact_links(shingle, similarity), "a long, b long")

    groups = connected_groups(links).select(F.col("node").alias("id"), F.col("root").alias("component_id"))
    classes = sets.select(*same, "id").join(groups, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    found = described.select("doc_id", *same).join(splittable(classes), same, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
