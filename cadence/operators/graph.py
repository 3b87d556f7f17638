"""The co-credit graph of artists: components, PageRank and hop distances.

Nodes are names from credits (split exactly on ``;``, empty names dropped);
two names are linked when some listing credits both.  Edges are built from
distinct credits, so a credit repeated on many listings is expanded once, and
each algorithm iterates joins and aggregates over edge and node DataFrames.
Lineage is cut with reliable checkpoints into the shared checkpoint folder,
so a lost executor costs at most the iterations since the last checkpoint.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.credits import distinct_names
from cadence.operators.components import connected_groups, splittable
from cadence.session import cut_lineage

# Ship this module by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHECKPOINT_EVERY = 4
#: Nodes and links of a block, about; a node's links stay together.
BLOCK_NODES, BLOCK_LINKS = 100_000, 1_000_000
#: Bits of a node's id that name its place in its block.
PLACE_BITS = 33
PLACE = (1 << PLACE_BITS) - 1


def credit_sets(df: DataFrame, sep: str = ";") -> DataFrame:
    """Distinct credits with their (deduplicated, non-empty) names and row count."""
    return (
        df.where(F.col("artists").isNotNull())
        .groupBy("artists")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.array_sort(distinct_names("artists", sep)).alias("names"), "rows")
        .where(F.size("names") > 0)
    )


def nodes(df: DataFrame, sep: str = ";") -> DataFrame:
    return credit_sets(df, sep).select(F.explode("names").alias("artist")).distinct()


def weighted_edges(df: DataFrame, sep: str = ";") -> DataFrame:
    """Undirected pairs (a < b) with w = number of rows crediting both."""
    sets = credit_sets(df, sep).where(F.size("names") > 1)
    a = sets.select("names", "rows", F.posexplode("names").alias("i", "a"))
    pairs = a.select("a", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("b"), "rows")
    return pairs.groupBy("a", "b").agg(F.sum("rows").alias("w"))


def _directed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def connected_components(df: DataFrame, sep: str = ";") -> DataFrame:
    """Each name with the smallest name of its connected group and the group's size."""
    roots = connected_groups(weighted_edges(df, sep)).withColumnRenamed("node", "artist")
    labels = nodes(df, sep).join(roots, "artist", "left").select("artist", F.coalesce("root", "artist").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(splittable(sizes), "component").select("artist", "component", "component_size")


def _pack_links(group: pa.Table) -> pa.Table:
    """All links from one block's nodes as arrays, ordered by the node they lead to."""
    source, target, weight = (group[c].to_numpy() for c in ("src", "dst", "w"))
    order = np.argsort(target, kind="stable")
    source, target, weight = source[order] & PLACE, target[order], weight[order]
    first = np.flatnonzero(np.diff(target, prepend=-1))
    packed = source.astype(np.uint32), weight.astype(np.min_scalar_type(weight.max())), first, target[first]
    return pa.table({"block": [group["block"][0].as_py()], "links": pa.array([pickle.dumps(packed)], pa.binary())})


def _start(links: tuple, n: int) -> tuple:
    """Total link weight, score and last score of a block's nodes; each node has a link."""
    total = np.bincount(links[0], links[1])
    return total, np.full(len(total), 1.0 / n), np.full(len(total), 1.0 / n)


def _send(links: tuple, state: tuple) -> Iterator[tuple]:
    """What a block's nodes pass on, summed by receiver: receiving block, places in it and sums."""
    source, weight, first, target = links
    total, score, _ = state
    sums = np.add.reduceat((score / total)[source] * weight, first)
    block = target >> PLACE_BITS
    cuts = np.flatnonzero(np.diff(block, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(block)]):
        yield int(block[a]), ((target[a:b] & PLACE).astype(np.uint32), sums[a:b])


def _receive(state: tuple, sent: Iterable[tuple], base: float, damping: float, weight: float) -> tuple:
    total, score, last = state
    got = np.zeros(len(score))
    for place, sums in sent:
        got[place] += sums
    return total, last + weight * (base + damping * got - last), score


def _unpack_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            score = np.frombuffer(packed)
            yield pa.record_batch({"id": np.arange(len(score)) + (block << PLACE_BITS), "score": score})


def pagerank(
    df: DataFrame,
    sep: str = ";",
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Weighted PageRank over names with at least one co-credit; scores sum to 1.

    Solves s = (1 - d)/N + d * sum_u s(u) w(u, v) / W(u) from the uniform vector
    by Chebyshev iteration, until no score changes by more than ``tolerance`` of
    itself in a step.  Links are undirected, so the eigenvalues of the update are
    real and within -d and d: a step that weighs the plain update against the
    score before last cuts the error to 0.56 (for d = 0.85) instead of d.

    Nodes lie in blocks, one to a task.  A block keeps its links as arrays; only
    sums for each receiving node travel between blocks.
    """
    spark = df.sparkSession
    edges = cut_lineage(weighted_edges(df, sep))
    names = edges.select(F.explode(F.array("a", "b")).alias("artist")).distinct()
    n = names.count()
    if n == 0:
        return names.withColumn("score", F.lit(None).cast("double"))
    blocks = 1 + max(n // BLOCK_NODES, edges.count() // BLOCK_LINKS)
    # These ids hold the partition in their upper and the place in it in their lower 33 bits.
    verts = cut_lineage(names.repartition(blocks, "artist").withColumn("id", F.monotonically_increasing_id()))
    numbered = edges.join(verts.toDF("a", "x"), "a").join(verts.toDF("b", "y"), "b")
    ends = [F.struct(F.col(s).alias("src"), F.col(d).alias("dst"), "w") for s, d in ("xy", "yx")]
    both = numbered.select(F.explode(F.array(*ends)).alias("l")).select(F.shiftright("l.src", PLACE_BITS).alias("block"), "l.*")
    packed = both.groupBy("block").applyInArrow(_pack_links, "block bigint, links binary")
    links = packed.rdd.map(lambda r: (r["block"], pickle.loads(r["links"]))).partitionBy(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    state = links.mapValues(lambda own: _start(own, n)).persist(StorageLevel.MEMORY_AND_DISK)
    base, weight, kept = (1.0 - damping) / n, 1.0, [state]
    for i in count(1):
        sent = links.join(state, blocks).flatMap(lambda x: _send(*x[1])).groupByKey(blocks)
        state = state.join(sent, blocks).mapValues(lambda x, weight=weight: _receive(*x, base, damping, weight)).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(state)
        weight = 1.0 / (1.0 - damping**2 * weight / (2.0 if i == 1 else 4.0))
        if i % CHECKPOINT_EVERY == 0:
            state.checkpoint()
            change = state.map(lambda x: float(np.max(np.abs(x[1][1] - x[1][2]) / x[1][1]))).max()
            for old in kept[:-1]:
                old.unpersist()
            kept = [state]
            if change < tolerance:
                break
    found = spark.createDataFrame(state.map(lambda x: (x[0], bytearray(x[1][1].tobytes()))), "block bigint, scores binary")
    scores = cut_lineage(found.mapInArrow(_unpack_scores, "id bigint, score double"))
    state.unpersist()
    links.unpersist()
    return verts.join(scores, "id").select("artist", "score")


def hops_from_top_artist(df: DataFrame, sep: str = ";") -> DataFrame:
    """Least number of links from the most credited name to every name it reaches.

    The source is the name on the most rows (a row crediting it twice counts
    once), ties by smallest name.  Breadth-first search, one join per level.
    """
    sets = credit_sets(df, sep)
    counts = sets.select(F.explode("names").alias("artist"), "rows").groupBy("artist").agg(
        F.sum("rows").alias("rows")
    )
    top = counts.orderBy(F.col("rows").desc(), F.col("artist").asc()).limit(1).collect()
    spark = df.sparkSession
    if not top:
        return spark.createDataFrame([], "artist string, hops int")
    source = top[0]["artist"]
    links = cut_lineage(_directed(weighted_edges(df, sep)))
    visited = cut_lineage(spark.createDataFrame([(source, 0)], "artist string, hops int"))
    frontier = visited
    kept = []
    for level in count(1):
        nxt = (
            frontier.join(links, frontier["artist"] == links["src"])
            .select(F.col("dst").alias("artist"))
            .distinct()
            .join(visited, "artist", "left_anti")
            .withColumn("hops", F.lit(level))
        ).persist()
        kept.append(nxt)
        if nxt.limit(1).count() == 0:
            break
        visited = visited.unionByName(nxt)
        if level % CHECKPOINT_EVERY == 0:
            visited = cut_lineage(visited)
            nxt = cut_lineage(nxt)
            for old in kept:
                old.unpersist()
            kept = []
        frontier = nxt
    return visited
