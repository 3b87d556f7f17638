"""Approximate nearest tracks by audio features.

A tree of median splits deals the tracks to regions.  Each split has a margin:
tracks near it go to both sides, to the far one only as possible neighbours.
So a region holds nearly all neighbours of its own tracks, and one task finds
their nearest there without a later merge: every track is shuffled a few times,
its candidates never.  Inside the task the same splits go on, down to blocks
small enough to compare every pair.

The splits between tasks are fitted on a bounded sample of the listings.
Where equal values leave no median to split at, as among very many copies of
one profile, tracks are split at random: each half then holds copies enough.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.schema import UNIT_FEATURES

# The functions on regions run in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tracks of a region, and of a block in which all pairs are compared, about.
REGION, BLOCK = 50_000, 1_500
#: Share of tracks on either side of a split that also go to the other, between regions and inside them.
MARGIN, INNER_MARGIN = 0.1, 0.18
#: Listings on which the splits between regions are fitted, at most about.
SAMPLE = 200_000


def representatives(df: DataFrame, features=UNIT_FEATURES) -> DataFrame:
    """One row per track id: its lowest-numbered listing, if all features are present there."""
    cols = list(features)
    reps = (
        df.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.min(F.struct("number", *[F.col(c).cast("double").alias(c) for c in cols])).alias("r"))
        .select("track_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return reps.where(complete)


class Split(NamedTuple):
    """Points below ``at`` in a column belong to the left, the others to the right; those from ``low`` to ``high`` go to both."""

    column: int
    low: float
    at: float
    high: float


def choose_split(x: np.ndarray, margin: float) -> Split:
    """A split near the median of the widest column that has one; the last column holds random numbers for the case of none."""
    known = x[np.isfinite(x).all(axis=1)]
    x = known if len(known) else np.nan_to_num(x)
    low, at, high = np.quantile(x[:, :-1], [0.5 - margin, 0.5, 0.5 + margin], axis=0)
    left, near_left, near_right = (x[:, :-1] < at).mean(axis=0), (x[:, :-1] < high).mean(axis=0), (x[:, :-1] >= low).mean(axis=0)
    even = (abs(left - 0.5) < 0.2) & (near_left < 0.7 + margin) & (near_right < 0.7 + margin)
    if not even.any():
        middle = float(np.median(x[:, -1]))
        return Split(x.shape[1] - 1, middle, middle, middle)
    k = int(np.argmax(np.where(even, x[:, :-1].std(axis=0), -1.0)))
    return Split(k, float(low[k]), float(at[k]), float(high[k]))


def _sides(split: Split, x: np.ndarray, rows: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows on each side of a split, and which of them belong there."""
    value = x[rows, split.column]
    for near, inside in ((value < split.high, value < split.at), (~(value < split.low), ~(value < split.at))):
        yield rows[near], (own & inside)[near]


def fit_regions(x: np.ndarray, levels: int) -> list[Split]:
    """Splits of a full binary tree, level by level: those below number k are 2k + 1 and 2k + 2."""
    splits, parts = [], [x]
    for _ in range(levels):
        found = [choose_split(part if len(part) else x, MARGIN) for part in parts]
        splits += found
        parts = [part[side] for part, s in zip(parts, found) for side in (part[:, s.column] < s.at, part[:, s.column] >= s.at)]
    return splits


def _deal(splits: list[Split], x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each region with the rows near it, and which of them belong to it."""
    waiting = [(0, np.arange(len(x)), np.ones(len(x), bool))]
    while waiting:
        k, rows, own = waiting.pop()
        if k >= len(splits):
            yield k, rows, own
        else:
            waiting += [(2 * k + 1 + side, *part) for side, part in enumerate(_sides(splits[k], x, rows, own))]


def _nearest(x: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the rows of one region that belong to it: row, neighbour and distance, in order of distance."""
    waiting = [(np.arange(len(x)), own)]
    while waiting:
        rows, own = waiting.pop()
        if own.sum() > BLOCK:
            waiting += _sides(choose_split(x[rows[own]], INNER_MARGIN), x, rows, own)
            continue
        m, points = min(k, len(rows) - 1), x[rows, :-1]
        if m < 1 or not own.any():
            continue
        asked, square = np.flatnonzero(own), np.einsum("ij,ij->i", points, points)
        for at in np.array_split(asked, 1 + len(asked) // 256):
            far = square - 2.0 * (points[at] @ points.T)  # the asked point's own square changes no order
            far[np.arange(len(at)), at] = np.inf
            found = np.sort(np.argpartition(far, m - 1, axis=1)[:, :m], axis=1)
            distance = np.sqrt(((points[at][:, None] - points[found]) ** 2).sum(axis=2))
            order = np.argsort(distance, axis=1, kind="stable")
            yield np.repeat(rows[at], m), rows[np.take_along_axis(found, order, 1)].ravel(), np.take_along_axis(distance, order, 1).ravel()


def audio_neighbors(df: DataFrame, k: int = 10, features=UNIT_FEATURES) -> DataFrame:
    """For each track, up to ``k`` other tracks ranked by Euclidean feature distance.

    Reported distances are exact for the reported pairs; the neighbour sets
    are approximate (see the module notes).
    """
    cols = list(features)
    listed = df.where(F.col("track_id").isNotNull()).select("track_id", *[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    chance = (F.pmod(F.xxhash64("track_id"), F.lit(1 << 20)) / (1 << 20)).alias("chance")
    n = listed.count()
    levels = max(0, int(np.ceil(np.log2(max(n, 1) / REGION))))
    splits = []
    if levels:
        sample = listed.sample(min(1.0, SAMPLE / n), seed=11).select(*cols, chance).toPandas().to_numpy(float)
        splits = fit_regions(sample, levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, batch.num_columns)])
            single = x.astype(np.float32)
            points = single if (single == x).all() else x  # most catalogs hold single precision
            for region, rows, own in _deal(splits, x):
                packed = pa.array([p.tobytes() for p in points[rows]], pa.binary())
                yield pa.record_batch({"region": np.full(len(rows), region), "own": own, "track_id": batch.column(0).take(pa.array(rows)), "point": packed})

    def search(region: pa.Table) -> pa.Table:
        region = region.take(pc.sort_indices(region["track_id"])).combine_chunks()
        size = len(cols) + 1
        x = np.array([np.frombuffer(p, np.float32 if len(p) == 4 * size else np.float64) for p in region["point"].to_pylist()], float)
        found = list(_nearest(x, region["own"].to_numpy(), k))
        row, near, distance = (np.concatenate([np.zeros(0, kind), *part]) for kind, part in zip((int, int, float), zip(*found) if found else [()] * 3))
        rank = np.arange(len(row)) - np.maximum.accumulate(np.where(np.diff(row, prepend=-1) != 0, np.arange(len(row)), 0))
        ids = region["track_id"]
        return pa.table({"track_id": ids.take(pa.array(row)), "rank": (rank + 1).astype(np.int32), "neighbor_track_id": ids.take(pa.array(near)), "distance": distance})

    dealt = representatives(df, cols).select("track_id", *cols, chance).mapInArrow(deal, "region bigint, own boolean, track_id string, point binary")
    return (
        dealt.repartition(2 << levels, "region")
        .groupBy("region")
        .applyInArrow(search, "track_id string, rank int, neighbor_track_id string, distance double")
    )
