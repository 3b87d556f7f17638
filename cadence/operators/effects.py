"""Effects of track features on popularity within genres, all other features held equal.

An ordinary least-squares fit with one intercept per genre needs only the
features' covariances inside each genre.  One pass computes them, centred as
they accumulate, and adds them up over the genres; the equations left have as
many unknowns as there are features.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.stats import as_double

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EFFECT_FEATURES = [
    "explicit", "collaboration", "duration_min", "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
]
#: Smallest eigenvalue of the features' correlation matrix at which the fit counts as unique.
LEAST_EIGENVALUE = 1e-11


def _solve(products: np.ndarray, listings: int, genres: int) -> tuple[list[float | None], list[float | None]]:
    """Coefficients and standard errors from centred cross-products, the target coming last."""
    k = len(products) - 1
    none: list[float | None] = [None] * k
    scale = np.sqrt(products.diagonal()[:k])
    if not np.isfinite(products).all() or not scale.all():
        return none, none
    related = products[:k, :k] / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] <= LEAST_EIGENVALUE:
        return none, none
    inverse = np.linalg.inv(related) / np.outer(scale, scale)
    effects = inverse @ products[:k, k]
    free = listings - genres - k
    if free <= 0:
        return effects.tolist(), none
    rest = max(products[k, k] - effects @ products[:k, k], 0.0)
    return effects.tolist(), np.sqrt(rest / free * inverse.diagonal()).tolist()


def popularity_effects(tracks: DataFrame) -> DataFrame:
    """One row per feature: ``coefficient`` (popularity points per unit), ``standard_error`` and ``listings`` used.

    Rows that lack popularity, genre, artists or a feature are left out.  Both
    figures are NULL when the fit has no unique solution, and the standard
    error also when no degree of freedom is left.
    """
    given = {
        "explicit": as_double("explicit"),
        "collaboration": F.contains("artists", F.lit(";")).cast("double"),
        "duration_min": as_double("duration_ms") / 60000,
    }
    columns = [*EFFECT_FEATURES, "popularity"]
    rows = tracks.select("track_genre", *[given.get(c, as_double(c)).alias(c) for c in columns]).dropna()
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    within = rows.groupBy("track_genre").agg(
        F.count(F.lit(1)).alias("n"), *[F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]
    )
    total = within.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("listings"), F.count(F.lit(1)).alias("genres"),
        F.array(*[F.coalesce(F.sum(F.col(f"c{i}_{j}") * F.col("n")), F.lit(0.0)) for i, j in pairs]).alias("products"),
    )

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                products = np.zeros((len(columns), len(columns)))
                for (i, j), value in zip(pairs, row.products, strict=True):
                    products[i, j] = products[j, i] = value
                effects, errors = _solve(products, row.listings, row.genres)
                yield pd.DataFrame({"feature": EFFECT_FEATURES, "coefficient": effects, "standard_error": errors, "listings": row.listings})

    return total.mapInPandas(solve, "feature string, coefficient double, standard_error double, listings bigint")
