"""Feature effects, against a direct least-squares fit with an indicator for every genre."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators.effects import EFFECT_FEATURES, popularity_effects
from cadence.sources.tables import listings


def direct_fit(tracks):
    rows = tracks.toPandas()
    rows["collaboration"] = rows["artists"].map(lambda a: None if a is None else float(";" in a))
    rows["duration_min"] = rows["duration_ms"] / 60000
    rows = rows.dropna(subset=[*EFFECT_FEATURES, "popularity", "track_genre"])
    genres = np.unique(rows["track_genre"], return_inverse=True)[1]
    x = np.hstack([rows[EFFECT_FEATURES].astype(float).to_numpy(), np.eye(genres.max() + 1)[genres]])
    y = rows["popularity"].astype(float).to_numpy()
    effects, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    variance = ((y - x @ effects) ** 2).sum() / (len(y) - rank)
    errors = np.sqrt(variance * np.linalg.inv(x.T @ x).diagonal())
    return {f: (effects[i], errors[i], len(y)) for i, f in enumerate(EFFECT_FEATURES)}


def test_equals_direct_fit(spark, sf001):
    tracks = listings(spark, sf001)
    got = {r["feature"]: tuple(r)[1:] for r in popularity_effects(tracks).collect()}
    want = direct_fit(tracks)
    assert got.keys() == want.keys()
    for feature, figures in want.items():
        assert got[feature] == pytest.approx(figures, rel=1e-6)


def test_adding_a_constant_changes_nothing(spark, sf001):
    tracks = listings(spark, sf001)
    a, b = ({r["feature"]: r["coefficient"] for r in popularity_effects(t).collect()} for t in (tracks, tracks.withColumn("tempo", F.col("tempo").cast("double") + 1000)))
    assert a == pytest.approx(b, rel=1e-6)


def test_no_unique_solution_gives_nulls(spark, sf001):
    tracks = listings(spark, sf001)
    n = tracks.where(F.col("popularity").isNotNull()).count()
    for odd in (tracks.withColumn("energy", F.col("valence")), tracks.withColumn("tempo", F.lit(7.5)), tracks.limit(3), tracks.limit(0)):
        rows = popularity_effects(odd).collect()
        assert len(rows) == len(EFFECT_FEATURES) and {r["coefficient"] for r in rows} == {r["standard_error"] for r in rows} == {None}
        assert 0 <= rows[0]["listings"] <= n
