"""Bringing the catalog up to date from both of its feeds, and what that does to the findings.

Listing changes and popularity observations both set a listing's popularity.
Each popularity therefore carries the time it dates from, and the newest known
value wins, whichever feed it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators import cohorts, contrasts, segments
from cadence.operators.changes import CATALOG_MERGE_CHANGES_SQL, merge_changes
from cadence.operators.snapshots import LATEST_POPULARITY_SQL, latest_popularity
from cadence.schema import LISTING_COLUMNS, VALUE_COLUMNS


def refresh_catalog(listings: DataFrame, changes: DataFrame, snaps: DataFrame) -> DataFrame:
    """Listings after all changes, each with its newest known popularity and ``popularity_at``, the time that dates from.

    A popularity set by a change dates from that change; one from ``listings``
    has no date unless the table brings its own ``popularity_at``, and any
    observation of the track replaces it.  Refreshing the result again with the
    same feeds changes nothing.
    """
    if "popularity_at" not in listings.columns:
        listings = listings.withColumn("popularity_at", F.lit(None).cast("timestamp"))
    # The date is merged like any other value: a change that leaves popularity as it is leaves its date too.
    dated = changes.withColumn("popularity_at", F.when(F.col("popularity").isNotNull(), F.col("changed_at")))
    merged = merge_changes(listings, dated, [*VALUE_COLUMNS, "popularity_at"])
    known = F.col("popularity").isNotNull() & (F.col("popularity_at") >= F.col("_obs_at"))
    newer = F.col("_obs_at").isNotNull() & ~F.coalesce(known, F.lit(False))
    fresh = merged.join(latest_popularity(snaps), "track_id", "left").withColumns({
        "popularity": F.when(newer, F.col("_new_pop")).otherwise(F.col("popularity")),
        "popularity_at": F.when(newer, F.col("_obs_at")).when(F.col("popularity").isNotNull(), F.col("popularity_at")),
    })
    return fresh.select(*LISTING_COLUMNS, "popularity_at")


def verdicts(tracks: DataFrame) -> DataFrame:
    """What six analyses conclude about a listing table: ``analysis``, ``subject`` and ``verdict`` as text.

    The subject is a genre or a listing's number; NULL for rows without a
    genre and for conclusions about the whole table.
    """
    whole = F.lit(None).cast("string")
    found = [
        ("tempo_sweet_spot", segments.tempo_sweet_spot(tracks, n=5), F.col("track_genre"), "best_tempo_range"),
        ("explicit_effect_by_genre", segments.explicit_effect(tracks), F.col("track_genre"), "explicit_effect"),
        ("longest_danceable_tracks", contrasts.longest_danceable(tracks, k=10), F.col("number").cast("string"), "is_more_popular_than_genre_avg"),
        ("valence_gap_consistency", segments.valence_gap_consistency(tracks, width=10), whole, "consistent"),
        ("consistency_specialization_correlation", cohorts.consistency_specialization_correlation(tracks), whole, "label"),
        ("cohort_comparison", cohorts.cohort_comparison(tracks), whole, "conclusion"),
    ]
    parts = [rows.select(F.lit(name).alias("analysis"), subject.alias("subject"), F.col(verdict).cast("string").alias("verdict")) for name, rows, subject, verdict in found]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total


def compare_verdicts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Verdicts on two states of the listing table side by side, and whether each ``changed``.

    A subject that only one of them has gets a NULL verdict for the other.
    """
    both = verdicts(before).withColumn("new", F.lit(False)).unionByName(verdicts(after).withColumn("new", F.lit(True)))
    sides = both.groupBy("analysis", "subject").agg(
        F.max(F.when(~F.col("new"), F.col("verdict"))).alias("verdict_before"),
        F.max(F.when(F.col("new"), F.col("verdict"))).alias("verdict_after"),
    )
    return sides.withColumn("changed", ~F.col("verdict_before").eqNullSafe(F.col("verdict_after")))


# ------------------------------------------------------------ equivalent SQL (DuckDB), used by the tests

_LISTING = ", ".join(f'm."{c}"' for c in LISTING_COLUMNS if c != "popularity")

CATALOG_REFRESH_SQL = f"""
WITH merged AS ({CATALOG_MERGE_CHANGES_SQL}),
last_reset AS (
  SELECT number, max((changed_at, change_id)) AS at FROM listing_changes WHERE op IN ('insert', 'delete') GROUP BY number
), dates AS (
  SELECT c.number, max(c.changed_at) AS at
  FROM listing_changes c LEFT JOIN last_reset r ON c.number = r.number
  WHERE c.op IN ('insert', 'update') AND c.popularity IS NOT NULL AND (r.at IS NULL OR (c.changed_at, c.change_id) >= r.at)
  GROUP BY c.number
), latest AS ({LATEST_POPULARITY_SQL}),
fresh AS (
  SELECT {_LISTING}, m.popularity AS old, d.at AS old_at, l.p, l.at AS seen_at,
         l.at IS NOT NULL AND (m.popularity IS NULL OR d.at IS NULL OR d.at < l.at) AS newer
  FROM merged m LEFT JOIN dates d ON m.number = d.number LEFT JOIN latest l ON m.track_id = l.track_id
), valued AS (
  SELECT *, CASE WHEN newer THEN p ELSE old END AS popularity,
         CASE WHEN newer THEN seen_at WHEN old IS NOT NULL THEN old_at END AS popularity_at
  FROM fresh
)
SELECT {", ".join(f'"{c}"' for c in LISTING_COLUMNS)}, popularity_at FROM valued
"""

VERDICTS_SQL = f"""
SELECT 'tempo_sweet_spot' AS analysis, track_genre AS subject, best_tempo_range AS verdict FROM ({segments.TEMPO_SWEET_SPOT_SQL})
UNION ALL SELECT 'explicit_effect_by_genre', track_genre, explicit_effect FROM ({segments.EXPLICIT_EFFECT_SQL})
UNION ALL SELECT 'longest_danceable_tracks', number::VARCHAR, is_more_popular_than_genre_avg::VARCHAR FROM ({contrasts.LONGEST_DANCEABLE_SQL})
UNION ALL SELECT 'valence_gap_consistency', NULL, consistent::VARCHAR FROM ({segments.VALENCE_GAP_CONSISTENCY_SQL})
UNION ALL SELECT 'consistency_specialization_correlation', NULL, label FROM ({cohorts.CONSISTENCY_SPECIALIZATION_CORRELATION_SQL})
UNION ALL SELECT 'cohort_comparison', NULL, conclusion FROM ({cohorts.COHORT_COMPARISON_SQL})
"""
