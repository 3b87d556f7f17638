"""Applying the listing change feed: merged table, version history, anomalies.

Changes apply in (changed_at, change_id) order; arrival order is ignored.
The merge needs no sequential replay: the last insert or delete of a listing
fixes whether it exists and its base values, and each column then takes the
last non-NULL update after that point.  History and anomaly checks need the
state after every change, computed with windows over each listing's changes;
listings without changes never enter those windows, so the shuffle is sized
by the feed, not by the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.schema import VALUE_COLUMNS

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def _order_key() -> Column:
    return F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("id"))


def merge_changes(listings: DataFrame, changes: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """The listing table after applying every change; one row per listing that exists.

    Both tables hold ``number`` and the value ``columns``.
    """
    ch = changes.select(
        F.col("number").cast("bigint").alias("number"), "op", _order_key().alias("ok"), *columns
    )
    resets = (
        ch.where(F.col("op").isin(INSERT, DELETE))
        .groupBy("number")
        .agg(F.max(F.struct("ok", "op", *columns)).alias("r"))
    )
    upd = ch.where(F.col("op") == UPDATE).join(resets, "number", "left").where(
        F.col("r").isNull() | (F.col("ok") > F.col("r.ok"))
    )
    # Last non-NULL value of each column among the updates after the last reset.
    last_upd = upd.groupBy("number").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("ok"), F.col(c).alias("v")))).alias(f"u_{c}")
        for c in columns
    ])
    summary = resets.join(last_upd, "number", "full")
    # The table is read and shuffled once: a listing without changes meets no
    # summary and keeps its values.
    base = listings.select(F.col("number").cast("bigint").alias("number"), F.lit(True).alias("_base"), *columns)
    j = base.join(summary, "number", "full")
    reset_op = F.col("r.op")
    exists = (
        F.when(reset_op == DELETE, F.lit(False))
        .when(reset_op == INSERT, F.lit(True))
        .otherwise(F.coalesce(F.col("_base"), F.lit(False)))
    )
    out = [F.col("number")]
    for c in columns:
        start = F.when(reset_op == INSERT, F.col(f"r.{c}")).otherwise(F.col(c))
        out.append(F.coalesce(F.col(f"u_{c}.v"), start).alias(c))
    return j.where(exists).select(*out)


def _states(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """State of a listing after each of its events (base row, then changes in order).

    Only listings that have changes are processed.  Columns: number, change_id,
    op, changed_at, exists_before, exists, changed (whether the event altered
    the listing), and the 20 values after the event.
    """
    ch = changes.select(
        F.col("number").cast("bigint").alias("number"), "change_id", "op", "changed_at", *VALUE_COLUMNS
    )
    touched = ch.select("number").distinct()
    base = (
        listings.select(F.col("number").cast("bigint").alias("number"), *VALUE_COLUMNS)
        .join(touched, "number", "left_semi")
        .select("number", F.lit(None).cast("bigint").alias("change_id"), F.lit("base").alias("op"),
                F.lit(None).cast("timestamp").alias("changed_at"), *VALUE_COLUMNS)
    )
    ev = base.unionByName(ch)
    order = [F.col("changed_at").asc_nulls_first(), F.col("change_id").asc_nulls_first()]
    w_run = Window.partitionBy("number").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    is_reset = F.col("op").isin("base", INSERT, DELETE)
    ev = ev.withColumn("_seg", F.sum(is_reset.cast("int")).over(w_run))
    w_seg = Window.partitionBy("number", "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seg_op = F.first(F.when(is_reset, F.col("op")), ignorenulls=True).over(w_seg)
    ev = ev.withColumn("_seg_op", seg_op)
    exists = F.coalesce(F.col("_seg_op").isin("base", INSERT), F.lit(False))
    vals = []
    for c in VALUE_COLUMNS:
        reset_val = F.first(F.when(is_reset, F.struct(F.col(c).alias("v"))), ignorenulls=True).over(w_seg)
        upd_val = F.last(F.when(F.col("op") == UPDATE, F.col(c)), ignorenulls=True).over(w_seg)
        vals.append(F.when(exists, F.coalesce(upd_val, reset_val["v"])).alias(c))
    st = ev.select("number", "change_id", "op", "changed_at", exists.alias("exists"), *vals)
    w_prev = Window.partitionBy("number").orderBy(*order)
    prev_exists = F.coalesce(F.lag("exists").over(w_prev), F.lit(False))
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.lag(F.col(c)).over(w_prev).eqNullSafe(F.col(c))
    changed = F.when(F.col("op") == "base", F.lit(True)).otherwise(
        (F.col("exists") != prev_exists) | (F.col("exists") & ~same)
    )
    return st.select(
        "number", "change_id", "op", "changed_at", prev_exists.alias("exists_before"), "exists",
        changed.alias("changed"), *VALUE_COLUMNS,
    )


def version_history(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every listing with its validity interval.

    Version 0 is the stored row (valid_from NULL); each change that creates a
    listing or alters a value starts the next version; a delete ends the
    current one.  Zero-length versions are kept.
    """
    st = _states(listings, changes)
    order = [F.col("changed_at").asc_nulls_first(), F.col("change_id").asc_nulls_first()]
    w = Window.partitionBy("number").orderBy(*order)
    newest_first = Window.partitionBy("number").orderBy(F.col("changed_at").desc_nulls_last(), F.col("change_id").desc_nulls_last())
    starts = F.col("changed") & F.col("exists")
    boundary = F.col("changed")  # starts a version, or ends one by deleting
    st = st.select(
        "*",
        F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_n"),
        # Read backwards, the next boundary is a running value.
        F.last(F.when(boundary, F.col("changed_at")), ignorenulls=True)
        .over(newest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("valid_to"),
        F.max(F.col("op") == "base").over(Window.partitionBy("number")).alias("_has_base"),
    )
    touched_versions = st.where(starts).select(
        "number",
        (F.col("_n") - F.when(F.col("_has_base"), 1).otherwise(0)).cast("int").alias("version"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *VALUE_COLUMNS,
    )
    untouched = (
        listings.select(F.col("number").cast("bigint").alias("number"), *VALUE_COLUMNS)
        .join(changes.select(F.col("number").cast("bigint").alias("number")), "number", "left_anti")
        .select(
            "number", F.lit(0).alias("version"), F.lit(None).cast("timestamp").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"), *VALUE_COLUMNS,
        )
    )
    return touched_versions.unionByName(untouched)


def feed_anomalies(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that are replays, ties, late arrivals, or do not fit the listing's state."""
    ch = changes.select(F.col("number").cast("bigint").alias("number"), "change_id", "op", "changed_at",
                        *VALUE_COLUMNS)
    content = ["number", "op", "changed_at", *VALUE_COLUMNS]
    # A replay repeats an earlier change exactly: compare with the first change
    # id of its content (a partial aggregate, so many replays of one change do
    # not pile into one sorted window), joined back NULL-safely.
    first = ch.groupBy(*content).agg(F.min("change_id").alias("_first"))
    same = [ch[c].eqNullSafe(first[c]) for c in content]
    replays = ch.join(first, same).select(ch["change_id"], (ch["change_id"] > first["_first"]).alias("_replay"))
    variants = ch.groupBy("number", "changed_at").agg(
        F.count_distinct(F.struct("op", *VALUE_COLUMNS)).alias("_variants")
    )
    w_arrival = Window.partitionBy("number").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    late = F.max("changed_at").over(w_arrival) > F.col("changed_at")
    flags = ch.select("change_id", "number", "changed_at", late.alias("_late"))
    flags = flags.join(variants, ["number", "changed_at"]).join(replays, "change_id")
    st = _states(listings, changes).where(F.col("op") != "base").select("change_id", "op", "exists_before")
    labels = F.array_compact(F.array(
        F.when(F.col("exists_before") & (F.col("op") == INSERT), F.lit("insert_existing")),
        F.when(~F.col("exists_before") & (F.col("op") == UPDATE), F.lit("update_missing")),
        F.when(~F.col("exists_before") & (F.col("op") == DELETE), F.lit("delete_missing")),
        F.when(F.col("_late"), F.lit("late_arrival")),
        F.when(F.col("_replay"), F.lit("replay")),
        F.when(F.col("_variants") > 1, F.lit("tie")),
    ))
    return (
        flags.join(st, "change_id")
        .select("change_id", "number", "op", "changed_at", F.array_sort(labels).alias("anomalies"))
        .where(F.size("anomalies") > 0)
    )



# ------------------------------------------------------------ equivalent SQL (DuckDB), used by the tests

def _q(c: str) -> str:
    return f'"{c}"'


# Order key of a change as one number: changed_at in microseconds, then change_id.
_KEY = "(epoch_us(changed_at)::HUGEINT * 10000000000000 + change_id)"

CATALOG_MERGE_CHANGES_SQL = f"""
WITH reset AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY changed_at DESC, change_id DESC) AS rk
    FROM listing_changes WHERE op IN ('insert', 'delete')
  ) WHERE rk = 1
), upd AS (
  SELECT u.* FROM listing_changes u LEFT JOIN reset r ON u.number = r.number
  WHERE u.op = 'update'
    AND (r.number IS NULL OR u.changed_at > r.changed_at
         OR (u.changed_at = r.changed_at AND u.change_id > r.change_id))
), vals AS (
  SELECT number, {", ".join(f"arg_max({_q(c)}, {_KEY}) FILTER (WHERE {_q(c)} IS NOT NULL) AS u_{c}" for c in VALUE_COLUMNS)}
  FROM upd GROUP BY number
), s AS (
  SELECT coalesce(r.number, v.number) AS number, r.op AS r_op,
         {", ".join(f"r.{_q(c)} AS r_{c}" for c in VALUE_COLUMNS)},
         {", ".join(f"v.u_{c}" for c in VALUE_COLUMNS)}
  FROM reset r FULL JOIN vals v ON r.number = v.number
)
SELECT coalesce(b.number, s.number)::BIGINT AS number,
       {", ".join(f"CASE WHEN s.r_op = 'insert' THEN coalesce(s.u_{c}, s.r_{c}) ELSE coalesce(s.u_{c}, b.{_q(c)}) END AS {_q(c)}" for c in VALUE_COLUMNS)}
FROM track_listings b FULL JOIN s ON b.number = s.number
WHERE CASE WHEN s.r_op = 'delete' THEN FALSE WHEN s.r_op = 'insert' THEN TRUE ELSE b.number IS NOT NULL END
"""

_VALS = ", ".join(_q(c) for c in VALUE_COLUMNS)

CHANGE_FEED_ANOMALIES_SQL = f"""
WITH o AS (
  SELECT c.change_id, c.number::BIGINT AS number, c.op, c.changed_at,
         last_value(CASE WHEN c.op IN ('insert', 'delete') THEN c.op END IGNORE NULLS) OVER (
           PARTITION BY c.number ORDER BY c.changed_at, c.change_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_reset,
         max(c.changed_at) OVER (PARTITION BY c.number ORDER BY c.change_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_latest,
         row_number() OVER (PARTITION BY c.number, c.op, c.changed_at, {", ".join("c." + _q(v) for v in VALUE_COLUMNS)}
                            ORDER BY c.change_id) AS copy_rank,
         EXISTS (SELECT 1 FROM track_listings t WHERE t.number = c.number) AS in_base
  FROM listing_changes c
), v AS (
  SELECT number, changed_at, count(*) AS variants
  FROM (SELECT DISTINCT number, changed_at, op, {_VALS} FROM listing_changes) GROUP BY number, changed_at
), l AS (
  SELECT o.*, v.variants,
         CASE WHEN prev_reset = 'insert' THEN TRUE WHEN prev_reset = 'delete' THEN FALSE ELSE in_base END AS ex
  FROM o JOIN v ON o.number = v.number AND o.changed_at = v.changed_at
)
SELECT change_id, number, op, changed_at, anomalies FROM (
  SELECT change_id, number, op, changed_at,
         list_sort(list_filter([
           CASE WHEN ex AND op = 'insert' THEN 'insert_existing' END,
           CASE WHEN NOT ex AND op = 'update' THEN 'update_missing' END,
           CASE WHEN NOT ex AND op = 'delete' THEN 'delete_missing' END,
           CASE WHEN prev_latest > changed_at THEN 'late_arrival' END,
           CASE WHEN copy_rank > 1 THEN 'replay' END,
           CASE WHEN variants > 1 THEN 'tie' END
         ], lambda x: x IS NOT NULL)) AS anomalies
  FROM l
) WHERE len(anomalies) > 0
"""

_ORDER = "ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST"
_RESET = "op IN ('base', 'insert', 'delete')"

CATALOG_VERSION_HISTORY_SQL = f"""
WITH ch AS (
  SELECT number::BIGINT AS number, change_id, op, changed_at, {_VALS} FROM listing_changes
), ev AS (
  SELECT number::BIGINT AS number, NULL::BIGINT AS change_id, 'base' AS op, NULL::TIMESTAMPTZ AS changed_at, {_VALS}
  FROM track_listings WHERE number IN (SELECT number FROM ch)
  UNION ALL SELECT * FROM ch
), seg AS (
  SELECT *, sum(CASE WHEN {_RESET} THEN 1 ELSE 0 END) OVER (PARTITION BY number {_ORDER} ROWS UNBOUNDED PRECEDING) AS g
  FROM ev
), st AS (
  SELECT number, change_id, op, changed_at,
         coalesce(first_value(op) OVER w IN ('base', 'insert'), FALSE) AS ex,
         {", ".join(
             f"CASE WHEN coalesce(first_value(op) OVER w IN ('base', 'insert'), FALSE) THEN coalesce("
             f"last_value(CASE WHEN op = 'update' THEN {_q(c)} END IGNORE NULLS) OVER w, first_value({_q(c)}) OVER w) END AS {_q(c)}"
             for c in VALUE_COLUMNS)}
  FROM seg
  WINDOW w AS (PARTITION BY number, g {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ch2 AS (
  SELECT *,
         CASE WHEN op = 'base' THEN TRUE
              ELSE ex <> coalesce(lag(ex) OVER p, FALSE)
                   OR (ex AND ({" OR ".join(f"{_q(c)} IS DISTINCT FROM lag({_q(c)}) OVER p" for c in VALUE_COLUMNS)}))
         END AS changed,
         bool_or(op = 'base') OVER (PARTITION BY number) AS has_base
  FROM st
  WINDOW p AS (PARTITION BY number {_ORDER})
), v AS (
  SELECT *,
         sum(CASE WHEN changed AND ex THEN 1 ELSE 0 END) OVER (PARTITION BY number {_ORDER} ROWS UNBOUNDED PRECEDING) AS n,
         first_value(CASE WHEN changed THEN changed_at END IGNORE NULLS) OVER (
           PARTITION BY number {_ORDER} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM ch2
)
SELECT number, (n - CASE WHEN has_base THEN 1 ELSE 0 END)::INT AS version, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current, {_VALS}
FROM v WHERE changed AND ex
UNION ALL
SELECT number::BIGINT, 0, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ, TRUE, {_VALS}
FROM track_listings WHERE number NOT IN (SELECT number FROM ch)
"""
