"""Delivered files whose content differs from that of the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.schema import NUMERIC_COLUMNS
from cadence.sources.feed import FEED_TYPED_LOAD_SQL

NUMBERS = [c for c in NUMERIC_COLUMNS if c != "number"]
LABELS = ["explicit", "track_genre"]


def _running_total(values: DataFrame) -> DataFrame:
    """Add ``upto``: how many values of the column lie at or below each number.

    Numbers are summed within narrow ranges first, so no task sorts all values of a column.
    """
    ranged = values.withColumn("range", F.floor(F.signum("number") * F.log1p(F.abs("number")) * 500))
    ranges = ranged.groupBy("column", "range").agg(F.sum("all_n").alias("range_n"))
    below = F.sum("range_n").over(Window.partitionBy("column").orderBy("range")) - F.col("range_n")
    within = F.sum("all_n").over(Window.partitionBy("column", "range").orderBy("number"))
    return ranged.join(ranges.select("column", "range", below.alias("below")), ["column", "range"]).select(
        "column", "number", "all_n", (F.col("below") + within).alias("upto")
    )


def feed_drift(typed: DataFrame) -> DataFrame:
    """How far each file's values lie from those of all files, per column of the typed feed.

    Numbers: the largest gap between the two cumulative distributions.  Labels:
    half the summed differences between the two shares.  Both lie in 0 to 1,
    and are NULL for a file without values.
    """
    number, label = F.lit(None).cast("double"), F.lit(None).cast("string")
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("number"), label.alias("label")) for c in NUMBERS]
    cells += [F.struct(F.lit(c).alias("column"), number.alias("number"), F.col(c).cast("string").alias("label")) for c in LABELS]
    counts = typed.select("source_file", F.inline(F.array(*cells))).groupBy("column", "source_file", "number", "label").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("number").isNotNull() | F.col("label").isNotNull()
    files = counts.groupBy("column", "source_file").agg(F.sum("n").alias("data_records"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("file_total"))
    totals = counts.where(filled).groupBy("column").agg(F.sum("n").alias("total"))  # one row per column

    def shared(value: str, everywhere: DataFrame) -> DataFrame:
        own = counts.where(F.col(value).isNotNull()).select("column", "source_file", value, "n")
        return own.join(everywhere, ["column", value]).join(files, ["column", "source_file"]).join(F.broadcast(totals), "column")

    def every(value: str) -> DataFrame:
        return counts.where(F.col(value).isNotNull()).groupBy("column", value).agg(F.sum("n").alias("all_n"))

    upto = F.sum("n").over(Window.partitionBy("column", "source_file").orderBy("number"))
    at = F.abs(F.col("file_upto") / F.col("file_total") - F.col("upto") / F.col("total"))
    before = F.abs((F.col("file_upto") - F.col("n")) / F.col("file_total") - (F.col("upto") - F.col("all_n")) / F.col("total"))
    numbers = shared("number", _running_total(every("number"))).withColumn("file_upto", upto)
    numbers = numbers.groupBy("column", "source_file").agg(F.max(F.greatest(at, before)).alias("distance"))
    own, everywhere = F.col("n") / F.col("file_total"), F.col("all_n") / F.col("total")
    # Labels that the file lacks differ by their whole share: what is left of 1.
    labels = shared("label", every("label")).groupBy("column", "source_file").agg(
        ((F.sum(F.abs(own - everywhere)) + 1 - F.sum(everywhere)) / 2).alias("distance")
    )
    return files.join(numbers.unionByName(labels), ["column", "source_file"], "left").select(
        "source_file", "column", "data_records", (1 - F.col("file_total") / F.col("data_records")).alias("null_share"), "distance"
    )


# ------------------------------------------------------------ equivalent SQL (DuckDB), used by the tests


def _number_sql(c: str) -> str:
    return f"""
SELECT f.source_file, '{c}' AS "column", f.records, f.nulls / f.records AS null_share, d.distance
FROM (SELECT source_file, count(*) AS records, count(*) - count("{c}") AS nulls FROM typed GROUP BY ALL) f
LEFT JOIN (
  SELECT source_file, max(abs(own / own_total - every / total)) AS distance FROM (
    SELECT s.source_file, v.x, s.own_total, v.every, v.total,
           (SELECT count(*) FROM typed t WHERE t.source_file = s.source_file AND t."{c}" <= v.x) AS own
    FROM (SELECT source_file, count("{c}") AS own_total FROM typed GROUP BY ALL HAVING count("{c}") > 0) s,
         (SELECT DISTINCT "{c}" AS x, count(*) OVER (ORDER BY "{c}") AS every, count(*) OVER () AS total FROM typed WHERE "{c}" IS NOT NULL) v
  ) GROUP BY source_file
) d ON f.source_file = d.source_file"""


def _label_sql(c: str) -> str:
    return f"""
SELECT f.source_file, '{c}', f.records, f.nulls / f.records, d.distance
FROM (SELECT source_file, count(*) AS records, count(*) - count("{c}") AS nulls FROM typed GROUP BY ALL) f
LEFT JOIN (
  SELECT source_file, sum(abs(own / own_total - every / total)) / 2 AS distance FROM (
    SELECT s.source_file, s.own_total, v.every, v.total,
           (SELECT count(*) FROM typed t WHERE t.source_file = s.source_file AND t."{c}" = v.x) AS own
    FROM (SELECT source_file, count("{c}") AS own_total FROM typed GROUP BY ALL HAVING count("{c}") > 0) s,
         (SELECT "{c}" AS x, count(*) AS every, sum(count(*)) OVER () AS total FROM typed WHERE "{c}" IS NOT NULL GROUP BY ALL) v
  ) GROUP BY source_file
) d ON f.source_file = d.source_file"""


FEED_DRIFT_SQL = f"WITH typed AS MATERIALIZED ({FEED_TYPED_LOAD_SQL})" + "\nUNION ALL".join([*map(_number_sql, NUMBERS), *map(_label_sql, LABELS)])
