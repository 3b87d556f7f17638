"""Column profiles of any table, shaped by column kind.

Numeric statistics and quantile sketches for all numeric columns come from one
global aggregate (one scan, partial aggregation on every task).  Value
frequencies for text and boolean columns come from one unpivoted
``(column, value)`` aggregate, which keeps NULL as a value; the per-column
top-k is ``row_number() <= k`` over that aggregate, which Spark runs with a
per-partition group limit before the ranking shuffle, so no task sorts every
distinct value of a column.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.schema import BOOLEAN_COLUMNS, LISTING_COLUMNS, NUMERIC_COLUMNS, STRING_COLUMNS


def _accuracy(relative_error: float) -> int:
    # Spark's sketch guarantees rank error 1/accuracy; keep a tenfold margin.
    return max(100, int(math.ceil(10.0 / relative_error)))


def _quartile_expr(c: str, relative_error: float):
    x = F.col(c).cast("double")
    if relative_error == 0:
        return F.array(*[
            F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY CAST(`{c}` AS DOUBLE))")
            for p in (0.25, 0.5, 0.75)
        ])
    return F.percentile_approx(x, [0.25, 0.5, 0.75], _accuracy(relative_error))


def numeric_profile(df: DataFrame, cols=NUMERIC_COLUMNS, relative_error: float = 0.01) -> DataFrame:
    """Per numeric column, from one aggregate: count, NULL count, mean, sample stddev,
    min, max (DOUBLE) and quartiles with IQR.

    Quartiles are values of the column within ``relative_error`` rank error;
    with 0 they are exact (``percentile_disc``).
    """
    structs = []
    for c in cols:
        x = F.col(c).cast("double")
        structs.append(F.struct(
            F.lit(c).alias("column"),
            F.count(x).alias("count"),
            F.count_if(x.isNull()).alias("null_count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
            _quartile_expr(c, relative_error).alias("q"),
        ))
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s")).select(
        "column", "count", "null_count", "mean", "stddev", "min", "max",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        (F.col("q")[2] - F.col("q")[0]).alias("iqr"),
    )


def numeric_summary(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: non-NULL count, NULL count, mean, sample stddev, min, max (DOUBLE)."""
    structs = []
    for c in cols:
        x = F.col(c).cast("double")
        structs.append(F.struct(
            F.lit(c).alias("column"),
            F.count(x).alias("count"),
            F.count_if(x.isNull()).alias("null_count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        ))
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s"))


def quartiles(df: DataFrame, cols=NUMERIC_COLUMNS, relative_error: float = 0.01) -> DataFrame:
    """Per numeric column: Q1, median, Q3 (values of the column within the rank error) and IQR.

    With ``relative_error`` 0 the quartiles are exact (``percentile_disc``).
    """
    structs = [F.struct(F.lit(c).alias("column"), _quartile_expr(c, relative_error).alias("q")) for c in cols]
    return df.agg(F.array(*structs).alias("s")).select(F.inline("s")).select(
        "column",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        (F.col("q")[2] - F.col("q")[0]).alias("iqr"),
    )


def null_counts(df: DataFrame, cols=None) -> DataFrame:
    """Per column: NULL count and share of all rows (empty strings and NaN are values)."""
    cols = list(cols) if cols is not None else df.columns
    total = F.count(F.lit(1))
    structs = [
        F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("null_count"))
        for c in cols
    ]
    return (
        df.agg(total.alias("_n"), F.array(*structs).alias("s"))
        .select("_n", F.inline("s"))
        .select("column", "null_count", F.try_divide(F.col("null_count"), F.col("_n")).alias("null_share"))
    )


def value_frequencies(df: DataFrame, cols) -> DataFrame:
    """``(column, value, count)`` for every distinct value of every listed column, NULL included."""
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("s")
    ).select("s.*")
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def distinct_counts(df: DataFrame, cols=STRING_COLUMNS) -> DataFrame:
    """Per column: exact number of distinct values, NULL counted as a value."""
    return value_frequencies(df, cols).groupBy("column").agg(F.count(F.lit(1)).alias("distinct_count"))


def _freq_order():
    return [F.col("count").desc(), F.col("value").asc_nulls_last()]


def _ranked(freq: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy("column").orderBy(*_freq_order()))


def top_values(df: DataFrame, cols=STRING_COLUMNS, k: int = 5) -> DataFrame:
    """Per text column: its ``k`` most frequent values (NULL is a value) and its distinct count.

    Ties by value (code point order), NULL after non-NULL values of equal
    count.  The frequency aggregate is shared by the ranking and the distinct
    counts; ``row_number() <= k`` keeps at most k rows per column in each task
    before the ranking shuffle.
    """
    freq = value_frequencies(df, cols)
    distinct = freq.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_count"))
    tops = freq.withColumn("rank", _ranked(freq)).where(F.col("rank") <= k)
    return tops.join(F.broadcast(distinct), "column").select(  # one row per column
        "column", F.col("rank").cast("int").alias("rank"), "value", "count", "distinct_count"
    )


def boolean_frequencies(df: DataFrame, col: str = "explicit") -> DataFrame:
    """Full frequency table of a boolean column, NULL included; count desc, then false, true, NULL."""
    return (
        df.groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    )


_FREQ_TYPE = T.ArrayType(T.StructType([
    T.StructField("value", T.StringType()), T.StructField("count", T.LongType())
]))


def profile_table(
    df: DataFrame,
    numeric=NUMERIC_COLUMNS,
    string=STRING_COLUMNS,
    boolean=BOOLEAN_COLUMNS,
    k: int = 5,
    relative_error: float = 0.01,
) -> DataFrame:
    """One profile row per column, with the fields of its kind filled and the rest NULL.

    Columns: column, kind, null_count, count, mean, stddev, min, max, q1,
    median, q3, iqr, distinct_count, frequencies (array of value/count).
    """
    numeric, string, boolean = list(numeric), list(string), list(boolean)
    parts = []
    if numeric:
        parts.append(
            numeric_profile(df, numeric, relative_error).select(
                "column", F.lit("numeric").alias("kind"), "null_count", "count", "mean", "stddev",
                "min", "max", "q1", "median", "q3", "iqr",
                F.lit(None).cast("bigint").alias("distinct_count"),
                F.lit(None).cast(_FREQ_TYPE).alias("frequencies"),
            )
        )
    text_like = string + boolean
    if text_like:
        freq = value_frequencies(df, text_like)
        is_bool = F.col("column").isin(boolean) if boolean else F.lit(False)
        kept = freq.withColumn("_rank", _ranked(freq)).where(
            # The plain limit lets Spark drop rows before ranking; a boolean column has three values at most.
            (F.col("_rank") <= max(k, 3)) & (is_bool | (F.col("_rank") <= k))
        )
        listed = kept.groupBy("column").agg(
            # At most k rows per text column and 3 per boolean column reach this list.
            F.sort_array(F.collect_list(F.struct(
                "_rank", F.col("value").alias("value"), F.col("count").alias("count")
            ))).alias("arr")
        ).select("column", F.transform("arr", lambda e: F.struct(
            e["value"].alias("value"), e["count"].alias("count"))).alias("frequencies"))
        per_col = freq.groupBy("column").agg(
            F.count(F.lit(1)).alias("distinct_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("null_count"),
        )
        kinds = F.when(is_bool, F.lit("boolean")).otherwise(F.lit("string"))
        parts.append(
            per_col.join(listed, "column").select(
                "column", kinds.alias("kind"), F.col("null_count").cast("bigint").alias("null_count"),
                *[F.lit(None).cast("bigint" if c == "count" else "double").alias(c)
                  for c in ("count", "mean", "stddev", "min", "max", "q1", "median", "q3", "iqr")],
                F.when(is_bool, F.lit(None).cast("bigint")).otherwise(F.col("distinct_count")).alias(
                    "distinct_count"),
                "frequencies",
            )
        )
    return reduce(DataFrame.unionByName, parts)


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS count, count_if({c} IS NULL)::BIGINT AS null_count,
       avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min,
       max({c})::DOUBLE AS max FROM track_listings"""
    for c in NUMERIC_COLUMNS
)

COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count_if("{c}" IS NULL)::BIGINT AS null_count,
       count_if("{c}" IS NULL)::DOUBLE / count(*) AS null_share FROM track_listings"""
    for c in LISTING_COLUMNS
)

STRING_COLUMN_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{c}' AS "column",
         (row_number() OVER (ORDER BY count(*) DESC, {c} ASC NULLS LAST))::INT AS rank,
         {c} AS value, count(*)::BIGINT AS count,
         (SELECT count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) FROM track_listings)::BIGINT
           AS distinct_count
  FROM track_listings GROUP BY {c}
) WHERE rank <= 5"""
    for c in STRING_COLUMNS
)

BOOLEAN_COLUMN_FREQUENCIES_SQL = """
SELECT explicit AS value, count(*)::BIGINT AS count FROM track_listings
GROUP BY explicit ORDER BY count DESC, value ASC NULLS LAST
"""
