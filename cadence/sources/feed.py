"""Raw CSV records of delivered listing files, parsed and typed with JVM-side expressions.

Each stored record is one CSV line (embedded line breaks stay inside it).  A
record is split on commas outside double quotes with one regular expression
(a comma separates fields only where an even number of quotes precedes it);
quoted fields are then unquoted (doubled quotes mean one).  Fields bind by position to the 21
listing columns and are typed with strict rules:

* integers: optional sign and ASCII digits, within INT range;
* floats: decimal numbers (optional sign, digits with an optional point);
* booleans: ``true`` or ``false`` in any letter case;
* text: verbatim, untrimmed.

An empty field is NULL.  A non-empty field that fails its rule is NULL and
makes the record malformed, as does a field count other than 21.  Everything
is a per-record projection: no shuffle, fully parallel over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.schema import LISTING_FIELDS

# The header line of every delivered file: the 21 listing columns in order.
HEADER = ",".join(name for name, _ in LISTING_FIELDS)

FEED_FIELDS = [(n, T.IntegerType() if n == "number" else t) for n, t in LISTING_FIELDS]
N_FIELDS = len(FEED_FIELDS)

_INT_RE = r"^[+-]?[0-9]+\z"
_FLOAT_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# One field under quote-toggling rules: characters other than comma and quote,
# quoted segments, or an unterminated quote running to the end of the record.
# The record is prefixed with a comma, so every match starts at its separator.
_FIELD_RE = r',((?:[^,"]++|"[^"]*+"|"[^"]*+\z)*+)'

_SPLIT_SQL = f"""
transform(
  regexp_extract_all(concat(',', _text), '{_FIELD_RE.replace(chr(92), chr(92) * 2)}', 1),
  x -> CASE WHEN length(x) >= 2 AND startswith(x, '"') AND endswith(x, '"')
            THEN replace(substring(x, 2, length(x) - 2), '""', '"')
            ELSE x END)
"""


def record_text(record: Column) -> Column:
    """The record with one trailing carriage return removed."""
    return F.regexp_replace(record, "\\r\\z", "")


def is_header(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, "^\\x{FEFF}", "")) == F.lit(HEADER.lower())


def _valid(raw: Column, dtype: T.DataType) -> Column:
    """Whether a non-empty field passes its type rule."""
    if isinstance(dtype, T.IntegerType):
        return raw.rlike(_INT_RE) & raw.try_cast("int").isNotNull()
    if isinstance(dtype, T.FloatType):
        return raw.rlike(_FLOAT_RE)
    if isinstance(dtype, T.BooleanType):
        return F.lower(raw).isin("true", "false")
    return F.lit(True)


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.BooleanType):
        return F.lower(raw) == F.lit("true")
    return raw.cast(dtype)


def classify_records(feed: DataFrame) -> DataFrame:
    """Adds ``kind`` (header, blank, data), the split ``fields`` and ``field_count``."""
    text = record_text(F.col("record"))
    kind = (
        F.when(is_header(F.col("_text")), F.lit("header"))
        .when(F.col("_text") == "", F.lit("blank"))
        .otherwise(F.lit("data"))
    )
    # The split is produced by a generator so it is evaluated once per record:
    # later filters on typed fields or on ``malformed`` stay above it instead of
    # inlining the fold once per field reference.
    split = F.when(F.col("kind") == "data", F.expr(_SPLIT_SQL))
    return (
        feed.withColumn("_text", text)
        .withColumn("kind", kind)
        .select("*", F.inline(F.array(F.struct(split.alias("fields")))))
        .withColumn("field_count", F.size("fields"))
    )


def _with_types(classified: DataFrame) -> DataFrame:
    """Adds the 21 typed columns, ``malformed`` and ``reason`` (NULL unless a data record)."""
    typed, failures = [], []
    for i, (name, dtype) in enumerate(FEED_FIELDS):
        raw = F.when(F.col("field_count") > i, F.get(F.col("fields"), i))
        present = raw.isNotNull() & (raw != "")
        ok = _valid(raw, dtype)
        typed.append(F.when(present & ok, _typed(raw, dtype)).alias(name))
        failures.append((name, present & ~ok))
    reason = F.when(F.col("kind") != "data", F.lit(None)).when(
        F.col("field_count") != N_FIELDS, F.lit("field_count")
    )
    for name, fail in failures:
        reason = reason.when(fail, F.lit(f"bad_{name}"))
    return classified.select(
        "*", *typed, reason.alias("reason"),
    ).withColumn("malformed", F.col("reason").isNotNull())


def parse_records(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed listing rows for every data record, with ``malformed`` and the first ``reason``.

    Output columns: record_id, source_file, line_no, the 21 typed listing
    columns (number as INT), malformed, reason, record and those to ``keep``.
    """
    return _with_types(classify_records(feed).where(F.col("kind") == "data")).select(
        "record_id", "source_file", "line_no", *[n for n, _ in FEED_FIELDS], "malformed", "reason", "record", *keep,
    )


def typed_load(feed: DataFrame) -> DataFrame:
    """Typed rows: ids, the 21 typed columns and the malformed flag."""
    return parse_records(feed).drop("reason", "record")


def malformed_records(feed: DataFrame) -> DataFrame:
    """Quarantine list: malformed data records with the first reason each failed."""
    return parse_records(feed).where("malformed").select("record_id", "source_file", "line_no", "record", "reason")


def load_validation(feed: DataFrame) -> DataFrame:
    """One row per metric of a feed load: record kinds, malformed, repeats, NULLs per column.

    One scan: every record is classified and typed once, then counted with
    conditional aggregates.
    """
    t = _with_types(classify_records(feed))
    data = F.col("kind") == "data"
    a = t.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == "header").alias("header_records"),
        F.count_if(F.col("kind") == "blank").alias("blank_records"),
        F.count_if(data).alias("data_records"),
        F.count_if(F.col("malformed")).alias("malformed_records"),
        F.count_distinct(F.when(data, F.col("record"))).alias("_distinct_data"),
        *[F.count_if(data & F.col(n).isNull()).alias(f"null_{n}") for n, _ in FEED_FIELDS],
    )
    metrics = ["records", "header_records", "blank_records", "data_records", "malformed_records"]
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics]
    entries.append(F.struct(
        F.lit("repeated_records").alias("metric"),
        (F.col("data_records") - F.col("_distinct_data")).cast("bigint").alias("value"),
    ))
    entries += [
        F.struct(F.lit(f"null_{n}").alias("metric"), F.col(f"null_{n}").cast("bigint").alias("value"))
        for n, _ in FEED_FIELDS
    ]
    return a.select(F.inline(F.array(*entries)))


def file_audit(feed: DataFrame) -> DataFrame:
    """Per delivered file: arrival time, header check and counts of each record kind (one pass)."""
    t = _with_types(classify_records(feed))
    return t.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("kind") == "header")), F.lit(False)).alias("header_ok"),
        F.count_if(F.col("kind") == "data").alias("data_records"),
        F.count_if(F.col("kind") == "blank").alias("blank_records"),
        F.count_if(F.col("malformed")).alias("malformed_records"),
    )


# ------------------------------------------------------------ equivalent SQL (DuckDB), used by the tests

def _sql_field(i: int, name: str, dtype: T.DataType) -> tuple[str, str]:
    """(typed value, failure flag) of field ``i`` (0-based) as DuckDB SQL over ``fields``."""
    raw = f"(CASE WHEN len(fields) > {i} THEN fields[{i + 1}] END)"
    present = f"({raw} IS NOT NULL AND {raw} <> '')"
    if isinstance(dtype, T.IntegerType):
        ok = f"(regexp_full_match({raw}, '[+-]?[0-9]+') AND TRY_CAST({raw} AS INTEGER) IS NOT NULL)"
        value = f"CASE WHEN {present} AND {ok} THEN TRY_CAST({raw} AS INTEGER) END"
    elif isinstance(dtype, T.FloatType):
        ok = f"regexp_full_match({raw}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
        value = f"CASE WHEN {present} AND {ok} THEN CAST({raw} AS FLOAT) END"
    elif isinstance(dtype, T.BooleanType):
        ok = f"(lower({raw}) IN ('true', 'false'))"
        value = f"CASE WHEN {present} AND {ok} THEN lower({raw}) = 'true' END"
    else:
        ok = "TRUE"
        value = f"CASE WHEN {present} THEN {raw} END"
    return value, f"({present} AND NOT coalesce({ok}, FALSE))"


_SQL_FIELDS = [_sql_field(i, n, t) for i, (n, t) in enumerate(FEED_FIELDS)]

_SQL_REASON = (
    f"CASE WHEN len(fields) <> {N_FIELDS} THEN 'field_count' "
    + " ".join(f"WHEN {fail} THEN 'bad_{n}'" for (n, _), (_, fail) in zip(FEED_FIELDS, _SQL_FIELDS))
    + " END"
)

_SQL_KINDS = f"""
WITH r AS (
  SELECT *, regexp_replace(record, '\\r$', '') AS t FROM listing_feed
), k AS (
  SELECT *, CASE WHEN lower(regexp_replace(t, '^\\x{{FEFF}}', '')) = '{HEADER.lower()}' THEN 'header'
                 WHEN t = '' THEN 'blank' ELSE 'data' END AS kind
  FROM r
), f AS (
  SELECT *, CASE WHEN kind = 'data' THEN list_transform(
      regexp_extract_all(',' || t, ',((?:[^,"]|"[^"]*"|"[^"]*$)*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) END AS fields
  FROM k
), p AS (
  SELECT record_id, source_file, line_no, received_at, record, kind,
         {", ".join(f"{v} AS {n}" for (n, _), (v, _) in zip(FEED_FIELDS, _SQL_FIELDS))},
         CASE WHEN kind = 'data' THEN {_SQL_REASON} END AS reason
  FROM f
)
"""

FEED_TYPED_LOAD_SQL = _SQL_KINDS + (
    "SELECT record_id, source_file, line_no, "
    + ", ".join(n for n, _ in FEED_FIELDS)
    + ", reason IS NOT NULL AS malformed FROM p WHERE kind = 'data'"
)

_VERSION = ["record_id", "source_file", "received_at"]
_NEWEST = ", ".join(f"x.{c} AS {c}" for c in [*(n for n, _ in FEED_FIELDS[1:]), *_VERSION])

CURRENT_CATALOG_FROM_FEED_SQL = _SQL_KINDS + f"""
SELECT {_NEWEST} FROM (
  SELECT unnest(p) FROM p
  WHERE kind = 'data' AND reason IS NULL AND track_id IS NOT NULL AND track_genre IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id, track_genre ORDER BY received_at DESC, record_id DESC) = 1
) x
"""

FEED_MALFORMED_RECORDS_SQL = _SQL_KINDS + (
    "SELECT record_id, source_file, line_no, record, reason FROM p WHERE reason IS NOT NULL"
)

FEED_FILE_AUDIT_SQL = _SQL_KINDS + """
SELECT source_file, min(received_at) AS received_at, count(*)::BIGINT AS records,
       coalesce(bool_or(line_no = 1 AND kind = 'header') FILTER (WHERE line_no = 1), FALSE) AS header_ok,
       (count(*) FILTER (WHERE kind = 'data'))::BIGINT AS data_records,
       (count(*) FILTER (WHERE kind = 'blank'))::BIGINT AS blank_records,
       (count(*) FILTER (WHERE reason IS NOT NULL))::BIGINT AS malformed_records
FROM p GROUP BY source_file
"""

FEED_LOAD_VALIDATION_SQL = _SQL_KINDS + "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    [
        "SELECT 'records' AS metric, count(*)::BIGINT AS value FROM p",
        "SELECT 'header_records', (count(*) FILTER (WHERE kind = 'header'))::BIGINT FROM p",
        "SELECT 'blank_records', (count(*) FILTER (WHERE kind = 'blank'))::BIGINT FROM p",
        "SELECT 'data_records', (count(*) FILTER (WHERE kind = 'data'))::BIGINT FROM p",
        "SELECT 'malformed_records', (count(*) FILTER (WHERE reason IS NOT NULL))::BIGINT FROM p",
        "SELECT 'repeated_records', (count(*) - count(DISTINCT record))::BIGINT FROM p WHERE kind = 'data'",
    ]
    + [
        f"SELECT 'null_{n}', (count(*) FILTER (WHERE kind = 'data' AND {n} IS NULL))::BIGINT FROM p"
        for n, _ in FEED_FIELDS
    ]
) + "\n)"
