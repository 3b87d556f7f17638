"""Report and table writers.  All writing happens on the executors."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMITTED = "_COMMITTED"


def write_report(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> str:
    """Write rows as UTF-8 JSON Lines, keeping NULL fields and non-ASCII text as is.

    A sorted DataFrame keeps its order across the part files.  ``single_file``
    is for results of bounded size only (a top-k or one-row report).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("ignoreNullFields", False).json(path)
    return path


def read_report(df_schema, spark, path: str) -> DataFrame:
    """Read back a report written by :func:`write_report` under its schema."""
    return spark.read.schema(df_schema).json(path)


def write_profiles(profile: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write one JSON document per profiled column, in a folder per column."""
    (
        profile.repartition("column")
        .write.mode(mode)
        .partitionBy("column")
        .option("ignoreNullFields", False)
        .json(path)
    )
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    """Write a Parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def publish_table(
    spark: SparkSession, df: DataFrame, root: str, name: str, partition_by=None
) -> DataFrame:
    """Publish ``df`` as catalog table ``name``, replacing the earlier version in one step.

    Each version is written to a new folder under ``<root>/tables/<name>/``;
    the table is then pointed at it with one catalog operation, so readers see
    either the old or the new version, never a partial one.  Old versions stay
    in place for readers that still hold them.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"bad table name {name!r}")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    version = f"{root.rstrip('/')}/tables/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    write_table(df, version, partition_by=partition_by)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {name}")
    else:
        part = ""
        if partition_by:
            cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
            part = f" PARTITIONED BY ({', '.join(cols)})"
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields
                           if not partition_by or f.name not in (cols if partition_by else []))
        if partition_by:
            schema += ", " + ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in cols)
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet{part} LOCATION '{version}'")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def commit_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish several tables together as the newest version under ``folder`` and read them back.

    All are written into a new version folder, which counts only once its
    commit mark exists, so readers see all new tables or none.  Old versions
    stay in place for readers that still hold them.
    """
    version = f"{folder.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        write_table(df, f"{version}/{name}")
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version}/{_COMMITTED}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()
    return {name: spark.read.parquet(f"{version}/{name}") for name in tables}


def committed_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame] | None:
    """The tables of the newest committed version under ``folder``; None if there is none yet."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/v-*/{_COMMITTED}")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    versions = sorted(str(x.getPath().getParent().toString()) for x in found or [])
    return {name: spark.read.parquet(f"{versions[-1]}/{name}") for name in names} if versions else None
