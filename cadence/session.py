"""Where jobs keep their output and their lineage cuts.

Jobs write under the shared folder named by ``spark.checkpoint.dir``.  When a
local session has none, a fresh private folder is created for it; a cluster
session without the setting is an error, because a machine-local folder is
not visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output."""
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="cadence-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or delete output."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of ``job`` for one source: every run over that source finds the state of earlier ones there."""
    return f"{work_root(spark)}/jobs/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def stream_folder(spark: SparkSession, job: str, *sources: str) -> str:
    """The lasting progress folder of a stream over ``sources``: a later run resumes there and reads new files only.

    A source is known by its path and its oldest file, so new files leave its
    progress in place, while a table that was replaced is read from the start.
    """
    marks = []
    for source in sources:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        files = [(x.getModificationTime(), x.getPath().getName(), x.getLen()) for x in found if x.isFile()]
        marks.append(f"{source} {min((f for f in files if f[1][0] not in '._'), default='')}")
    return job_folder(spark, job, " ".join(marks))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
