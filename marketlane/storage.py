"""Shared working storage for jobs that write: collections, checkpoints, state.

Jobs write under the folder the cluster names in `spark.checkpoint.dir`, which
every executor can reach. Only a local session without that setting gets a
private temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed.

    Raises on a cluster session without `spark.checkpoint.dir`: a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="marketlane-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once below the shared root and read it back, for jobs that use it several times."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_once(df: DataFrame, path: str, load: str, fmt: str = "parquet", options: dict | None = None) -> bool:
    """Add `df` to the folder `path` as the load of that name, unless it is there already.

    The rows are written aside, where readers do not look, and appear with one
    rename. So lost tasks, failed runs and reruns under the same name leave
    every row once. Of two runs at the same time, the first to finish counts.
    Returns whether this call has added the rows.
    """
    jvm = df.sparkSession._jvm
    hadoop = jvm.org.apache.hadoop.fs
    target = hadoop.Path(path, f"load-{quote(load, safe='')}")
    files = target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    if files.exists(target):
        return False
    aside = hadoop.Path(f"{path}/_loading/{uuid.uuid4().hex}")
    df.write.format(fmt).options(**(options or {})).save(aside.toString())
    context = hadoop.FileContext.getFileContext(files.getUri(), df.sparkSession._jsc.hadoopConfiguration())
    # This rename refuses a target that exists; the older one would move the rows into it.
    no_options = df.sparkSession.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(files.makeQualified(aside), files.makeQualified(target), no_options)
    except Py4JJavaError:
        if not files.exists(target):
            raise
        files.delete(aside, True)
        return False
    return True
