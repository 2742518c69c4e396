"""Session helpers: the shared folder for checkpoints and job state.

Jobs that cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session without it gets a fresh private folder, so
tests and single-machine runs work out of the box while a cluster never
writes state to a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext as well."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="breadcast-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and returns it with a short lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as a new Parquet table at ``path`` and returns the table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark has finished writing, in order."""
    parent, fs = _fs_path(spark, path)
    if not fs.exists(parent):
        return []
    names = sorted(found.getPath().getName() for found in fs.listStatus(parent))
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def folder_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Total bytes and time of the last change of a stored table: alike as long as nobody has rewritten it."""
    p, fs = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength()), int(fs.getFileStatus(p).getModificationTime())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))
