"""Session-level settings the jobs rely on, and the staging of intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is the cluster's ``spark.checkpoint.dir``.  A session that runs on one
    machine and has none gets a temporary folder; on a cluster that would be
    a folder only the driver sees, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
        configured = tempfile.mkdtemp(prefix="roadwatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """The session's ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for a staged intermediate."""
    return checkpoint_dir(spark).rstrip("/") + "/" + name


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet under the checkpoint folder and returns a
    frame reading it back, cutting the lineage with one computation (an RDD
    checkpoint would compute its input twice).  Lost executors cost nothing,
    as the files are in shared storage.  They are deleted when the
    application ends, or earlier by ``discard``."""
    spark = df.sparkSession
    path = scratch_path(spark, f"materialized/{uuid.uuid4().hex}")
    fs, target = _file_system(spark, path)
    fs.deleteOnExit(target)
    df.write.mode("error").parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    staged.staged_path = path
    return staged


def discard(staged: DataFrame) -> None:
    """Deletes what ``materialize`` wrote for this frame, once nothing reads
    it any more.  Frames that it did not return are left alone."""
    path = staged.__dict__.pop("staged_path", None)
    if path:
        fs, target = _file_system(staged.sparkSession, path)
        fs.delete(target, True)
