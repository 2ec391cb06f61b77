"""Shared-folder helpers: where lineage cuts and job scratch tables live.

Spark jobs here cut long lineages with reliable ``checkpoint()`` and write
intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``. A machine-local folder would be lost with its
executor, so nothing here falls back to one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, ...) "
            "that every executor can reach"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_base(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_base(spark)}/workforce_analytics/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def committed_versions(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Numbers n of the tables ``folder/name=n`` whose writing was finished, in order."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs
    top = paths.Path(folder)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(top):
        return []
    found = [status.getPath() for status in fs.listStatus(top)]
    return sorted(
        int(p.getName().split("=", 1)[1]) for p in found
        if p.getName().startswith(f"{name}=") and fs.exists(paths.Path(p, "_SUCCESS"))
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh scratch table and read it back.

    Later steps then start from the files, whichever executors were lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
