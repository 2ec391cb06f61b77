"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A parquet file stream over a folder, or over one file given by its path.

    A file stream watches a folder; a single-file table is read by watching its
    folder with a name filter, so later files of the same name pattern are
    picked up too. Files are taken in order of modification time.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_to_end(writer, checkpoint: str, available_now: bool = True):
    """Start a query, process everything available, and wait for it to stop."""
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    query = q.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotent per-batch output: a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All per-batch outputs written so far (empty when none)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))
    return spark.read.schema(schema).parquet(folder)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the highest batch_id per key (cumulative outputs of update mode)."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")
