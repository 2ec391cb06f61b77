"""Daily change counts per department over the streamed change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.changefeed import utc_date
from ..sources.tables import EMPLOYEE_UPDATES_SCHEMA
from .common import latest_per_key, read_batches, read_stream, run_to_end, write_batch

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("department", T.StringType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("changes", T.LongType()),
        T.StructField("upserts", T.LongType()),
        T.StructField("deletes", T.LongType()),
    ]
)


def _counts(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == "upsert").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
    )


def run_daily_changes(
    spark: SparkSession, updates_path: str, out_dir: str, max_files_per_trigger: int | None = None
):
    """Exact counts with no watermark: late rows count in their own day.

    The stream keeps two pieces of state in its checkpoint: the update_ids
    seen (copies are dropped) and per (day, department, employee) counts.
    Keeping the employee in the key makes distinct employees exact without a
    distinct aggregate in the stream.
    """
    feed = read_stream(spark, updates_path, EMPLOYEE_UPDATES_SCHEMA, max_files_per_trigger)
    per_emp = _counts(
        feed.dropDuplicates(["update_id"]).select(
            utc_date(F.col("changed_at")).alias("day"), "department", "employee_id", "op"
        ),
        ["day", "department", "employee_id"],
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/partials", batch_id)

    writer = per_emp.writeStream.outputMode("update").foreachBatch(save)
    return run_to_end(writer, f"{out_dir}/_checkpoint")


def daily_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    partial = latest_per_key(
        read_batches(spark, f"{out_dir}/partials", PARTIAL_SCHEMA), ["day", "department", "employee_id"]
    )
    return partial.groupBy("day", "department").agg(
        F.sum("changes").cast("long").alias("changes"),
        F.sum("upserts").cast("long").alias("upserts"),
        F.sum("deletes").cast("long").alias("deletes"),
        F.count(F.lit(1)).alias("employees"),
    )


def run_daily_changes_watermarked(
    spark: SparkSession,
    updates_path: str,
    out_dir: str,
    lateness: str = "3 days",
    max_files_per_trigger: int | None = None,
):
    """Daily counts that close a day once the watermark passes it.

    Rows whose changed_at is older than the watermark (the latest changed_at
    seen minus ``lateness``) are dropped; a closed day is appended once to
    out_dir/days and never revised. Distinct employees are estimated with
    HyperLogLog++, since a day's state must stay small.
    """
    feed = read_stream(spark, updates_path, EMPLOYEE_UPDATES_SCHEMA, max_files_per_trigger)
    daily = (
        feed.withWatermark("changed_at", lateness)
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("changed_at", "1 day").alias("w"), "department")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("op") == "upsert").alias("upserts"),
            F.count_if(F.col("op") == "delete").alias("deletes"),
            F.approx_count_distinct("employee_id", 0.02).alias("employees"),
        )
        .select(utc_date(F.col("w.start")).alias("day"), "department", "changes", "upserts",
                "deletes", "employees")
    )
    writer = daily.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/days")
    return run_to_end(writer, f"{out_dir}/_checkpoint")


def closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/days")
