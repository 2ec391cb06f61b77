"""Streaming merge of the change feed into the current employee table.

Each micro-batch is reduced to one winning change per employee (the
``(changed_at, ingested_at, update_id)`` maximum, a partially aggregated
group-by) and merged into the buckets of the current table that it touches.
Because that maximum is associative, commutative and idempotent, the table is the
same for any micro-batch boundaries, late rows, copies delivered in later batches,
and replays after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import EMPLOYEE_UPDATES_SCHEMA
from .common import read_stream, run_to_end
from .current import CurrentTable


def run_apply_updates(
    spark: SparkSession,
    employees: DataFrame,
    updates_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    keep_department_stats: bool = False,
) -> CurrentTable:
    """Stream the feed at ``updates_path`` into the table in ``out_dir`` until caught up.

    Restarting with the same ``out_dir`` continues from its checkpoint. With
    ``keep_department_stats`` every micro-batch also rewrites the department
    figures of the current table to ``out_dir/department_stats``.
    """
    table = CurrentTable(spark, f"{out_dir}/current", employees)
    feed = read_stream(spark, updates_path, EMPLOYEE_UPDATES_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, keep_department_stats)
        if keep_department_stats:
            table.department_stats().write.mode("overwrite").parquet(f"{out_dir}/department_stats")

    run_to_end(feed.writeStream.foreachBatch(merge), f"{out_dir}/_checkpoint")
    return table
