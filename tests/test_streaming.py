"""Streaming jobs: any micro-batch boundaries and restarts give the batch result."""

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from conftest import data_root, rows_of
from workforce_analytics.operators import changefeed as cf
from workforce_analytics.streaming import daily as sdaily
from workforce_analytics.streaming import updates as supd
from workforce_analytics.streaming.current import CurrentTable, department_snapshot


def split_table(src, folder, parts):
    """The table cut into ``parts`` files in file order, with rising modification times."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return names


def staged(files, target, upto):
    os.makedirs(target, exist_ok=True)
    for f in files[:upto]:
        dest = os.path.join(target, os.path.basename(f))
        if not os.path.exists(dest):
            shutil.copy2(f, dest)


@pytest.fixture(scope="module")
def feed_chunks(scratch):
    return split_table(
        f"{data_root('odd')}/employee_updates.parquet", f"{scratch}/feed-chunks", 5
    )


def test_streamed_current_table_equals_batch_after_restarts(spark, scratch, feed_chunks):
    root = data_root("odd")
    emp = spark.read.parquet(f"{root}/employees.parquet")
    watched = f"{scratch}/feed-watched"
    out = f"{scratch}/stream-current"
    for upto in (2, 3, 5):
        staged(feed_chunks, watched, upto)
        supd.run_apply_updates(spark, emp, watched, out, max_files_per_trigger=1,
                               keep_department_stats=True)
    # A restart with nothing new changes nothing.
    supd.run_apply_updates(spark, emp, watched, out, max_files_per_trigger=1,
                           keep_department_stats=True)
    streamed = CurrentTable(spark, f"{out}/current").rows()
    batch = cf.apply_updates(emp, spark.read.parquet(f"{root}/employee_updates.parquet"))
    assert rows_of(streamed) == rows_of(batch)
    stats = spark.read.parquet(f"{out}/department_stats")
    assert rows_of(stats) == rows_of(department_snapshot(batch))


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    root = data_root("odd")
    emp = spark.read.parquet(f"{root}/employees.parquet")
    feed = spark.read.parquet(f"{root}/employee_updates.parquet")
    table = CurrentTable(spark, f"{scratch}/buckets", emp)
    employee = feed.first()["employee_id"]
    table.merge(feed.filter(feed.employee_id == employee), 0, keep_totals=True)
    assert len(os.listdir(f"{scratch}/buckets/data/version=0")) == 3, "a bucket, _SUCCESS and its checksum"
    assert rows_of(table.rows()) == rows_of(cf.apply_updates(emp, feed.filter(feed.employee_id == employee)))


def test_a_stopped_commit_is_done_again(spark, scratch, monkeypatch):
    root = data_root("odd")
    emp = spark.read.parquet(f"{root}/employees.parquet")
    feed = spark.read.parquet(f"{root}/employee_updates.parquet")
    parts = [feed.filter(feed.update_id % 3 == i) for i in range(3)]
    table = CurrentTable(spark, f"{scratch}/stopped", emp)
    table.merge(parts[0], 0, keep_totals=True)
    before = rows_of(table.rows())

    def stops(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(table, "_commit", stops)
    with pytest.raises(RuntimeError):
        table.merge(parts[1], 1, keep_totals=True)
    assert rows_of(table.rows()) == before
    table = CurrentTable(spark, f"{scratch}/stopped")
    for version in (1, 1, 2, 2):  # a batch may come again after it was committed
        table.merge(parts[version], version, keep_totals=True)
    batch = cf.apply_updates(emp, feed)
    assert rows_of(table.rows()) == rows_of(batch)
    assert rows_of(table.department_stats()) == rows_of(department_snapshot(batch))


def test_streamed_daily_changes_equal_batch(spark, scratch, feed_chunks):
    watched = f"{scratch}/feed-daily"
    out = f"{scratch}/stream-daily"
    for upto in (1, 4, 5):
        staged(feed_chunks, watched, upto)
        sdaily.run_daily_changes(spark, watched, out, max_files_per_trigger=2)
    got = rows_of(sdaily.daily_changes(spark, out))
    from pyspark.sql import functions as F
    feed = cf.dedupe_updates(spark.read.parquet(f"{data_root('odd')}/employee_updates.parquet"))
    want = feed.groupBy(cf.utc_date(F.col("changed_at")).alias("day"), "department").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == "upsert").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
        F.count_distinct("employee_id").alias("employees"),
    )
    assert got == rows_of(want)
