"""The employee change feed: de-duplication, upsert/delete merge and diagnostics.

The feed has a hot key (one bulk-synced employee holds a large share of the
rows), so every per-employee reduction here is an associative aggregate that
Spark pre-aggregates map-side: the hot key is reduced inside each task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .profile import EMPLOYEE_COLUMNS
from .ranking import in_row_ranges

PAYLOAD = EMPLOYEE_COLUMNS  # salary, title, department, tenure, attrition
CURRENT_COLUMNS = ["employee_id", *PAYLOAD, "last_changed_at", "last_update_id"]
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id (redelivered copies are identical)."""
    return updates.dropDuplicates(["update_id"])


def winner_order(prefix: str = "") -> Column:
    """Struct ordered by (changed_at, ingested_at, update_id), carrying the payload.

    The maximum of this struct per employee is the change that wins: latest
    changed_at, then latest ingested_at, then largest update_id. ``max`` is
    associative, commutative and idempotent, so copies, late rows and any
    grouping of the feed into batches give the same winner.
    """
    return F.struct(
        F.col(f"{prefix}changed_at").alias("changed_at"),
        F.col(f"{prefix}ingested_at").alias("ingested_at"),
        F.col(f"{prefix}update_id").alias("update_id"),
        F.col(f"{prefix}op").alias("op"),
        *[F.col(f"{prefix}{c}").alias(c) for c in PAYLOAD],
    )


def feed_winners(updates: DataFrame) -> DataFrame:
    """employee_id and ``w``, the winning change (deletes included as tombstones)."""
    return updates.groupBy("employee_id").agg(F.max(winner_order()).alias("w"))


def merge_winners(winners: DataFrame) -> DataFrame:
    """Re-reduce winner rows (e.g. from several micro-batches) to one per key."""
    return winners.groupBy("employee_id").agg(F.max("w").alias("w"))


def current_from_winners(employees: DataFrame, winners: DataFrame) -> DataFrame:
    """Current records: winners that are not deletes, plus untouched employees.

    Untouched keys keep their employees rows with exact repeats collapsed and
    null last_changed_at / last_update_id.
    """
    touched = winners.filter(F.col("w.op") != F.lit("delete")).select(
        "employee_id",
        *[F.col(f"w.{c}").alias(c) for c in PAYLOAD],
        F.col("w.changed_at").alias("last_changed_at"),
        F.col("w.update_id").alias("last_update_id"),
    )
    untouched = (
        employees.select("employee_id", *PAYLOAD)
        .distinct()
        .join(winners.select("employee_id"), "employee_id", "left_anti")
        .select(
            "employee_id",
            *PAYLOAD,
            F.lit(None).cast("timestamp").alias("last_changed_at"),
            F.lit(None).cast("long").alias("last_update_id"),
        )
    )
    return touched.unionByName(untouched)


def apply_updates(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the feed as upserts and deletes; re-applying it changes nothing."""
    return current_from_winners(employees, feed_winners(updates))


def late_arrivals(updates: DataFrame) -> DataFrame:
    """Rows that arrived after a newer change of the same employee had arrived.

    A row is late when some earlier-ingested row of its employee has a later
    changed_at, i.e. when the running maximum of changed_at over strictly
    earlier ingested_at exceeds its own. The running maximum is split by spans
    of ingestion time that hold equally many rows, so the hot employee is spread
    over many tasks, also if most of its changes arrived at once: one window per
    (employee, span) inside the span, and a prefix maximum over the small
    per-(employee, span) table for earlier ones.
    """
    d = dedupe_updates(updates).select(
        "update_id",
        "employee_id",
        "changed_at",
        "ingested_at",
        F.unix_micros("changed_at").alias("_chg"),
        F.unix_micros("ingested_at").alias("_ing"),
    )
    d = in_row_ranges(d, "employee_id", "_ing")
    within = Window.partitionBy("employee_id", "_span").orderBy("_ing").rangeBetween(
        Window.unboundedPreceding, -1
    )
    d = d.withColumn("_prior_in", F.max("_chg").over(within))
    spans = d.groupBy("employee_id", "_span").agg(F.max("_chg").alias("_span_max"))
    earlier = Window.partitionBy("employee_id").orderBy("_span").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = spans.select(
        "employee_id", "_span", F.max("_span_max").over(earlier).alias("_prior_spans")
    )
    j = d.join(spans, ["employee_id", "_span"])
    prior = F.greatest(F.col("_prior_in"), F.col("_prior_spans"))
    return j.filter(prior > F.col("_chg")).select(
        "update_id",
        "employee_id",
        "changed_at",
        "ingested_at",
        F.floor((F.col("_ing") - F.col("_chg")) / F.lit(1_000_000)).cast("long").alias(
            "delay_seconds"
        ),
    )


def most_changed(updates: DataFrame, k: int = 10) -> DataFrame:
    """Top-k employees by distinct changes, ties to the smaller id, ranked 1..k."""
    per_emp = (
        dedupe_updates(updates)
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    top = per_emp.orderBy(F.desc("changes"), F.asc("employee_id")).limit(k)
    # At most k rows remain, so a global window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("employee_id")))
    return top.select(
        rank.cast("int").alias("rank"),
        "employee_id",
        "changes",
        "first_changed_at",
        "last_changed_at",
    )


def distinct_changed_per_month(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees changed per UTC month."""
    month = F.trunc(utc_date(F.col("changed_at")), "month")
    return updates.groupBy(month.alias("month")).agg(
        F.approx_count_distinct("employee_id", rsd).alias("employees")
    )


# Reference SQL for DuckDB over the raw feed.
DEDUPE_UPDATES_SQL = """
SELECT DISTINCT ON (update_id) * FROM employee_updates
"""

APPLY_EMPLOYEE_UPDATES_SQL = """
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
                 ORDER BY changed_at DESC, ingested_at DESC, update_id DESC) AS rn
                 FROM employee_updates) WHERE rn = 1
)
SELECT employee_id, salary, title, department, tenure, attrition,
       changed_at AS last_changed_at, update_id AS last_update_id
FROM w WHERE op <> 'delete'
UNION ALL
SELECT DISTINCT e.employee_id, e.salary, e.title, e.department, e.tenure, e.attrition,
       NULL::TIMESTAMPTZ, NULL::BIGINT
FROM employees e WHERE e.employee_id NOT IN (SELECT employee_id FROM w)
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT ON (update_id) update_id, employee_id, changed_at, ingested_at
           FROM employee_updates)
SELECT r.update_id, r.employee_id, r.changed_at, r.ingested_at,
       floor((epoch_us(r.ingested_at) - epoch_us(r.changed_at)) / 1000000)::BIGINT
           AS delay_seconds
FROM d r
WHERE EXISTS (SELECT 1 FROM d s WHERE s.employee_id = r.employee_id
              AND s.changed_at > r.changed_at AND s.ingested_at < r.ingested_at)
"""

MOST_CHANGED_EMPLOYEES_SQL = """
WITH c AS (
  SELECT employee_id, count(DISTINCT update_id) AS changes,
         min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
  FROM employee_updates GROUP BY employee_id
)
SELECT (row_number() OVER (ORDER BY changes DESC, employee_id))::INTEGER AS rank,
       employee_id, changes::BIGINT AS changes, first_changed_at, last_changed_at
FROM c ORDER BY changes DESC, employee_id LIMIT 10
"""
