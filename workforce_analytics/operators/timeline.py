"""The workforce over time: dated employee versions, monthly figures, retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .changefeed import PAYLOAD, utc_date, winner_order
from .ranking import in_row_ranges, running_totals

HISTORY_COLUMNS = ["employee_id", *PAYLOAD, "update_id", "valid_from", "valid_to"]


def employee_history(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Every employee record with the time span in which it held.

    A version ends when the employee's next change takes effect; a delete only
    ends the version before it. Rows of ``employees`` held from before the feed
    (null ``valid_from``). Of changes that take effect at the same time the one
    that arrived last counts. An employee's changes are ordered in spans of time
    that hold equally many rows, so one with very many changes is spread over
    tasks, also if most of them took effect at once.
    """
    changes = updates.groupBy("employee_id", "changed_at").agg(F.max(winner_order()).alias("w"))
    changes = in_row_ranges(changes, "employee_id", "changed_at")
    spans = changes.groupBy("employee_id", "_span").agg(F.min("changed_at").alias("_first"))
    by_employee = Window.partitionBy("employee_id").orderBy("_span")
    spans = spans.select("employee_id", "_span", F.lead("_first").over(by_employee).alias("_next"))
    within = Window.partitionBy("employee_id", "_span").orderBy("changed_at")
    from_feed = (
        changes.withColumn("_later", F.lead("changed_at").over(within))
        .join(spans, ["employee_id", "_span"])
        .filter(F.col("w.op") != "delete")
        .select(
            "employee_id", *[F.col(f"w.{c}").alias(c) for c in PAYLOAD], "w.update_id",
            F.col("changed_at").alias("valid_from"), F.coalesce("_later", "_next").alias("valid_to"),
        )
    )
    first = updates.groupBy("employee_id").agg(F.min("changed_at").alias("valid_to"))
    before = (
        employees.select("employee_id", *PAYLOAD).distinct().join(first, "employee_id", "left")
        .withColumn("update_id", F.lit(None).cast("long"))
        .withColumn("valid_from", F.lit(None).cast("timestamp"))
    )
    return before.select(HISTORY_COLUMNS).unionByName(from_feed)


def workforce_by_month(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Headcount, mean salary and attrition per department at each month's end.

    A version adds its figures in the month it starts and takes them away in the
    month it ends. Running totals of these few rows per department give every
    month, so no version is repeated for the months it spans.
    """
    def month(ts: Column) -> Column:
        return F.trunc(utc_date(ts), "month")

    first, last = updates.agg(month(F.min("changed_at")), month(F.max("changed_at"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    steps = F.array(
        F.struct(F.coalesce(month(F.col("valid_from")), first).alias("month"), F.lit(1).alias("sign")),
        F.struct(month(F.col("valid_to")).alias("month"), F.lit(-1).alias("sign")),
    )
    sign, salary = F.col("step.sign"), F.col("salary").cast("decimal(38,6)")
    changes = (
        history.select("department", "salary", "attrition", F.explode(steps).alias("step"))
        .filter("step.month IS NOT NULL")
        .groupBy("department", "step.month")
        .agg(
            F.sum(sign).alias("rows"),
            F.sum(F.when(salary.isNotNull(), sign)).alias("salaries"),
            F.sum(F.when(sign > 0, salary).otherwise(-salary)).alias("salary"),
            F.sum(F.when(F.col("attrition").isNotNull(), sign)).alias("attritions"),
            F.sum(F.col("attrition") * sign).alias("attrition"),
        )
    )
    months = Window.partitionBy("department").orderBy("month")
    totals = changes.select(
        "department", "month", F.lead("month").over(months).alias("next"),
        *[F.sum(c).over(months).alias(c) for c in ("rows", "salaries", "salary", "attritions", "attrition")],
    ).filter("rows > 0")
    until = F.coalesce(F.add_months("next", -1), last)
    return totals.select(
        F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "department",
        F.col("rows").alias("employee_count"),
        F.when(F.col("salaries") > 0, F.col("salary").cast("double") / F.col("salaries")).alias("avg_salary"),
        F.when(F.col("attritions") > 0, F.col("attrition")).alias("total_attrition"),
    )


def retention_curve(employees: DataFrame) -> DataFrame:
    """Share of employees retained as tenure grows, per department (Kaplan-Meier).

    Those still employed count as at risk only up to their present tenure. Rows
    are first counted per department and tenure, so the running figures go over
    one row per tenure value.
    """
    counted = (
        employees.filter("tenure IS NOT NULL AND attrition IS NOT NULL")
        .groupBy("department", "tenure")
        .agg(F.count("*").alias("rows"), F.count_if(F.col("attrition") == 1).alias("leavers"))
    )
    listed = running_totals(counted, ["department"], "tenure", ["rows"]).filter("leavers > 0").withColumn(
        "at_risk", F.col("rows_total") - F.col("rows_before")
    )
    # The last employee at risk can leave only at the longest tenure.
    everyone_left = F.col("leavers") == F.col("at_risk")
    stayed = F.when(~everyone_left, F.log1p(-F.col("leavers") / F.col("at_risk"))).otherwise(0.0)
    rates = listed.select("department", "tenure", "at_risk", "leavers", stayed.alias("stayed"))
    return running_totals(rates, ["department"], "tenure", ["stayed"]).select(
        "department", "tenure", "at_risk", "leavers",
        F.when(everyone_left, 0.0).otherwise(F.exp(F.col("stayed_before") + F.col("stayed"))).alias("retained"),
    )


# Reference SQL for DuckDB over the raw tables.
EMPLOYEE_HISTORY_SQL = """
WITH counting AS (
  SELECT DISTINCT ON (employee_id, changed_at) * FROM employee_updates
  ORDER BY employee_id, changed_at, ingested_at DESC, update_id DESC
), dated AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at) AS valid_to
  FROM counting
)
SELECT employee_id, salary, title, department, tenure, attrition, update_id,
       changed_at AS valid_from, valid_to
FROM dated WHERE op <> 'delete'
UNION ALL
SELECT e.*, NULL, NULL, (SELECT min(changed_at) FROM employee_updates u WHERE u.employee_id = e.employee_id)
FROM (SELECT DISTINCT employee_id, salary, title, department, tenure, attrition FROM employees) e
"""

WORKFORCE_BY_MONTH_SQL = f"""
WITH history AS ({EMPLOYEE_HISTORY_SQL}), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)) AS month
  FROM employee_updates
)
SELECT month::DATE AS month, department, count(*) AS employee_count, avg(salary) AS avg_salary,
       sum(attrition)::BIGINT AS total_attrition
FROM months JOIN history ON (valid_from IS NULL OR valid_from < month + INTERVAL 1 MONTH)
                        AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
GROUP BY ALL
"""

RETENTION_CURVE_SQL = """
WITH rows AS (SELECT * FROM employees WHERE tenure IS NOT NULL AND attrition IS NOT NULL),
counted AS (
  SELECT department, tenure, count(*) FILTER (attrition = 1) AS leavers,
         sum(count(*)) OVER (PARTITION BY department ORDER BY tenure DESC)::BIGINT AS at_risk
  FROM rows GROUP BY department, tenure
)
SELECT department, tenure, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY department ORDER BY tenure) AS retained
FROM counted WHERE leavers > 0
"""
