"""The employee profile join and the key checks that precede it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPLOYEE_COLUMNS = ["salary", "title", "department", "tenure", "attrition"]
DEMOGRAPHIC_COLUMNS = [
    "age",
    "gender",
    "education",
    "marital_status",
    "distance_from_office",
    "years_of_experience",
]
PROFILE_COLUMNS = ["employee_id", *EMPLOYEE_COLUMNS, *DEMOGRAPHIC_COLUMNS]


def employee_profile(employees: DataFrame, demographics: DataFrame) -> DataFrame:
    """Inner equi-join on employee_id: twelve columns, the key once.

    Unmatched keys drop out and repeated keys multiply. No strategy hint: both
    sides grow with headcount, so Catalyst plans a sort-merge join and AQE turns
    it into a broadcast only when a side turns out small at run time, or splits
    skewed partitions when one key is hot.
    """
    left = employees.select("employee_id", *EMPLOYEE_COLUMNS)
    right = demographics.select("employee_id", *DEMOGRAPHIC_COLUMNS)
    return left.join(right, "employee_id", "inner").select(*PROFILE_COLUMNS)


def join_coverage(employees: DataFrame, demographics: DataFrame) -> DataFrame:
    """How the two tables match on employee_id, from per-key row counts.

    Each side is reduced to one row per key (partial aggregation absorbs hot
    keys), so the full outer join never multiplies rows.
    """
    e = employees.groupBy("employee_id").agg(F.count(F.lit(1)).alias("e_rows"))
    d = demographics.groupBy("employee_id").agg(F.count(F.lit(1)).alias("d_rows"))
    both = e.join(d, "employee_id", "full_outer")
    shared = F.col("e_rows").isNotNull() & F.col("d_rows").isNotNull()
    return both.agg(
        F.coalesce(F.sum("e_rows"), F.lit(0)).cast("long").alias("employees_rows"),
        F.coalesce(F.sum("d_rows"), F.lit(0)).cast("long").alias("demographics_rows"),
        F.count_if(F.col("d_rows").isNull()).alias("employees_only"),
        F.count_if(F.col("e_rows").isNull()).alias("demographics_only"),
        F.count_if(shared).alias("shared_keys"),
        F.coalesce(
            F.sum(F.when(shared, F.col("e_rows") * F.col("d_rows"))), F.lit(0)
        ).cast("long").alias("joined_rows"),
        F.count_if(shared & ((F.col("e_rows") > 1) | (F.col("d_rows") > 1))).alias(
            "multiplied_keys"
        ),
    )


def key_conflicts(df: DataFrame, table_name: str) -> DataFrame:
    """Ids held by two or more rows: row_count and distinct full rows.

    Two aggregation levels (full row, then key), both with map-side partial
    aggregation, so a key that holds a large share of rows never lands whole
    in one task before it is reduced.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("employee_id")
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            "employee_id",
            F.col("row_count").cast("long"),
            F.col("distinct_rows").cast("long"),
        )
    )


def employee_key_conflicts(employees: DataFrame, demographics: DataFrame) -> DataFrame:
    return key_conflicts(employees, "employees").unionByName(
        key_conflicts(demographics, "demographics")
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct full row; nulls compare equal, text exactly."""
    return df.distinct()


# Reference SQL for DuckDB over the raw tables.
EMPLOYEE_PROFILE_SQL = """
SELECT e.employee_id, e.salary, e.title, e.department, e.tenure, e.attrition,
       d.age, d.gender, d.education, d.marital_status, d.distance_from_office,
       d.years_of_experience
FROM employees e JOIN demographics d ON e.employee_id = d.employee_id
"""

JOIN_COVERAGE_SQL = """
WITH e AS (SELECT employee_id, count(*) AS n FROM employees GROUP BY employee_id),
     d AS (SELECT employee_id, count(*) AS n FROM demographics GROUP BY employee_id)
SELECT (SELECT count(*) FROM employees)::BIGINT AS employees_rows,
       (SELECT count(*) FROM demographics)::BIGINT AS demographics_rows,
       (SELECT count(*) FROM e WHERE employee_id NOT IN (SELECT employee_id FROM d))::BIGINT
           AS employees_only,
       (SELECT count(*) FROM d WHERE employee_id NOT IN (SELECT employee_id FROM e))::BIGINT
           AS demographics_only,
       (SELECT count(*) FROM e JOIN d USING (employee_id))::BIGINT AS shared_keys,
       (SELECT coalesce(sum(e.n * d.n), 0) FROM e JOIN d USING (employee_id))::BIGINT
           AS joined_rows,
       (SELECT count(*) FROM e JOIN d USING (employee_id) WHERE e.n > 1 OR d.n > 1)::BIGINT
           AS multiplied_keys
"""

EMPLOYEE_KEY_CONFLICTS_SQL = """
SELECT 'employees' AS table_name, employee_id, count(*)::BIGINT AS row_count,
       count(DISTINCT (employee_id, salary, title, department, tenure, attrition))::BIGINT
           AS distinct_rows
FROM employees GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'demographics', employee_id, count(*)::BIGINT,
       count(DISTINCT (employee_id, age, gender, education, marital_status,
                       distance_from_office, years_of_experience))::BIGINT
FROM demographics GROUP BY employee_id HAVING count(*) > 1
"""

DEDUPE_EMPLOYEES_SQL = """
SELECT DISTINCT employee_id, salary, title, department, tenure, attrition FROM employees
"""
