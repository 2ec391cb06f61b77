"""Queries whose result reference SQL states exactly, compared on two scales."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck, duck_rows, rows_of
from workforce_analytics.operators import changefeed as cf
from workforce_analytics.operators import timeline as tl
from workforce_analytics.operators.ranking import in_row_ranges
from workforce_analytics.plans import queries as q


def test_many_time_spans_change_nothing(spark):
    root = data_root("odd")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for query, sql in ((q.employee_history, tl.EMPLOYEE_HISTORY_SQL), (q.late_arrivals, cf.LATE_ARRIVALS_SQL)):
            assert_same_rows(rows_of(query(spark, root)), duck_rows(duck(root), sql))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_changes_of_one_moment_spread_over_tasks(spark):
    # All changes of one employee arrive within a second, two years after the first.
    rows = spark.range(20_000).selectExpr("7L AS employee_id", "IF(id = 0, 0L, 63072000000000L + id) AS at")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spans = in_row_ranges(rows, "employee_id", "at").groupBy("_span").agg(
            F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
        ).orderBy("_span").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spans) > 1 and max(s.n for s in spans) < 20_000 / 2
    assert all(a.last < b.first for a, b in zip(spans, spans[1:]))


def test_no_changes_give_no_months(spark):
    none = q._updates(spark, data_root("odd")).limit(0)
    history = tl.employee_history(q._employees(spark, data_root("odd")), none)
    assert history.count() > 0
    assert tl.workforce_by_month(history, none).count() == 0


def test_approximate_queries_are_within_bounds(spark):
    root = data_root("odd")
    con = duck(root)
    exact = dict(
        con.execute(
            "SELECT date_trunc('month', changed_at AT TIME ZONE 'UTC')::DATE, "
            "count(DISTINCT employee_id) FROM employee_updates GROUP BY 1"
        ).fetchall()
    )
    got = {r["month"]: r["employees"] for r in q.approx_distinct_changed_employees(spark, root).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n
    salaries = sorted(
        v for (v,) in con.execute(
            "SELECT e.salary FROM employees e JOIN demographics d USING (employee_id) "
            "WHERE e.salary IS NOT NULL"
        ).fetchall()
    )
    n = len(salaries)
    edges = sorted((r["quartile"], r["salary_edge"]) for r in q.approx_salary_quartile_edges(spark, root).collect())
    assert [k for k, _ in edges] == [1, 2, 3]
    import bisect
    for k, edge in edges:
        lo = bisect.bisect_left(salaries, edge) + 1
        hi = bisect.bisect_right(salaries, edge)
        assert lo <= hi, "edge must be a salary from the data"
        target = k * n / 4
        assert min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n
