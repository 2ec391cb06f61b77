import pytest

from conftest import assert_same_rows, data_root, duck, duck_rows, rows_of
from workforce_analytics.operators import reports as rep
from workforce_analytics.plans import queries as q

CASES = [
    ("department_stats", q.department_stats, rep.DEPARTMENT_STATS_SQL),
    ("salary_quartiles", q.salary_quartiles, rep.SALARY_QUARTILES_SQL),
    ("salary_distribution", q.salary_distribution, rep.SALARY_DISTRIBUTION_SQL),
    ("risk_flags", q.risk_flags, rep.RISK_FLAGS_SQL),
    ("high_risk_employees", q.high_risk_employees, rep.HIGH_RISK_EMPLOYEES_SQL),
    ("attrition_risk", q.attrition_risk, rep.ATTRITION_RISK_SQL),
    ("demographic_breakdown", q.demographic_breakdown, rep.DEMOGRAPHIC_BREAKDOWN_SQL),
    ("report_preview", q.report_preview, rep.REPORT_PREVIEW_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, query, sql):
    root = data_root(scale)
    assert_same_rows(rows_of(query(spark, root)), duck_rows(duck(root), sql))


def test_mean_of_cents_is_rounded_once(spark):
    from pyspark.sql import functions as F

    from workforce_analytics.functions.expressions import cents, mean_of_cents

    rows = spark.range(20_001).select(F.when(F.col("id") < 10_000, 1.01).otherwise(1.0).alias("v"))
    assert rows.agg(mean_of_cents(cents(F.col("v")))).first()[0] == 1.0
    pair = spark.createDataFrame([(-1.01,), (-1.0,)], "v double")
    assert pair.agg(mean_of_cents(cents(F.col("v")))).first()[0] == -1.01
    assert pair.filter("false").agg(mean_of_cents(cents(F.col("v")))).first()[0] is None


@pytest.mark.parametrize("salaries", [[], [5.0, None, 7.0], [None] * 9 + [80000.0] * 30 + [1.0, 2.0]])
def test_tiles_of_few_and_equal_salaries(spark, salaries):
    rows = [(i, s, "IT", "PhD", 40) for i, s in enumerate(salaries)]
    profile = spark.createDataFrame(rows, "employee_id long, salary double, department string, education string, age int")
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    size, extra = divmod(len(rows), 4)
    tiles = [t for t in range(1, 5) for _ in range(size + (t <= extra))]
    got = {r["employee_id"]: r["salary_percentile"] for r in rep.salary_quartiles(profile).collect()}
    assert got == {r[0]: t for r, t in zip(ordered, tiles)}
