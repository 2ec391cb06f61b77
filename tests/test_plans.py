"""Physical plans: reports stay in generated JVM code and never rank in one task."""

import pytest

from conftest import data_root
from workforce_analytics.plans import queries as q

REPORTS = [
    q.department_stats,
    q.salary_quartiles,
    q.salary_distribution,
    q.risk_flags,
    q.attrition_risk,
    q.demographic_breakdown,
    q.label_encode,
    q.feature_vectors,
    q.apply_employee_updates,
    q.late_arrivals,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_no_python_in_report_plans(spark, query):
    plan = plan_of(query(spark, data_root("sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_quartiles_never_window_over_all_rows(spark):
    plan = plan_of(q.salary_quartiles(spark, data_root("sf0.001")))
    assert "ntile(" not in plan.lower()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_scans_read_only_needed_columns(spark):
    df = q.score_attrition(spark, data_root("sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<employee_id:bigint,salary:double,title:string,department:string,tenure:double>" in plan
