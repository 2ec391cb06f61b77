"""Queries about saved models and requests, recomputed from the tables in plain Python."""

import collections
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import data_root
from workforce_analytics.functions import network as N
from workforce_analytics.operators import model as mdl
from workforce_analytics.plans import queries as q

ROOT = data_root("odd")


def table(name):
    return pq.read_table(f"{ROOT}/{name}.parquet").to_pylist()


def vocabulary(model_id, column):
    return {r["category"]: r["code"] for r in table("model_preprocessors")
            if r["model_id"] == model_id and r["kind"] == "category" and r["column_name"] == column}


def test_compared_losses_equal_each_models_own_in_one_reading(spark):
    compared = q.compare_models_loss(spark, ROOT)
    assert compared._jdf.queryExecution().executedPlan().toString().count("employees.parquet") <= 1
    found = {r["model_id"]: r for r in compared.collect()}
    assert sorted(found) == [1001, 1002]
    for model_id, r in found.items():
        own = q.bce_loss(spark, ROOT, model_id).first()
        assert r["rows"] == own["rows"] and r["loss"] == pytest.approx(own["loss"], rel=1e-12)
    assert mdl.compare_losses(spark.createDataFrame(table("employees")[:1]), []).count() == 0


def test_current_workforce_is_scored_and_reported(spark):
    current = q.apply_employee_updates(spark, ROOT)
    scored = q.score_current_workforce(spark, ROOT).collect()
    model = q._model(spark, ROOT, 1001)
    known = current.filter(mdl.eligible(current, model)).select(
        "employee_id", "last_changed_at", model.pre.vector().alias("x")).toPandas()
    want = sorted(zip(known.employee_id, N.predict(np.stack(known.x.to_numpy()), model.params)))
    assert np.allclose(sorted((r["employee_id"], r["probability"]) for r in scored), want, rtol=1e-12)
    people = collections.Counter(r["employee_id"] for r in table("demographics"))
    headcount = collections.Counter()
    for r in current.collect():
        headcount[r["department"]] += people[r["employee_id"]]
    found = {r["department"]: r["employee_count"] for r in q.reports_on_current(spark, ROOT).collect()}
    assert found == {d: n for d, n in headcount.items() if n}
