"""Clean records, pay gaps, audits, explanations and drift, recomputed row by row in plain Python."""

import collections
import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from workforce_analytics.functions import network as N
from workforce_analytics.operators import cleaning, monitoring
from workforce_analytics.operators.ranking import running_totals
from workforce_analytics.plans import queries as q

ROOT = data_root("odd")
PROFILE = ["salary", "title", "department", "tenure", "attrition", "age", "gender", "education", "marital_status",
           "distance_from_office", "years_of_experience"]


def close(found, wanted):
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert tuple(found[key]) == pytest.approx(tuple(values), rel=1e-9, abs=1e-12), key


@pytest.fixture(scope="module")
def workforce(spark):
    return q.clean_workforce_job(spark, ROOT)


def unified(rows, columns):
    for c in columns:
        spellings = collections.defaultdict(collections.Counter)
        for r in rows:
            if r[c] is not None:
                spellings["".join(r[c].split()).lower()][r[c]] += 1
        best = {k: min(n, key=lambda s: (-n[s], s)) for k, n in spellings.items()}
        for r in rows:
            r[c] = r[c] if r[c] is None else best["".join(r[c].split()).lower()]
    return rows


def test_clean_rows(spark, workforce):
    employees = unified([r.asDict() for r in q.apply_employee_updates(spark, ROOT).collect()], ["title", "department"])
    survey = unified(pq.read_table(f"{ROOT}/demographics.parquet").to_pylist(), ["gender", "education", "marital_status"])
    values = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in employees:
        values[r["employee_id"]]["salary"]  # an employee without a survey row stays
    for r in itertools.chain(employees, (r for r in survey if r["employee_id"] in values)):
        for c in PROFILE:
            if r.get(c) is not None:
                values[r["employee_id"]][c].add(r[c])
    found = {r["employee_id"]: r for r in workforce.collect()}
    assert found.keys() == values.keys()
    conflicts = 0
    for key, own in values.items():
        assert [found[key][c] for c in PROFILE] == [next(iter(own[c])) if len(own[c]) == 1 else None for c in PROFILE]
        assert found[key]["conflicts"] == [c for c in PROFILE if len(own[c]) > 1]
        conflicts += len(found[key]["conflicts"])
    assert conflicts > 0


def test_cleaning_again_changes_nothing(spark, workforce):
    again = cleaning.clean_workforce(workforce, workforce).drop("conflicts")
    assert again.exceptAll(workforce.drop("conflicts")).isEmpty() and again.count() == workforce.count()


def test_gender_pay_gap(workforce):
    positions = collections.defaultdict(lambda: {"F": [], "M": []})
    for r in workforce.collect():
        if None not in (r.salary, r.title, r.department, r.education, r.tenure, r.gender) and r.gender.upper() in "FM":
            positions[r.department, r.title, r.education, math.floor(r.tenure)][r.gender.upper()].append(r.salary)
    want = {}
    for department in {k[0] for k in positions}:
        own = [p for k, p in positions.items() if k[0] == department]
        women, men = ([s for p in own for s in p[g]] for g in "FM")
        alike = [p for p in own if p["F"] and p["M"]]
        a, b = sum(sum(p["F"]) for p in alike), sum(len(p["F"]) * np.mean(p["M"]) for p in alike)
        if women and men:
            want[department] = (len(women), len(men), 1 - np.mean(women) / np.mean(men), sum(len(p["F"]) for p in alike), 1 - a / b)
    close({r[0]: r[1:] for r in cleaning.gender_pay_gap(workforce).collect()}, want)


def test_pay_gap_without_comparable_men(spark):
    rows = [("IT", "A", "PhD", 1.5, "f", 10.0), ("IT", "B", "PhD", 1.5, "M", 0.0), ("HR", "A", "PhD", 1.0, "F", 1.0)]
    made = spark.createDataFrame(rows, "department string, title string, education string, tenure double, gender string, salary double")
    assert [tuple(r) for r in cleaning.gender_pay_gap(made).collect()] == [("IT", 1, 1, None, 0, None)]


def test_audit(spark, workforce):
    model = q._model(spark, ROOT, 1001)
    groups = collections.defaultdict(list)
    scored = monitoring.with_probability(workforce.filter("attrition is not null"), model)
    for r in scored.collect():
        decade = None if r.age is None else str(r.age // 10 * 10)
        for key in (("all", None), ("gender", r.gender), ("education", r.education), ("marital_status", r.marital_status), ("age", decade)):
            groups[key].append((round(r.probability, 9), r.attrition))
    want = {}
    for key, own in groups.items():
        p, y = np.array(own).T
        pairs = p[y == 1][:, None] - p[y == 0][None, :]
        auc = (np.sign(pairs) + 1).mean() / 2 if pairs.size else None
        want[key] = (len(own), int(y.sum()), p.mean(), auc)
    found = {(r.attribute, r.value): r[2:] for r in monitoring.audit_model(workforce, model).collect()}
    close({k: v for k, v in found.items() if v[3] is not None}, {k: v for k, v in want.items() if v[3] is not None})
    assert found.keys() == want.keys()


@pytest.mark.parametrize("model_id", [1001, 1002])
def test_explanations(spark, model_id):
    model = q._model(spark, ROOT, model_id)
    emp = q._employees(spark, ROOT).orderBy("employee_id").limit(25)
    rows = emp.filter(monitoring.eligible(emp, model)).select("employee_id", model.pre.vector().alias("x")).distinct().collect()
    codes = [[0.0], sorted(model.pre.vocab["title"].values()), sorted(model.pre.vocab["department"].values()), [0.0]]

    def value(x, known):
        options = [[x[i]] if i in known else codes[i] for i in range(4)]
        return N.predict(np.array(list(itertools.product(*options)), float), model.params).mean()

    want = {}
    for r in rows:
        effects = np.zeros(4)
        for order in itertools.permutations(range(4)):
            for n, i in enumerate(order):
                effects[i] += (value(r.x, order[:n + 1]) - value(r.x, order[:n])) / 24
        want[r.employee_id, round(value(r.x, range(4)), 12)] = (value(r.x, ()), *effects)
    found = {(r.employee_id, round(r.probability, 12)): r[1:6] for r in monitoring.explain_scores(emp, model).collect()}
    close(found, want)
    with pytest.raises(ValueError, match="other features"):
        monitoring.explain_scores(emp, q._model(spark, ROOT, 1003))


def test_running_totals_of_groups_over_many_partitions(spark):
    rows = [(None if g == 0 else g, i, (i * 7) % 5) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, i int, n int").repartition(6)
    for r in running_totals(df, ["g"], "i", ["n"]).collect():
        own = [n for g, i, n in rows if g == r.g]
        assert (r.n_before, r.n_total) == (sum(own[:r.i]), sum(own))
