"""Scoring, loss and gradients of saved models against plain NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from workforce_analytics.functions import network as N
from workforce_analytics.operators import features as feat
from workforce_analytics.operators import model as mdl
from workforce_analytics.plans import queries as q


def numpy_model(root, model_id):
    w = pd.read_parquet(f"{root}/model_weights.parquet")
    pre = pd.read_parquet(f"{root}/model_preprocessors.parquet")
    w, pre = w[w.model_id == model_id], pre[pre.model_id == model_id]
    feats = pre[pre.kind == "feature"].sort_values("position").column_name.tolist()
    vocab = {
        c: dict(zip(g.category, g.code)) for c, g in pre[pre.kind == "category"].groupby("column_name")
    }
    scale = {r.column_name: (r.mean, r.scale) for r in pre[pre.kind == "scale"].itertuples()}
    sizes = [len(feats), 64, 32, 16, 1]
    layers = []
    for name, n_in, n_out in zip(["layer1", "layer2", "layer3", "output"], sizes[:-1], sizes[1:]):
        W = np.full((n_out, n_in), np.nan)
        b = np.full(n_out, np.nan)
        for r in w[w.param == f"{name}.weight"].itertuples():
            W[int(r.row_idx), int(r.col_idx)] = r.value
        for r in w[w.param == f"{name}.bias"].itertuples():
            b[int(r.row_idx)] = r.value
        layers.append((W, b))
    return feats, vocab, scale, layers


def numpy_scores(root, model_id):
    feats, vocab, scale, layers = numpy_model(root, model_id)
    emp = pd.read_parquet(f"{root}/employees.parquet")
    keep = emp[feats].notna().all(axis=1)
    for c in vocab:
        keep &= emp[c].isin(list(vocab[c]))
    emp = emp[keep]
    cols = []
    for c in feats:
        if c in vocab:
            cols.append(emp[c].map(vocab[c]).astype(float).to_numpy())
        else:
            m, s = scale[c]
            cols.append(((emp[c] - m) / s).to_numpy())
    h = np.column_stack(cols)
    for W, b in layers[:-1]:
        h = np.maximum(h @ W.T + b, 0)
    W, b = layers[-1]
    p = 1 / (1 + np.exp(-(h @ W.T + b)[:, 0]))
    return emp.assign(p=p)


@pytest.mark.parametrize("model_id", [1001, 1002])
def test_scores_match_numpy(spark, model_id):
    root = data_root("odd")
    want = numpy_scores(root, model_id)
    got = q.score_attrition(spark, root, model_id).toPandas()
    assert len(got) == len(want)
    a = np.sort(got.probability.to_numpy())
    b = np.sort(want.p.to_numpy())
    assert np.allclose(a, b, rtol=1e-12, atol=1e-12)


def test_bce_and_department_scores(spark):
    root = data_root("odd")
    want = numpy_scores(root, 1001)
    lab = want[want.attrition.notna()]
    y = lab.attrition.to_numpy(float)
    loss = N.row_loss(lab.p.to_numpy(), y).mean()
    got = q.bce_loss(spark, root, 1001).collect()[0]
    assert got["rows"] == len(lab)
    assert abs(got["loss"] - loss) < 1e-12
    by_dept = {r["department"]: r for r in q.risk_score_by_department(spark, root).collect()}
    for dept, g in want.groupby("department"):
        assert by_dept[dept]["scored_rows"] == len(g)
        assert abs(by_dept[dept]["avg_probability"] - g.p.mean()) < 1e-12


def test_batch_gradient_matches_finite_differences(spark):
    root = data_root("sf0.001")
    model = q._model(spark, root, 1001)
    n, loss, grad = mdl.batch_gradient(spark.read.parquet(f"{root}/employees.parquet"), model)
    vec = mdl.labelled_vectors(spark.read.parquet(f"{root}/employees.parquet"), model).toPandas()
    x = np.stack(vec.x.to_numpy())
    y = vec.y.to_numpy()
    assert n == len(y)

    def mean_loss(p):
        return N.row_loss(N.predict(x, p), y).mean()

    assert abs(mean_loss(model.params) - loss) < 1e-12
    rng = np.random.default_rng(3)
    for i in rng.choice(len(grad), 60, replace=False):
        step = 1e-6
        up, down = model.params.copy(), model.params.copy()
        up[i] += step
        down[i] -= step
        fd = (mean_loss(up) - mean_loss(down)) / (2 * step)
        assert abs(fd - grad[i]) <= 1e-5 * max(abs(fd), 1e-4), (i, fd, grad[i])


def test_gradients_of_many_partitions_are_added_on_executors(spark):
    root = data_root("sf0.001")
    model = mdl.load_model(
        spark.read.parquet(f"{root}/model_weights.parquet"),
        spark.read.parquet(f"{root}/model_preprocessors.parquet"), 1001,
    )
    rows = mdl.labelled_vectors(spark.read.parquet(f"{root}/employees.parquet"), model)
    n, loss, grad = mdl.combine_gradients(mdl.gradient_sums(rows.coalesce(1), model.params, 4), 1)
    split = mdl.gradient_sums(rows.repartition(mdl.FAN_IN + 6), model.params, 4)
    many = mdl.combine_gradients(split, mdl.FAN_IN + 6)
    assert many[0] == n
    np.testing.assert_allclose(many[1], loss, rtol=1e-9)
    np.testing.assert_allclose(many[2], grad, rtol=1e-6, atol=1e-9)


def test_adam_first_step(spark):
    root = data_root("sf0.001")
    grads = {
        (r["param"], r["row_idx"], r["col_idx"]): r["grad"]
        for r in q.batch_gradients(spark, root).collect()
    }
    saved = {
        (r["param"], r["row_idx"], r["col_idx"]): r["value"]
        for r in spark.read.parquet(f"{root}/model_weights.parquet")
        .filter("model_id = 1001")
        .collect()
    }
    rows = q.adam_update(spark, root).collect()
    assert len(rows) == 2945
    for r in rows:
        key = (r["param"], r["row_idx"], r["col_idx"])
        g = grads[key]
        assert r["m"] == pytest.approx(0.1 * g, rel=1e-12, abs=1e-300)
        expect = saved[key] - 0.001 * g / (abs(g) + 1e-8)
        assert r["value"] == pytest.approx(expect, rel=1e-9, abs=1e-12)


def test_shape_mismatch_and_roundtrip(spark, scratch):
    root = data_root("sf0.001")
    with pytest.raises(mdl.ShapeMismatchError):
        q.model_roundtrip(spark, root, 1003, 4, out_dir=f"{scratch}/rt-1003")
    got = q.model_roundtrip(spark, root, 1003, 5, out_dir=f"{scratch}/rt-1003b").count()
    assert got == N.n_params(5)
    rows = q.model_roundtrip(spark, root, 1001, 4, out_dir=f"{scratch}/rt-1001").collect()
    saved = spark.read.parquet(f"{root}/model_weights.parquet").filter("model_id = 1001")
    assert sorted(map(tuple, rows)) == sorted(
        map(tuple, saved.select("param", "row_idx", "col_idx", "value").collect())
    )


def test_score_new_employees(spark):
    root = data_root("sf0.001")
    got = q.score_new_employees(spark, root).collect()
    feats, vocab, scale, layers = numpy_model(root, 1001)
    x = np.array([[(80000 - scale["salary"][0]) / scale["salary"][1], vocab["title"]["Engineer"],
                   vocab["department"]["IT"], (5 - scale["tenure"][0]) / scale["tenure"][1]]])
    h = x
    for W, b in layers[:-1]:
        h = np.maximum(h @ W.T + b, 0)
    p = 1 / (1 + np.exp(-(h @ layers[-1][0].T + layers[-1][1])[0, 0]))
    assert got[0]["record_no"] == 1 and abs(got[0]["probability"] - p) < 1e-12
    with pytest.raises(Exception, match="Legal"):
        q.score_new_employees(
            spark, root, 1001,
            [{"salary": 1, "title": "Engineer", "department": "Legal", "tenure": 1}],
        ).collect()


def test_long_vocabulary_encodes_and_reports_unseen_values(spark):
    rows = spark.range(120_000).select(
        F.col("id").alias("employee_id"), F.lit(1.0).alias("salary"),
        F.format_string("title %06d", "id").alias("title"), F.lit("IT").alias("department"),
        F.lit(2.0).alias("tenure"), F.lit(0).alias("attrition"),
    )
    pre = feat.fit(rows)
    assert feat.label_encode(rows, pre).filter("title <> employee_id OR title IS NULL").count() == 0
    other = rows.limit(2).withColumn("title", F.when(F.col("employee_id") == 0, "Astronaut"))
    assert [r[0] for r in other.orderBy("employee_id").select(pre.unseen()).collect()] == ["unseen:title=Astronaut", None]
    with pytest.raises(Exception, match="Astronaut"):
        feat.feature_vectors(other, pre).collect()


def test_frequent_and_rare_values_get_the_same_codes(spark, monkeypatch):
    from workforce_analytics.operators import dictionary

    monkeypatch.setattr(dictionary, "FREQUENT", 3)  # only values of a third of the rows are frequent
    titles = ["b"] * 50 + ["a", "c", "é", "Z", "a"] * 10 + ["only"]
    rows = spark.createDataFrame([(i, 1.0 + i, t, "IT", 2.0, 0) for i, t in enumerate(titles)],
                                 "employee_id long, salary double, title string, department string, tenure double, attrition int")
    learned = feat.learn(rows)
    assert learned.codes["title"].others is not None and learned.codes["department"].others is None
    code = {t: i for i, t in enumerate(sorted(set(titles)))}
    found = feat.label_encode(rows, learned).collect()
    assert sorted((r.employee_id, r.title, r.department) for r in found) == [(i, code[t], 0) for i, t in enumerate(titles)]
    with pytest.raises(Exception, match="title=new"):
        feat.feature_vectors(rows.withColumn("title", F.lit("new")), learned).collect()
