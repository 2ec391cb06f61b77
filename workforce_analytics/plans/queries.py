"""Named queries over a folder of workforce tables.

Every function takes ``(spark, root)``, where ``root`` holds
``employees.parquet``, ``demographics.parquet`` and the other tables, and
returns a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import network as net
from ..operators import changefeed as cf
from ..operators import cleaning as clean
from ..operators import features as feat
from ..operators import model as mdl
from ..operators import monitoring as mon
from ..operators import profile as prof
from ..operators import reports as rep
from ..operators import timeline as tl
from ..operators.dictionary import count_values
from ..sources import typed
from ..sources.tables import read_table, table_path
from ..streaming import daily as sdaily
from ..streaming import updates as supd
from ..storage import checkpoint_base, ensure_checkpoint_dir, materialize, scratch_path

DEFAULT_MODEL = 1001


def _employees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def _demographics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "demographics")


def _profile(spark: SparkSession, root: str) -> DataFrame:
    return prof.employee_profile(_employees(spark, root), _demographics(spark, root))


# --- ingest and keys -------------------------------------------------------


def typed_employees(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Valid employee rows; the others go to ``out_dir/quarantine`` with the failing column."""
    rows = typed.typed_employees(_employees(spark, root))
    out_dir = out_dir or scratch_path(spark, "typed-employees")
    rows.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return rows.valid


def typed_demographics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Valid survey rows; the others go to ``out_dir/quarantine`` with the failing column."""
    rows = typed.typed_demographics(_demographics(spark, root))
    out_dir = out_dir or scratch_path(spark, "typed-demographics")
    rows.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return rows.valid


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return typed.validation_summary(_employees(spark, root), _demographics(spark, root))


def employee_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return prof.employee_key_conflicts(_employees(spark, root), _demographics(spark, root))


def dedupe_employees(spark: SparkSession, root: str) -> DataFrame:
    return prof.dedupe_rows(_employees(spark, root))


def employee_profile(spark: SparkSession, root: str) -> DataFrame:
    return _profile(spark, root)


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    return prof.join_coverage(_employees(spark, root), _demographics(spark, root))


# --- reports ---------------------------------------------------------------


def department_stats(spark: SparkSession, root: str) -> DataFrame:
    return rep.department_stats(_profile(spark, root))


def salary_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return rep.salary_quartiles(materialize(_profile(spark, root), "profile"))


def salary_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rep.salary_distribution(salary_quartiles(spark, root))


def risk_flags(spark: SparkSession, root: str) -> DataFrame:
    return rep.risk_flags(_profile(spark, root))


def high_risk_employees(spark: SparkSession, root: str) -> DataFrame:
    return rep.high_risk_employees(rep.risk_flags(_profile(spark, root)))


def attrition_risk(spark: SparkSession, root: str) -> DataFrame:
    return rep.attrition_risk(rep.risk_flags(_profile(spark, root)))


def demographic_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return rep.demographic_breakdown(_profile(spark, root))


def report_preview(
    spark: SparkSession, root: str, report: str = "department_stats", limit: int = 20
) -> DataFrame:
    chosen = rep.BUILDERS[report](_profile(spark, root))
    return rep.report_preview(chosen, rep.REPORT_KEYS[report], limit)



# --- feature preparation -------------------------------------------------------


def _training(spark: SparkSession, root: str) -> DataFrame:
    return feat.training_rows(_employees(spark, root))


def label_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return feat.label_vocabulary(_training(spark, root))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    rows = _training(spark, root)
    return feat.label_encode(rows, feat.learn(rows))


def scaler_stats(spark: SparkSession, root: str) -> DataFrame:
    return feat.scaler_stats(_training(spark, root))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    rows = _training(spark, root)
    return feat.standardize(rows, feat.fit_scale(rows))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    rows = _training(spark, root)
    return feat.feature_vectors(rows, feat.learn(rows))


# --- saved models ----------------------------------------------------------------


def _model(spark: SparkSession, root: str, model_id: int) -> mdl.SavedModel:
    return mdl.load_model(
        read_table(spark, root, "model_weights"),
        read_table(spark, root, "model_preprocessors"),
        model_id,
    )


def _preprocessor(spark: SparkSession, root: str, model_id: int) -> feat.Preprocessor:
    return feat.load_preprocessor(read_table(spark, root, "model_preprocessors"), model_id)


def model_roundtrip(
    spark: SparkSession,
    root: str,
    model_id: int = DEFAULT_MODEL,
    input_size: int = 4,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a model's tables, read them back and load them with a shape check."""
    out_dir = out_dir or scratch_path(spark, f"model-{model_id}")
    weights = read_table(spark, root, "model_weights").filter(F.col("model_id") == model_id)
    pre = read_table(spark, root, "model_preprocessors").filter(F.col("model_id") == model_id)
    weights.write.mode("overwrite").parquet(f"{out_dir}/model_weights")
    pre.write.mode("overwrite").parquet(f"{out_dir}/model_preprocessors")
    reread = spark.read.parquet(f"{out_dir}/model_weights")
    mdl.load_params(reread, model_id, input_size)
    feat.load_preprocessor(spark.read.parquet(f"{out_dir}/model_preprocessors"), model_id)
    return reread.select(*mdl.WEIGHT_COLUMNS)


def score_attrition(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    model = _model(spark, root, model_id)
    return mdl.with_probability(_employees(spark, root), model, "employees").select(
        "employee_id", "probability"
    )


def score_new_employees(
    spark: SparkSession,
    root: str,
    model_id: int = DEFAULT_MODEL,
    records: list[dict] | None = None,
) -> DataFrame:
    """Score records given as values; an unseen category fails the job."""
    records = records or [{"salary": 80000, "title": "Engineer", "department": "IT", "tenure": 5}]
    model = _model(spark, root, model_id)
    schema = T.StructType(
        [T.StructField("record_no", T.IntegerType())]
        + [
            T.StructField(c, T.StringType() if c in model.pre.vocab else T.DoubleType())
            for c in model.pre.features
        ]
    )
    rows = []
    for i, r in enumerate(records, start=1):
        values = []
        for c in model.pre.features:
            if c not in r:
                raise ValueError(f"record {i} lacks '{c}'")
            v = r[c]
            values.append(v if c in model.pre.vocab else (None if v is None else float(v)))
        rows.append((i, *values))
    df = spark.createDataFrame(rows, schema)
    guard = model.pre.strict()
    score = mdl.probability_udf(model.params, model.input_size)
    return df.select(
        "record_no",
        score(
            F.struct(
                *[
                    F.when(guard.isNull(), model.pre.feature(c, F.col(c))).alias(f"f{i}")
                    for i, c in enumerate(model.pre.features)
                ]
            )
        ).alias("probability"),
    )


def risk_score_by_department(
    spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL
) -> DataFrame:
    model = _model(spark, root, model_id)
    scored = mdl.with_probability(_employees(spark, root), model, "employees")
    return scored.groupBy("department").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.avg("probability").alias("avg_probability")
    )


def bce_loss(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    model = _model(spark, root, model_id)
    scored = mdl.with_probability(_employees(spark, root), model, "employees")
    return mdl.bce_summary(scored, model_id)


def compare_models_loss(spark: SparkSession, root: str) -> DataFrame:
    weights = read_table(spark, root, "model_weights")
    pres = read_table(spark, root, "model_preprocessors")
    emp = _employees(spark, root)
    ids = [r["model_id"] for r in weights.select("model_id").distinct().collect()]
    models = []
    for model_id in sorted(ids):
        try:
            model = mdl.load_model(weights, pres, model_id)
        except mdl.ShapeMismatchError:
            continue
        if all(c in emp.columns for c in model.pre.features):
            models.append(model)
    return mdl.compare_losses(emp, models)


def _batch_gradient(spark: SparkSession, root: str, model_id: int):
    model = _model(spark, root, model_id)
    n, loss, grad = mdl.batch_gradient(_employees(spark, root), model)
    return model, grad


def batch_gradients(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    model, grad = _batch_gradient(spark, root, model_id)
    return mdl.params_table(spark, grad, model.input_size, "grad")


def adam_update(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The first Adam step (t = 1, zero moments) from the full-batch gradient."""
    model, grad = _batch_gradient(spark, root, model_id)
    opt = net.Adam()
    zero = np.zeros_like(grad)
    value, m, v = opt.update(model.params, grad, zero, zero, 1)
    return mdl.params_table(spark, {"value": value, "m": m, "v": v}, model.input_size)


# --- change feed -------------------------------------------------------------------


def _updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employee_updates")


def dedupe_updates(spark: SparkSession, root: str) -> DataFrame:
    return cf.dedupe_updates(_updates(spark, root))


def _write_table(df: DataFrame, path: str) -> DataFrame:
    """Write (replacing any previous run's files) and read the table back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_employee_updates(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed and write the current employee table; returns that table."""
    out_dir = out_dir or scratch_path(spark, "current-employees")
    current = cf.apply_updates(_employees(spark, root), _updates(spark, root))
    return _write_table(current, out_dir)


def employee_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every employee record with the time span in which it held; returns that table."""
    history = tl.employee_history(_employees(spark, root), _updates(spark, root))
    return _write_table(history, out_dir or scratch_path(spark, "employee-history"))


def workforce_by_month(spark: SparkSession, root: str) -> DataFrame:
    updates = _updates(spark, root)
    return tl.workforce_by_month(tl.employee_history(_employees(spark, root), updates), updates)


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    return tl.retention_curve(_employees(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return cf.late_arrivals(_updates(spark, root))


def most_changed_employees(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return cf.most_changed(_updates(spark, root), k)


def approx_distinct_changed_employees(spark: SparkSession, root: str) -> DataFrame:
    return cf.distinct_changed_per_month(_updates(spark, root))


def approx_salary_quartile_edges(spark: SparkSession, root: str) -> DataFrame:
    return rep.approx_quartile_edges(_profile(spark, root))


def reports_on_current(spark: SparkSession, root: str) -> DataFrame:
    current = cf.apply_updates(_employees(spark, root), _updates(spark, root))
    return rep.department_stats(prof.employee_profile(current, _demographics(spark, root)))


def score_current_workforce(
    spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL, out_dir: str | None = None
) -> DataFrame:
    """Score the current records with a saved model and write the score table."""
    model = _model(spark, root, model_id)
    current = cf.apply_updates(_employees(spark, root), _updates(spark, root))
    scores = mdl.with_probability(current, model, "the current employee table").select(
        "employee_id", "last_changed_at", "probability"
    )
    return _write_table(scores, out_dir or scratch_path(spark, f"current-scores-{model_id}"))


# --- clean records and checks on a model ----------------------------------------------


def clean_workforce_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per current employee, with unified spellings and contradictions named; returns that table."""
    current = cf.apply_updates(_employees(spark, root), _updates(spark, root))
    # Cleaning reads the records more than once.
    current = materialize(current, "current-employees")
    cleaned = clean.clean_workforce(current, _demographics(spark, root))
    return _write_table(cleaned, out_dir or scratch_path(spark, "clean-workforce"))


def gender_pay_gap(spark: SparkSession, root: str) -> DataFrame:
    """How much less women earn than men per department, overall and in comparable positions."""
    return clean.gender_pay_gap(clean_workforce_job(spark, root))


def audit_attrition_model(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """How well a saved model ranks leavers, overall and per group of employees."""
    return mon.audit_model(clean_workforce_job(spark, root), _model(spark, root, model_id))


def explain_attrition(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """What each feature adds to each employee's attrition score."""
    return mon.explain_scores(_employees(spark, root), _model(spark, root, model_id))


# --- training ----------------------------------------------------------------------


# --- streaming ---------------------------------------------------------------------


def streaming_apply_updates(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the feed into the current table; returns the table once caught up."""
    out_dir = out_dir or scratch_path(spark, "streamed-current")
    emp = _employees(spark, root)
    return supd.run_apply_updates(
        spark, emp, table_path(root, "employee_updates"), out_dir, max_files_per_trigger
    ).rows()


def streaming_department_stats(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Department figures of the streamed current table, refreshed every micro-batch."""
    out_dir = out_dir or scratch_path(spark, "streamed-department-stats")
    emp = _employees(spark, root)
    return supd.run_apply_updates(
        spark, emp, table_path(root, "employee_updates"), out_dir, max_files_per_trigger,
        keep_department_stats=True,
    ).department_stats()


def streaming_daily_changes(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "streamed-daily-changes")
    sdaily.run_daily_changes(spark, table_path(root, "employee_updates"), out_dir, max_files_per_trigger)
    return sdaily.daily_changes(spark, out_dir)


def streaming_daily_changes_watermarked(
    spark: SparkSession,
    root: str,
    lateness: str = "3 days",
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "streamed-daily-changes-watermarked")
    sdaily.run_daily_changes_watermarked(
        spark, table_path(root, "employee_updates"), out_dir, lateness, max_files_per_trigger
    )
    return sdaily.closed_days(spark, out_dir)


# --- jobs --------------------------------------------------------------------------
