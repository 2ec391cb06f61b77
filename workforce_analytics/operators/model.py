"""Saved attrition networks: loading with shape checks, scoring and gradients.

A model is 2,945 parameters (for four inputs), so its weights are checked
against the expected layout, brought to the driver once and shipped to the
executors inside the scoring function. Rows never leave the executors: scoring
runs as an Arrow-batched pandas UDF (NumPy matrix products on whole batches),
and gradients are summed per partition before only those sums are combined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import network as N
from .batches import in_blocks
from .features import Preprocessor, load_preprocessor

WEIGHT_COLUMNS = ["param", "row_idx", "col_idx", "value"]


class ShapeMismatchError(ValueError):
    """Stored tensors do not fit the network's shapes."""


@dataclass
class SavedModel:
    model_id: int
    pre: Preprocessor
    params: np.ndarray

    @property
    def input_size(self) -> int:
        return len(self.pre.features)


def params_from_rows(rows, input_size: int, model_id=None) -> np.ndarray:
    """Flat parameter vector from (param, row_idx, col_idx, value) rows.

    Fails when a tensor is missing or has another shape, a value is missing
    or given twice, or an unknown tensor is present.
    """
    tensors = {t.name: t for t in N.layout(input_size)}
    flat = np.full(sum(t.size for t in tensors.values()), np.nan)
    seen = np.zeros(flat.shape, dtype=bool)
    label = f"model {model_id}" if model_id is not None else "model"
    for r in rows:
        name, i, j, value = r["param"], r["row_idx"], r["col_idx"], r["value"]
        t = tensors.get(name)
        if t is None:
            raise ShapeMismatchError(f"{label}: unexpected tensor '{name}'")
        if len(t.shape) == 2:
            if j is None or not (0 <= i < t.shape[0] and 0 <= j < t.shape[1]):
                raise ShapeMismatchError(
                    f"{label}: {name}[{i}, {j}] is outside shape {t.shape}"
                )
            pos = t.offset + i * t.shape[1] + j
        else:
            if j is not None or not (0 <= i < t.shape[0]):
                raise ShapeMismatchError(f"{label}: {name}[{i}] is outside shape {t.shape}")
            pos = t.offset + i
        if seen[pos]:
            raise ShapeMismatchError(f"{label}: {name}[{i}, {j}] is given twice")
        if value is None:
            raise ShapeMismatchError(f"{label}: {name}[{i}, {j}] has no value")
        seen[pos] = True
        flat[pos] = float(value)
    if not seen.all():
        missing = [t.name for t in tensors.values() if not seen[t.offset : t.offset + t.size].all()]
        raise ShapeMismatchError(f"{label}: values missing in {', '.join(missing)}")
    return flat


def load_params(weights: DataFrame, model_id: int, input_size: int) -> np.ndarray:
    """Read one model's weights with a proven size bound and check their shapes."""
    expected = N.n_params(input_size)
    rows = (
        weights.filter(F.col("model_id") == F.lit(model_id))
        .select(*WEIGHT_COLUMNS)
        .limit(expected + 1)
        .collect()
    )
    if len(rows) != expected:
        raise ShapeMismatchError(
            f"model {model_id}: {len(rows)}{'+' if len(rows) > expected else ''} stored values, "
            f"the {input_size}-input network has {expected}"
        )
    return params_from_rows(rows, input_size, model_id)


def load_model(weights: DataFrame, preprocessors: DataFrame, model_id: int) -> SavedModel:
    pre = load_preprocessor(preprocessors, model_id)
    return SavedModel(model_id, pre, load_params(weights, model_id, len(pre.features)))


def params_table(
    spark: SparkSession, params, input_size: int, value_col: str = "value"
) -> DataFrame:
    """Flat vectors as rows (param, row_idx, col_idx, <value columns>).

    ``params`` is one flat vector (named ``value_col``) or a dict of named
    vectors of the same layout. Model-sized: 2,945 rows for four inputs.
    """
    columns = params if isinstance(params, dict) else {value_col: params}
    names = list(columns)
    arrays = [np.asarray(columns[n], dtype=np.float64) for n in names]
    rows = []
    for t in N.layout(input_size):
        for k in range(t.size):
            i, j = (k // t.shape[1], k % t.shape[1]) if len(t.shape) == 2 else (k, None)
            rows.append((t.name, i, j, *[float(a[t.offset + k]) for a in arrays]))
    schema = T.StructType(
        [
            T.StructField("param", T.StringType()),
            T.StructField("row_idx", T.IntegerType()),
            T.StructField("col_idx", T.IntegerType()),
        ]
        + [T.StructField(n, T.DoubleType()) for n in names]
    )
    return spark.createDataFrame(rows, schema)


def probability_udf(params: np.ndarray, input_size: int):
    """Pandas UDF: struct of feature doubles -> probability, dropout off."""
    flat = np.asarray(params, dtype=np.float64)

    @F.pandas_udf(T.DoubleType())
    def probability(features: pd.DataFrame) -> pd.Series:
        x = features.to_numpy(dtype=np.float64)
        if x.shape[1] != input_size:
            raise ValueError(f"expected {input_size} features, got {x.shape[1]}")
        return pd.Series(N.predict(x, flat))

    return probability


def _feature_struct(model: SavedModel, source: dict[str, Column] | None = None) -> Column:
    source = source or {}
    return F.struct(
        *[
            model.pre.feature(c, source.get(c, F.col(c))).alias(f"f{i}")
            for i, c in enumerate(model.pre.features)
        ]
    )


def require_feature_columns(df: DataFrame, model: SavedModel, what: str) -> None:
    missing = [c for c in model.pre.features if c not in df.columns]
    if missing:
        raise ValueError(
            f"model {model.model_id} needs {', '.join(missing)}, which {what} lacks"
        )


def eligible(df: DataFrame, model: SavedModel) -> Column:
    """Rows whose model features are non-null and whose categories are known."""
    cond = F.lit(True)
    for c in model.pre.features:
        cond = cond & F.col(c).isNotNull()
        if c in model.pre.vocab:
            cond = cond & model.pre.encode(c, F.col(c)).isNotNull()
    return cond


def with_probability(df: DataFrame, model: SavedModel, what: str = "the input") -> DataFrame:
    """Eligible rows of ``df`` with a ``probability`` column; others drop out."""
    require_feature_columns(df, model, what)
    score = probability_udf(model.params, model.input_size)
    return df.filter(eligible(df, model)).withColumn(
        "probability", score(_feature_struct(model))
    )


def row_loss(p: Column, y: Column) -> Column:
    """Binary cross-entropy of a probability, each logarithm floored."""
    lp = F.greatest(F.log(F.when(p > 0, p)), F.lit(N.LOG_FLOOR))
    lq = F.greatest(F.log(F.when(p < 1, 1 - p)), F.lit(N.LOG_FLOOR))
    lp = F.coalesce(lp, F.lit(N.LOG_FLOOR))
    lq = F.coalesce(lq, F.lit(N.LOG_FLOOR))
    return -(y * lp + (1 - y) * lq)


def bce_summary(scored: DataFrame, model_id: int) -> DataFrame:
    """model_id, rows and mean floored cross-entropy over labelled scored rows."""
    return (
        scored.filter(F.col("attrition").isNotNull())
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(row_loss(F.col("probability"), F.col("attrition"))).alias("loss"))
        .select(F.lit(model_id).cast("long").alias("model_id"), "rows", "loss")
    )


def compare_losses(employees: DataFrame, models: list[SavedModel]) -> DataFrame:
    """``bce_summary`` of each model, all scored in one reading of the labelled employees."""
    weights = [m.params for m in models]

    @F.pandas_udf("array<double>")
    def probabilities(*vectors: pd.Series) -> pd.Series:
        out = np.full((len(vectors[0]), len(vectors)), np.nan)
        for i, x in enumerate(vectors):
            known = x.notna().to_numpy()
            if known.any():
                out[known, i] = N.predict(np.stack(x[known].to_numpy()), weights[i])
        return pd.Series(list(out))

    spark = employees.sparkSession
    names = spark.createDataFrame([(i, m.model_id) for i, m in enumerate(models)], "place int, model_id long")
    if not models:
        return names.select("model_id", F.lit(0).cast("long").alias("rows"), F.lit(0.0).alias("loss"))
    vectors = [F.when(eligible(employees, m), m.pre.vector()) for m in models]
    scored = employees.filter(F.col("attrition").isNotNull()).select(
        "attrition", F.posexplode(probabilities(*vectors)).alias("place", "p")
    ).filter(F.col("p").isNotNull() & ~F.isnan("p"))  # a row that the model can't score
    losses = scored.groupBy("place").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(row_loss(F.col("p"), F.col("attrition"))).alias("loss")
    )
    return names.join(losses, "place", "left").select("model_id", F.coalesce("rows", F.lit(0)).alias("rows"), "loss")


# --- gradients ---------------------------------------------------------------

# Partitions whose gradient sums are added up at once.
FAN_IN = 128

GRAD_SCHEMA = T.StructType(
    [
        T.StructField("part", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("loss_sum", T.DoubleType()),
        T.StructField("grad", T.ArrayType(T.DoubleType())),
    ]
)


def gradient_sums(
    rows: DataFrame,
    params: np.ndarray,
    input_size: int,
    dropout: tuple[int, int, float] | None = None,
    place: int | None = None,
) -> DataFrame:
    """One row per non-empty partition: row count, loss sum and gradient sums.

    ``rows`` has ``x`` (array<double>), ``y`` (double) and ``row_key`` (long), or, if
    ``place`` is given, is the result of ``in_blocks``, of which the batch at that place is taken.
    ``dropout`` is (seed, step, rate): masks then depend only on those and the
    row key, never on where the row is processed. Batches of a partition are
    summed in arrival order, so a partition with the same rows in the same
    order always gives the same sums.
    """
    seed, step, rate = dropout or (0, 0, 0.0)
    flat = np.asarray(params, dtype=np.float64)
    if len(flat) != N.n_params(input_size):
        raise ValueError(f"{len(flat)} parameters do not fit {input_size} features")
    blocks = in_blocks(rows) if place is None else rows
    return _sums_of_blocks(
        blocks, flat[None, :], [step], seed, rate, place or 0, lambda sums: (int(sums[0, 0]), sums[0, 1], sums[0, 2:])
    )


def stacked_gradient_sums(
    blocks: DataFrame, params: np.ndarray, steps: list[int], seed: int, rate: float, place: int
) -> DataFrame:
    """``gradient_sums`` of several models in one pass over their batches.

    ``blocks`` is the result of ``in_blocks``. ``params`` has a row for each model and ``steps`` the number that
    its dropout depends on. ``grad`` holds row count, loss sum and gradient sums of the first model, then of the next.
    """
    return _sums_of_blocks(blocks, params, steps, seed, rate, place, lambda sums: (0, 0.0, sums.ravel()))


def _sums_of_blocks(blocks, params, steps, seed, rate, place, as_row) -> DataFrame:
    models = len(params)

    def per_partition(batches):
        # A task may be given the blocks of several partitions, one partition after the other.
        totals: dict[int, np.ndarray] = {}
        work = N.Workspace()
        for batch in batches:
            for i in range(batch.num_rows):
                part, n = batch.column("part")[i].as_py(), batch.column("rows")[i].as_py()
                x, y, keys, marks = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), kind)
                    for c, kind in (("x", np.float64), ("y", np.float64), ("row_key", np.int64), ("batches", np.uint8))
                )
                marks = marks.reshape(-1, models, -(-n // 8))[place]
                chosen = np.unpackbits(marks, axis=1, count=n).astype(bool)
                sums = N.batch_sums(x.reshape(n, models, -1), y, keys, chosen, params, steps, seed, rate, work)
                totals[part] = totals.get(part, 0) + sums
        for part, sums in totals.items():
            rows, loss, grad = as_row(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([rows]), pa.array([loss]), pa.array([grad], pa.list_(pa.float64()))],
                GRAD_SCHEMA.names,
            )

    return blocks.mapInArrow(per_partition, GRAD_SCHEMA)


def _add_sums(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values("part")
    return pd.DataFrame({
        "part": part["group"].iloc[:1], "rows": part["rows"].sum(), "loss_sum": part["loss_sum"].sum(),
        "grad": [np.stack(part["grad"].to_numpy()).sum(axis=0).tolist()],
    })


def combine_gradients(sums: DataFrame, partitions: int) -> tuple[int, float, np.ndarray]:
    """Total rows, loss sum and gradient of ``gradient_sums`` over so many partitions.

    Executors add up ``FAN_IN`` neighbouring partitions at a time until at most
    ``FAN_IN`` model-sized rows are left for the driver. Sums are always added in
    partition order.
    """
    while partitions > FAN_IN:
        grouped = sums.withColumn("group", F.floor(F.col("part") / FAN_IN)).groupBy("group")
        sums = grouped.applyInPandas(_add_sums, GRAD_SCHEMA)
        partitions = -(-partitions // FAN_IN)
    parts = sums.toArrow().sort_by("part").combine_chunks()
    n, loss, grad = sum(parts["rows"].to_pylist()), 0.0, None
    for own_loss, own in zip(parts["loss_sum"].to_pylist(), parts["grad"]):
        loss += own_loss
        g = own.values.to_numpy()
        grad = g if grad is None else grad + g
    return n, loss, grad


def labelled_vectors(employees: DataFrame, model: SavedModel) -> DataFrame:
    """x, y and a row key for the eligible labelled rows of a saved model."""
    require_feature_columns(employees, model, "employees")
    cond = eligible(employees, model) & F.col("attrition").isNotNull()
    cols = [F.col(c) for c in employees.columns]
    return employees.filter(cond).select(
        model.pre.vector().alias("x"),
        F.col("attrition").cast("double").alias("y"),
        F.xxhash64(*cols).alias("row_key"),
    )


def batch_gradient(employees: DataFrame, model: SavedModel) -> tuple[int, float, np.ndarray]:
    """Mean loss gradient over all labelled rows with dropout off."""
    rows = labelled_vectors(employees, model)
    n, loss, grad = combine_gradients(
        gradient_sums(rows, model.params, model.input_size), rows.rdd.getNumPartitions()
    )
    if n == 0:
        return 0, float("nan"), np.zeros_like(model.params)
    return n, loss / n, grad / n
