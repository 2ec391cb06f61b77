"""Feature preparation: label vocabularies, standard scaling, feature vectors.

What is learned from training rows (category codes, means and scales) is part of the
model. While a table is prepared for training, its vocabularies stay on the executors
(``Learned``), so they may be of any length. The preprocessor of a saved model
(``Preprocessor``) is held by the driver and sent to the tasks: scoring is then a
projection with no shuffle or join. There, short vocabularies are applied as literals,
longer ones as a hash lookup on Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import MODEL_PREPROCESSORS_SCHEMA
from .dictionary import Dictionary, count_values, dictionaries, number_values

FEATURE_ORDER = ["salary", "title", "department", "tenure"]
CATEGORY_COLUMNS = ["title", "department"]
NUMERIC_COLUMNS = ["salary", "tenure"]
TRAINING_COLUMNS = ["employee_id", "salary", "title", "department", "tenure", "attrition"]

# A literal map is searched entry by entry, so longer vocabularies are hashed.
LITERAL_ENTRIES = 100


def _hashed_codes(mapping: dict[str, int]):
    """A function of a text column that gives its codes, null when unseen."""
    codes = pd.Series(mapping, dtype="Int32")

    def look_up(values: pd.Series) -> pd.Series:
        return values.map(codes)

    return F.pandas_udf(look_up, "int")


@dataclass
class Preprocessor:
    """Feature order, per-column vocabularies and per-column (mean, scale)."""

    features: list[str]
    vocab: dict[str, dict[str, int]] = field(default_factory=dict)
    scale: dict[str, tuple[float, float]] = field(default_factory=dict)

    @property
    def categories(self) -> list[str]:
        return list(self.vocab)

    def with_codes(self, df: DataFrame) -> DataFrame:
        """``df`` with a column of codes for each category column, null when unseen."""
        return df.withColumns({code_column(c): self.encode(c, F.col(c)) for c in self.vocab})

    def encode(self, column: str, value: Column) -> Column:
        """Code of ``value`` in the column's vocabulary, null when unseen."""
        mapping = self.vocab[column]
        if not mapping:
            return F.lit(None).cast("int")
        if len(mapping) > LITERAL_ENTRIES:
            return _hashed_codes(mapping)(value)
        pairs = []
        for k, v in sorted(mapping.items()):
            pairs += [F.lit(k), F.lit(v)]
        return F.try_element_at(F.create_map(*pairs), value)

    def standardize(self, column: str, value: Column) -> Column:
        mean, scale = self.scale[column]
        return (value.cast("double") - F.lit(mean)) / F.lit(scale)

    def feature(self, column: str, value: Column) -> Column:
        if column in self.vocab:
            return self.encode(column, value).cast("double")
        return self.standardize(column, value)

    def vector(self, source: dict[str, Column] | None = None) -> Column:
        """Array of doubles in feature order, from columns of the same names."""
        source = source or {}
        return F.array(*[self.feature(c, source.get(c, F.col(c))) for c in self.features])

    def unseen(self, source: dict[str, Column] | None = None) -> Column:
        """'column=value' of the first category not in the vocabulary, else null."""
        source = source or {}
        checks = []
        for c in self.features:
            if c in self.vocab:
                v = source.get(c, F.col(c))
                checks.append(
                    F.when(
                        v.isNotNull() & self.encode(c, v).isNull(),
                        F.concat(F.lit(f"unseen:{c}="), v),
                    )
                )
        return F.coalesce(*checks) if checks else F.lit(None).cast("string")

    def strict(self, source: dict[str, Column] | None = None) -> Column:
        """Fails the job with the column and value of an unseen category."""
        bad = self.unseen(source)
        return F.when(bad.isNotNull(), F.raise_error(F.concat(F.lit("category not in vocabulary: "), bad)))


def code_column(column: str) -> str:
    return f"_{column}_code"


@dataclass
class Learned:
    """Feature order, codes and scaling learned from training rows; codes stay in tables."""

    features: list[str]
    codes: dict[str, Dictionary]
    vocabulary: DataFrame
    scale: dict[str, tuple[float, float]]

    standardize = Preprocessor.standardize

    @property
    def categories(self) -> list[str]:
        return list(self.codes)

    def with_codes(self, df: DataFrame) -> DataFrame:
        """``df`` with a column of codes for each category column, null when unseen."""
        for column, dictionary in self.codes.items():
            df = dictionary.encode(df, column, code_column(column))
        return df


def coded_vector(fitted: Preprocessor | Learned) -> Column:
    """Array of doubles in feature order, from the result of ``with_codes``."""
    return F.array(*[
        F.col(code_column(c)).cast("double") if c in fitted.categories else fitted.standardize(c, F.col(c))
        for c in fitted.features
    ])


def unseen_code(columns: list[str]) -> Column:
    """Fails the job with the first category that has no code; null if all have one."""
    missing = F.coalesce(*[
        F.when(F.col(c).isNotNull() & F.col(code_column(c)).isNull(), F.concat(F.lit(f"{c}="), F.col(c)))
        for c in columns
    ])
    return F.when(missing.isNotNull(), F.raise_error(F.concat(F.lit("category not in vocabulary: "), missing)))


def training_rows(employees: DataFrame) -> DataFrame:
    """Employees rows whose five model columns are all non-null; repeats kept."""
    cols = ["salary", "title", "department", "tenure", "attrition"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return employees.select(*TRAINING_COLUMNS).filter(cond)


def label_vocabulary(rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, code): codes 0..k-1 in code-point order of the values."""
    return number_values(count_values(rows, columns), ["column_name"]).select("column_name", "value", "code")


def scaler_stats(rows: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """(column_name, mean, scale): population mean and deviation, scale 1 if 0."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    one = rows.agg(*aggs)
    return one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.when(F.col(f"{c}__sd") == 0, F.lit(1.0))
                        .otherwise(F.col(f"{c}__sd"))
                        .alias("scale"),
                    )
                    for c in columns
                ]
            )
        ).alias("s")
    ).select("s.column_name", "s.mean", "s.scale")


def fit_scale(rows: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> dict[str, tuple[float, float]]:
    """Mean and scale of each numeric column."""
    found = {}
    for r in scaler_stats(rows, columns).collect():
        if r["mean"] is None:
            raise ValueError(f"cannot fit scaler of '{r['column_name']}': no rows")
        found[r["column_name"]] = (float(r["mean"]), float(r["scale"]))
    return found


def learn(rows: DataFrame, features: list[str] = FEATURE_ORDER) -> Learned:
    """Learn codes and scaling from ``rows`` (already filtered to training rows)."""
    categories = [c for c in features if c in CATEGORY_COLUMNS]
    coded = number_values(count_values(rows, categories), ["column_name"])
    scale = fit_scale(rows, [c for c in features if c not in categories])
    return Learned(list(features), dictionaries(coded, categories), coded.drop("rows"), scale)


def fit(rows: DataFrame, features: list[str] = FEATURE_ORDER) -> Preprocessor:
    """What ``learn`` finds, brought to the driver for scoring."""
    learned = learn(rows, features)
    vocab: dict[str, dict[str, int]] = {c: {} for c in learned.categories}
    for r in learned.vocabulary.collect():
        vocab[r["column_name"]][r["value"]] = r["code"]
    return Preprocessor(list(features), vocab, learned.scale)


def label_encode(rows: DataFrame, fitted: Preprocessor | Learned) -> DataFrame:
    """Replace title and department by their codes; unseen values fail the job."""
    guard = unseen_code(CATEGORY_COLUMNS).cast("int")
    codes = {c: F.coalesce(F.col(code_column(c)), guard) for c in CATEGORY_COLUMNS}
    return fitted.with_codes(rows).select(*[codes.get(c, F.col(c)).alias(c) for c in TRAINING_COLUMNS])


def standardize(rows: DataFrame, scale: dict[str, tuple[float, float]]) -> DataFrame:
    """employee_id and each numeric column of the training rows, standardised."""
    fitted = Preprocessor(list(scale), scale=scale)
    return rows.select("employee_id", *[fitted.standardize(c, F.col(c)).alias(c) for c in NUMERIC_COLUMNS])


def feature_vectors(rows: DataFrame, fitted: Preprocessor | Learned) -> DataFrame:
    """employee_id, features (array<double> in feature order), label (double)."""
    return fitted.with_codes(rows).select(
        "employee_id",
        F.when(unseen_code(fitted.categories).isNull(), coded_vector(fitted)).alias("features"),
        F.col("attrition").cast("double").alias("label"),
    )


def preprocessor_from_rows(rows: list, model_id: int) -> Preprocessor:
    """Build a model's stored fit from its model_preprocessors rows."""
    features: dict[int, str] = {}
    vocab: dict[str, dict[str, int]] = {}
    scale: dict[str, tuple[float, float]] = {}
    for r in rows:
        kind, col = r["kind"], r["column_name"]
        if kind == "feature":
            features[int(r["position"])] = col
        elif kind == "category":
            vocab.setdefault(col, {})[r["category"]] = int(r["code"])
        elif kind == "scale":
            scale[col] = (float(r["mean"]), float(r["scale"]))
    if not features:
        raise ValueError(f"model {model_id} has no stored feature order")
    order = [features[i] for i in sorted(features)]
    if sorted(features) != list(range(len(order))):
        raise ValueError(f"model {model_id}: feature positions are not 0..{len(order) - 1}")
    for c in order:
        if c not in vocab and c not in scale:
            raise ValueError(f"model {model_id}: feature '{c}' has neither vocabulary nor scale")
    return Preprocessor(order, vocab, scale)


def load_preprocessor(preprocessors: DataFrame, model_id: int) -> Preprocessor:
    return preprocessor_from_rows(preprocessors.filter(F.col("model_id") == model_id).collect(), model_id)


def preprocessor_table(spark: SparkSession, learned: Preprocessor | Learned, model_id: int) -> DataFrame:
    """The fit as model_preprocessors rows (feature, category and scale kinds)."""
    rows = [(model_id, "feature", c, None, None, i, None, None) for i, c in enumerate(learned.features)]
    rows += [(model_id, "scale", c, None, None, None, *fit) for c, fit in learned.scale.items()]
    table = spark.createDataFrame(rows, MODEL_PREPROCESSORS_SCHEMA)
    if isinstance(learned, Learned):
        values = learned.vocabulary
    else:
        pairs = [(c, value, code) for c, codes in learned.vocab.items() for value, code in codes.items()]
        values = spark.createDataFrame(pairs, "column_name string, value string, code int")
    return table.unionByName(
        values.select(
            F.lit(model_id).cast("long").alias("model_id"), F.lit("category").alias("kind"), "column_name",
            F.col("value").alias("category"), "code",
        ),
        allowMissingColumns=True,
    )


# Reference SQL for DuckDB over the raw tables.
TRAINING_ROWS_SQL = """
SELECT employee_id, salary, title, department, tenure, attrition FROM employees
WHERE salary IS NOT NULL AND title IS NOT NULL AND department IS NOT NULL
  AND tenure IS NOT NULL AND attrition IS NOT NULL
"""

LABEL_VOCABULARY_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
v AS (SELECT DISTINCT 'title' AS column_name, title AS value FROM t
      UNION SELECT DISTINCT 'department', department FROM t)
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1)::INTEGER
           AS code
FROM v
"""

SCALER_STATS_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL})
SELECT 'salary' AS column_name, avg(salary) AS mean,
       CASE WHEN stddev_pop(salary) = 0 THEN 1.0 ELSE stddev_pop(salary) END AS scale FROM t
UNION ALL
SELECT 'tenure', avg(tenure),
       CASE WHEN stddev_pop(tenure) = 0 THEN 1.0 ELSE stddev_pop(tenure) END FROM t
"""

LABEL_ENCODE_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}), v AS ({LABEL_VOCABULARY_SQL})
SELECT t.employee_id, t.salary, vt.code AS title, vd.code AS department, t.tenure, t.attrition
FROM t JOIN v vt ON vt.column_name = 'title' AND vt.value = t.title
       JOIN v vd ON vd.column_name = 'department' AND vd.value = t.department
"""

STANDARDIZE_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}), s AS ({SCALER_STATS_SQL})
SELECT t.employee_id,
       (t.salary - ss.mean) / ss.scale AS salary,
       (t.tenure - st.mean) / st.scale AS tenure
FROM t, s ss, s st WHERE ss.column_name = 'salary' AND st.column_name = 'tenure'
"""
