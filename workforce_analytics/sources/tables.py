"""Reading the six workforce tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EMPLOYEES_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("tenure", T.DoubleType()),
        T.StructField("attrition", T.IntegerType()),
    ]
)

DEMOGRAPHICS_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("distance_from_office", T.IntegerType()),
        T.StructField("years_of_experience", T.IntegerType()),
    ]
)

EMPLOYEE_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("tenure", T.DoubleType()),
        T.StructField("attrition", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

SCORING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("param", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)

MODEL_PREPROCESSORS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

SCHEMAS = {
    "employees": EMPLOYEES_SCHEMA,
    "demographics": DEMOGRAPHICS_SCHEMA,
    "employee_updates": EMPLOYEE_UPDATES_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "model_preprocessors": MODEL_PREPROCESSORS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as Spark sees it (columns and types from the file)."""
    return spark.read.parquet(table_path(root, name))
