"""Typed ingest: enforce a fixed required schema and quarantine invalid rows.

A Parquet read makes every field nullable, so "required" is enforced here: a
missing column fails the job with its name, and a row with a null in a required
field is routed to quarantine together with the name of its first null column
in schema order. Valid rows pass through with their values unchanged (text is
not trimmed or case-folded; repeats are kept).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import DEMOGRAPHICS_SCHEMA, EMPLOYEES_SCHEMA

FAILED_COLUMN = "failed_column"


class MissingColumnError(ValueError):
    """Raised when an input lacks a column of its declared schema."""


@dataclass(frozen=True)
class Validated:
    """The two outputs of typed ingest."""

    valid: DataFrame
    quarantine: DataFrame


def require_columns(df: DataFrame, schema: T.StructType, table: str = "input") -> None:
    present = set(df.columns)
    for field in schema.fields:
        if field.name not in present:
            raise MissingColumnError(f"{table}: required column '{field.name}' is missing")


def first_null_column(schema: T.StructType) -> Column:
    """Name of the first null field of a row in schema order, else null."""
    return F.coalesce(
        *[F.when(F.col(f.name).isNull(), F.lit(f.name)) for f in schema.fields]
    )


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def validate(df: DataFrame, schema: T.StructType, table: str = "input") -> Validated:
    """Split ``df`` into valid rows and quarantined rows (with ``failed_column``)."""
    require_columns(df, schema, table)
    typed = cast_to_schema(df, schema).withColumn(FAILED_COLUMN, first_null_column(schema))
    valid = typed.filter(F.col(FAILED_COLUMN).isNull()).drop(FAILED_COLUMN)
    quarantine = typed.filter(F.col(FAILED_COLUMN).isNotNull())
    return Validated(valid, quarantine)


def typed_employees(employees: DataFrame) -> Validated:
    return validate(employees, EMPLOYEES_SCHEMA, "employees")


def typed_demographics(demographics: DataFrame) -> Validated:
    return validate(demographics, DEMOGRAPHICS_SCHEMA, "demographics")


def validation_summary(employees: DataFrame, demographics: DataFrame) -> DataFrame:
    """Rows failing validation per table and first null column."""
    parts = []
    for name, df, schema in (
        ("employees", employees, EMPLOYEES_SCHEMA),
        ("demographics", demographics, DEMOGRAPHICS_SCHEMA),
    ):
        require_columns(df, schema, name)
        parts.append(
            df.select(first_null_column(schema).alias("column_name"))
            .filter(F.col("column_name").isNotNull())
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("failed_rows"))
            .select(F.lit(name).alias("table_name"), "column_name", "failed_rows")
        )
    return parts[0].unionByName(parts[1])


# Reference SQL for DuckDB over the raw tables.
TYPED_EMPLOYEES_SQL = """
SELECT employee_id, salary, title, department, tenure, attrition FROM employees
WHERE employee_id IS NOT NULL AND salary IS NOT NULL AND title IS NOT NULL
  AND department IS NOT NULL AND tenure IS NOT NULL AND attrition IS NOT NULL
"""

TYPED_DEMOGRAPHICS_SQL = """
SELECT employee_id, age, gender, education, marital_status, distance_from_office,
       years_of_experience
FROM demographics
WHERE employee_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
  AND education IS NOT NULL AND marital_status IS NOT NULL
  AND distance_from_office IS NOT NULL AND years_of_experience IS NOT NULL
"""

VALIDATION_SUMMARY_SQL = """
WITH f AS (
  SELECT 'employees' AS table_name,
         CASE WHEN employee_id IS NULL THEN 'employee_id' WHEN salary IS NULL THEN 'salary'
              WHEN title IS NULL THEN 'title' WHEN department IS NULL THEN 'department'
              WHEN tenure IS NULL THEN 'tenure' WHEN attrition IS NULL THEN 'attrition'
         END AS column_name
  FROM employees
  UNION ALL
  SELECT 'demographics',
         CASE WHEN employee_id IS NULL THEN 'employee_id' WHEN age IS NULL THEN 'age'
              WHEN gender IS NULL THEN 'gender' WHEN education IS NULL THEN 'education'
              WHEN marital_status IS NULL THEN 'marital_status'
              WHEN distance_from_office IS NULL THEN 'distance_from_office'
              WHEN years_of_experience IS NULL THEN 'years_of_experience'
         END
  FROM demographics
)
SELECT table_name, column_name, count(*)::BIGINT AS failed_rows
FROM f WHERE column_name IS NOT NULL GROUP BY table_name, column_name
"""
