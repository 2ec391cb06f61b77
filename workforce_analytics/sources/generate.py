"""Seeded generation of the two HR tables from ``spark.range``.

Every random value is a keyed hash of (seed, column, key), not a draw from a
sequential generator, so a row's values do not depend on how many partitions
produce it, and any slice of keys can be regenerated on its own. All columns
are built in one projection of built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import DEMOGRAPHICS_SCHEMA, EMPLOYEES_SCHEMA

# Category odds of the generated tables, values in listed order.
TITLES = [("Engineer", 0.25), ("Manager", 0.25), ("Analyst", 0.25), ("Director", 0.25)]
DEPARTMENTS = [("IT", 0.25), ("Sales", 0.25), ("HR", 0.25), ("Finance", 0.25)]
ATTRITION = [(0, 0.7), (1, 0.3)]
GENDERS = [("M", 0.48), ("F", 0.48), ("Other", 0.04)]
EDUCATION = [("Bachelors", 0.5), ("Masters", 0.3), ("PhD", 0.1), ("High School", 0.1)]
MARITAL = [("Single", 0.4), ("Married", 0.5), ("Divorced", 0.1)]


def uniform01(seed: int, column: str, key: Column) -> Column:
    """(h + 0.5) / 2^32 with h the first 8 hex digits of md5('seed:column:key')."""
    text = F.concat(F.lit(f"{seed}:{column}:"), key.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(2.0**32)


def uniform(seed: int, column: str, key: Column, lo: float, hi: float) -> Column:
    return F.lit(lo) + F.lit(hi - lo) * uniform01(seed, column, key)


def choice(seed: int, column: str, key: Column, options: list[tuple]) -> Column:
    """A value drawn with the given odds, by comparing u with cumulative weights."""
    u = uniform01(seed, column, key)
    total = sum(p for _, p in options)
    expr = None
    acc = 0.0
    for value, p in options[:-1]:
        acc += p / total
        expr = (F.when(u < F.lit(acc), F.lit(value)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(value)))
    last = F.lit(options[-1][0])
    return last if expr is None else expr.otherwise(last)


def normal_int(seed: int, column: str, key: Column, mean: float, sd: float) -> Column:
    """Box-Muller normal, cut toward zero to an integer, not clipped."""
    u1 = uniform01(seed, f"{column}#1", key)
    u2 = uniform01(seed, f"{column}#2", key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return (F.lit(mean) + F.lit(sd) * z).cast("int")


def generate_employees(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    key = F.col("id")
    return spark.range(1, n + 1).select(
        key.alias("employee_id"),
        uniform(seed, "salary", key, 50000.0, 150000.0).alias("salary"),
        choice(seed, "title", key, TITLES).alias("title"),
        choice(seed, "department", key, DEPARTMENTS).alias("department"),
        uniform(seed, "tenure", key, 1.0, 15.0).alias("tenure"),
        choice(seed, "attrition", key, ATTRITION).cast("int").alias("attrition"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in EMPLOYEES_SCHEMA.fields])


def generate_demographics(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    key = F.col("id")
    return spark.range(1, n + 1).select(
        key.alias("employee_id"),
        normal_int(seed, "age", key, 35, 10).alias("age"),
        choice(seed, "gender", key, GENDERS).alias("gender"),
        choice(seed, "education", key, EDUCATION).alias("education"),
        choice(seed, "marital_status", key, MARITAL).alias("marital_status"),
        normal_int(seed, "distance_from_office", key, 20, 10).alias("distance_from_office"),
        normal_int(seed, "years_of_experience", key, 8, 5).alias("years_of_experience"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in DEMOGRAPHICS_SCHEMA.fields])
