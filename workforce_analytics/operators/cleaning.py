"""One trustworthy row per employee from records that spell and repeat things differently.

Spellings that differ only in case or white space become the most frequent one. An
employee's rows are then reduced to the values they agree on: the smallest and the greatest
value of a column are the same exactly if there is only one. Both steps aggregate before
they shuffle, so neither a frequent spelling nor an employee with many rows is gathered in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dictionary import count_values, dictionaries
from .profile import DEMOGRAPHIC_COLUMNS, EMPLOYEE_COLUMNS

EMPLOYEE_TEXTS = ["title", "department"]
SURVEY_TEXTS = ["gender", "education", "marital_status"]


def spelling_key(text: Column) -> Column:
    """The same for spellings that differ only in case or Unicode white space."""
    return F.lower(F.regexp_replace(text, r"\p{IsWhite_Space}+", ""))


def unify_spellings(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Write each value of the text columns in its most frequent spelling, or the first of several."""
    counted = count_values(rows, columns).withColumn("key", spelling_key(F.col("value")))
    best = F.min(F.struct(-F.col("rows"), F.col("value").alias("spelling")))
    chosen = counted.groupBy("column_name", "key").agg(best["spelling"].alias("code"))
    spellings = dictionaries(counted.join(chosen, ["column_name", "key"]).drop("key"), columns)
    for c in columns:
        rows = spellings[c].encode(rows, c, f"_{c}").drop(c).withColumnRenamed(f"_{c}", c)
    return rows


def agreed_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """A row per employee: each column's only non-null value, and ``conflicts``, those with several."""
    grouped = rows.groupBy("employee_id").agg(
        *[F.min(c).alias(f"_min_{c}") for c in columns], *[F.max(c).alias(f"_max_{c}") for c in columns]
    )
    several = {c: F.col(f"_min_{c}") != F.col(f"_max_{c}") for c in columns}
    return grouped.select(
        "employee_id",
        *[F.when(~several[c], F.col(f"_min_{c}")).alias(c) for c in columns],
        F.array_compact(F.array(*[F.when(several[c], F.lit(c)) for c in columns])).alias("conflicts"),
    )


def clean_workforce(current: DataFrame, demographics: DataFrame) -> DataFrame:
    """Current records and survey answers as one row per employee of ``current``.

    Employees without a survey row stay, with nulls; survey rows without an employee drop out.
    ``conflicts`` names the columns in which an employee's rows contradict each other.
    """
    records = agreed_values(unify_spellings(current, EMPLOYEE_TEXTS), EMPLOYEE_COLUMNS)
    answers = agreed_values(unify_spellings(demographics, SURVEY_TEXTS), DEMOGRAPHIC_COLUMNS)
    joined = records.join(answers.withColumnRenamed("conflicts", "_others"), "employee_id", "left")
    none = F.array().cast("array<string>")
    return joined.select(
        "employee_id", *EMPLOYEE_COLUMNS, *DEMOGRAPHIC_COLUMNS,
        F.concat("conflicts", F.coalesce("_others", none)).alias("conflicts"),
    )


def gender_pay_gap(workforce: DataFrame) -> DataFrame:
    """How much less women earn than men per department, overall and in comparable positions.

    Positions are comparable if department, title, education and whole years of tenure are
    equal. Each position is first reduced to counts and sums of both genders.
    """
    gender = F.upper("gender")
    known = workforce.dropna(subset=["salary", "title", "department", "education", "tenure", "gender"])
    positions = known.filter(gender.isin("F", "M")).groupBy(
        "department", "title", "education", F.floor("tenure").alias("years")
    ).agg(*[
        value.alias(f"{name}_{kind}") for name, code in (("women", "F"), ("men", "M")) for kind, value in (
            ("n", F.count_if(gender == code)), ("sum", F.coalesce(F.sum(F.when(gender == code, F.col("salary"))), F.lit(0.0)))
        )
    ])
    compared = F.col("men_n") > 0
    men_alike = F.col("women_n") * F.try_divide("men_sum", "men_n")
    sums = positions.groupBy("department").agg(
        F.sum("women_n").alias("women"), F.sum("men_n").alias("men"),
        F.sum("women_sum").alias("women_sum"), F.sum("men_sum").alias("men_sum"),
        F.coalesce(F.sum(F.when(compared, F.col("women_n"))), F.lit(0)).alias("compared_women"),
        F.sum(F.when(compared & (F.col("women_n") > 0), F.col("women_sum"))).alias("a"),
        F.sum(F.when(compared & (F.col("women_n") > 0), men_alike)).alias("b"),
    )
    women_mean, men_mean = (F.try_divide(f"{g}_sum", g) for g in ("women", "men"))
    return sums.filter("women > 0 and men > 0").select(
        "department", "women", "men", (1 - F.try_divide(women_mean, men_mean)).alias("gap"),
        "compared_women", (1 - F.try_divide("a", "b")).alias("adjusted_gap"),
    )
