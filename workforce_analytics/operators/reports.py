"""The four workforce reports over the employee profile join.

Each report is one ``groupBy().agg()`` with built-in aggregates, so Spark runs
a map-side partial aggregate before the shuffle and only a few rows per group
key and task cross the network. Means and deviations skip nulls; ``r2`` is
half-up rounding to two places.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    cents,
    is_high_risk,
    mean_of_cents,
    mean_r2,
    r2,
    salary_to_tenure_ratio,
)
from .profile import employee_profile
from .ranking import rank_within, tile_of_rank

QUARTILES = 4
# Rows this near to a cut between tiles, as a share of a tile, are ranked.
NEAR_CUT = 0.02

REPORT_KEYS = {
    "department_stats": ["department"],
    "salary_distribution": ["salary_percentile", "department", "education"],
    "attrition_risk": ["department", "title", "education"],
    "demographic_breakdown": ["department", "gender", "education"],
}


def department_stats(profile: DataFrame) -> DataFrame:
    """Salary, tenure, attrition, age and experience statistics per department."""
    return profile.groupBy("department").agg(
        mean_r2(F.col("salary")).alias("avg_salary"),
        r2(F.stddev_samp("salary")).alias("salary_stddev"),
        F.count(F.lit(1)).alias("employee_count"),
        mean_r2(F.col("tenure")).alias("avg_tenure"),
        F.sum("attrition").cast("long").alias("total_attrition"),
        mean_r2(F.col("age")).alias("avg_age"),
        mean_r2(F.col("years_of_experience")).alias("avg_experience"),
    )


def salary_quartiles(profile: DataFrame, tiles: int = QUARTILES) -> DataFrame:
    """Company-wide equal-count salary tile of every joined row, 1 lowest.

    Rows are ordered by salary (nulls first), then employee_id, then the other
    profile columns, and cut as ``ntile`` would. Approximate quantiles part the
    salaries into ranges, most of them between two cuts: counting the ranges
    settles their rows. Only rows of a range that holds a cut are ranked. Reads
    ``profile`` several times, so give a table rather than a long plan.
    """
    salary = F.coalesce("salary", F.lit(float("-inf")))
    near_cuts = [k / tiles + d / tiles for k in range(1, tiles) for d in (-NEAR_CUT, NEAR_CUT)]
    bounds = profile.agg(F.percentile_approx(salary, near_cuts, 10_000)).first()[0] or []
    place = F.lit(0)
    for bound in set(bounds):
        place += (salary >= bound).cast("int") + (salary > bound).cast("int")
    placed = profile.withColumn("_range", place)
    counts = sorted(tuple(r) for r in placed.groupBy("_range").count().collect())
    total = sum(n for _, n in counts)
    tile_ends = [k * (total // tiles) + min(k, total % tiles) for k in range(1, tiles + 1)]
    settled, before, cut, done = F.lit(None).cast("int"), F.lit(0), [], 0
    for number, rows in counts:
        first, last = (bisect_left(tile_ends, rank) + 1 for rank in (done + 1, done + rows))
        here = F.col("_range") == number
        if first == last:
            settled = F.when(here, first).otherwise(settled)
        else:
            before = F.when(here, F.lit(done)).otherwise(before)
            cut.append(number)
        done += rows
    tie_breakers = [c for c in profile.columns if c not in ("salary", "employee_id")]
    order = [F.col(c).asc_nulls_first() for c in ("salary", "employee_id", *tie_breakers)]
    ranked = rank_within(placed.filter(F.col("_range").isin(cut)), order, ["_range"])
    kept = ["employee_id", "salary", "department", "education", "age"]
    return placed.filter(~F.col("_range").isin(cut)).select(*kept, settled.alias("salary_percentile")).unionByName(
        ranked.select(
            *kept, tile_of_rank(before + F.col("rank"), F.lit(total), tiles).alias("salary_percentile")
        )
    )


def salary_distribution(quartiles: DataFrame) -> DataFrame:
    """Row count, mean salary and mean age per (quartile, department, education)."""
    return quartiles.groupBy("salary_percentile", "department", "education").agg(
        F.count(F.lit(1)).alias("employee_count"),
        mean_r2(F.col("salary")).alias("avg_salary"),
        mean_r2(F.col("age")).alias("avg_age"),
    )


def risk_flags(profile: DataFrame) -> DataFrame:
    """Every joined row with its rounded salary/tenure ratio and the risk flag."""
    return profile.select(
        "employee_id",
        "department",
        "title",
        "education",
        "salary",
        "tenure",
        "distance_from_office",
        "age",
        salary_to_tenure_ratio(F.col("salary"), F.col("tenure")).alias(
            "salary_to_tenure_ratio"
        ),
        is_high_risk(F.col("salary"), F.col("tenure"), F.col("distance_from_office")).alias(
            "is_high_risk"
        ),
    )


def high_risk_employees(flags: DataFrame) -> DataFrame:
    """The flagged rows, repeats kept."""
    return flags.filter(F.col("is_high_risk")).select(
        "employee_id",
        "department",
        "title",
        "education",
        "salary",
        "tenure",
        "distance_from_office",
    )


def attrition_risk(flags: DataFrame) -> DataFrame:
    """High-risk count, headcount, mean ratio and mean age per group.

    The mean of rounded ratios is an exact sum of cents divided once, so it
    does not depend on row order; rows with a null ratio still count.
    """
    return flags.groupBy("department", "title", "education").agg(
        F.count_if(F.col("is_high_risk")).alias("high_risk_count"),
        F.count(F.lit(1)).alias("total_employees"),
        mean_of_cents(cents(F.col("salary_to_tenure_ratio"))).alias(
            "avg_salary_tenure_ratio"
        ),
        mean_r2(F.col("age")).alias("avg_age"),
    )


def demographic_breakdown(profile: DataFrame) -> DataFrame:
    """Headcount, means and attrition count per (department, gender, education)."""
    return profile.groupBy("department", "gender", "education").agg(
        F.count(F.lit(1)).alias("employee_count"),
        mean_r2(F.col("salary")).alias("avg_salary"),
        mean_r2(F.col("age")).alias("avg_age"),
        mean_r2(F.col("years_of_experience")).alias("avg_experience"),
        F.sum("attrition").cast("long").alias("attrition_count"),
    )


@dataclass
class Reports:
    """All four reports built on one shared join."""

    department_stats: DataFrame
    salary_distribution: DataFrame
    attrition_risk: DataFrame
    demographic_breakdown: DataFrame
    profile: DataFrame

    def items(self):
        return [
            ("department_stats", self.department_stats),
            ("salary_distribution", self.salary_distribution),
            ("attrition_risk", self.attrition_risk),
            ("demographic_breakdown", self.demographic_breakdown),
        ]

    def release(self) -> None:
        self.profile.unpersist()


def analyze(employees: DataFrame, demographics: DataFrame, persist: bool = False) -> Reports:
    """Build the four reports from one join; optionally keep the join for reuse.

    With ``persist`` the join is kept (memory, spilling to disk) so the four
    report jobs read it once; call ``release()`` afterwards.
    """
    profile = employee_profile(employees, demographics)
    if persist:
        profile = profile.persist(StorageLevel.MEMORY_AND_DISK)
    return Reports(
        department_stats=department_stats(profile),
        salary_distribution=salary_distribution(salary_quartiles(profile)),
        attrition_risk=attrition_risk(risk_flags(profile)),
        demographic_breakdown=demographic_breakdown(profile),
        profile=profile,
    )


BUILDERS = {
    "department_stats": department_stats,
    "salary_distribution": lambda profile: salary_distribution(salary_quartiles(profile)),
    "attrition_risk": lambda profile: attrition_risk(risk_flags(profile)),
    "demographic_breakdown": demographic_breakdown,
}


def approx_quartile_edges(profile: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate salary quartile cut points (Greenwald-Khanna summaries).

    Each edge is a salary from the data whose rank is within N / accuracy of
    k N / 4; the sketches merge map-side, so nothing is sorted or collected.
    """
    edges = profile.agg(
        F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy).alias("edges")
    )
    return edges.select(F.posexplode("edges").alias("pos", "salary_edge")).select(
        (F.col("pos") + 1).cast("int").alias("quartile"), "salary_edge"
    )


def report_preview(report: DataFrame, keys: list[str], limit: int = 20) -> DataFrame:
    """First ``limit`` rows ordered by the group keys, nulls first.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its best
    ``limit`` rows), not a full sort.
    """
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(limit)


# Reference SQL of the reports, for DuckDB over the raw tables. DuckDB divides
# decimals as doubles, so exact half-up rounding is spelled out on integers
# scaled by 10^6 (inputs hold at most six decimals).


def _half_up_div(num: str, den: str) -> str:
    """Integer quotient num / den rounded half away from zero, in DuckDB SQL."""
    return (
        f"(sign({num}) * sign({den}) * "
        f"((2 * abs({num}) + abs({den})) // nullif(2 * abs({den}), 0)))"
    )


def _mean2_sql(col: str) -> str:
    total = f"sum(round({col} * 1000000)::HUGEINT) * 100"
    n = f"count({col})::HUGEINT * 1000000"
    return f"({_half_up_div(total, n)} / 100.0)::DOUBLE"


def _ratio2_sql(num: str, den: str) -> str:
    scaled_num = f"round({num} * 1000000)::HUGEINT * 100"
    scaled_den = f"round(nullif({den}, 0) * 1000000)::HUGEINT"
    return f"({_half_up_div(scaled_num, scaled_den)} / 100.0)::DOUBLE"


PROFILE_SQL = """
SELECT e.employee_id, e.salary, e.title, e.department, e.tenure, e.attrition,
       d.age, d.gender, d.education, d.marital_status, d.distance_from_office,
       d.years_of_experience
FROM employees e JOIN demographics d ON e.employee_id = d.employee_id
"""

DEPARTMENT_STATS_SQL = f"""
WITH p AS ({PROFILE_SQL})
SELECT department,
       {_mean2_sql("salary")} AS avg_salary,
       round(stddev_samp(salary)::DECIMAL(38,10), 2)::DOUBLE AS salary_stddev,
       count(*)::BIGINT AS employee_count,
       {_mean2_sql("tenure")} AS avg_tenure,
       sum(attrition)::BIGINT AS total_attrition,
       {_mean2_sql("age")} AS avg_age,
       {_mean2_sql("years_of_experience")} AS avg_experience
FROM p GROUP BY department
"""

SALARY_QUARTILES_SQL = f"""
WITH p AS ({PROFILE_SQL})
SELECT employee_id, salary, department, education, age,
       (ntile(4) OVER (ORDER BY salary ASC NULLS FIRST, employee_id ASC NULLS FIRST,
            title ASC NULLS FIRST, department ASC NULLS FIRST, tenure ASC NULLS FIRST,
            attrition ASC NULLS FIRST, age ASC NULLS FIRST, gender ASC NULLS FIRST,
            education ASC NULLS FIRST, marital_status ASC NULLS FIRST,
            distance_from_office ASC NULLS FIRST,
            years_of_experience ASC NULLS FIRST))::INTEGER AS salary_percentile
FROM p
"""

SALARY_DISTRIBUTION_SQL = f"""
WITH q AS ({SALARY_QUARTILES_SQL})
SELECT salary_percentile, department, education,
       count(*)::BIGINT AS employee_count,
       {_mean2_sql("salary")} AS avg_salary,
       {_mean2_sql("age")} AS avg_age
FROM q GROUP BY salary_percentile, department, education
"""

RISK_FLAGS_SQL = f"""
WITH p AS ({PROFILE_SQL})
SELECT employee_id, department, title, education, salary, tenure,
       distance_from_office, age,
       {_ratio2_sql("salary", "tenure")} AS salary_to_tenure_ratio,
       coalesce(salary < 75000 AND tenure < 3 AND distance_from_office > 30, false)
           AS is_high_risk
FROM p
"""

HIGH_RISK_EMPLOYEES_SQL = f"""
SELECT employee_id, department, title, education, salary, tenure, distance_from_office
FROM ({RISK_FLAGS_SQL}) f WHERE is_high_risk
"""

ATTRITION_RISK_SQL = f"""
WITH f AS ({RISK_FLAGS_SQL})
SELECT department, title, education,
       count(*) FILTER (WHERE is_high_risk)::BIGINT AS high_risk_count,
       count(*)::BIGINT AS total_employees,
       ({_half_up_div("sum(round(salary_to_tenure_ratio * 100)::HUGEINT)",
                      "count(salary_to_tenure_ratio)::HUGEINT")} / 100.0)::DOUBLE
           AS avg_salary_tenure_ratio,
       {_mean2_sql("age")} AS avg_age
FROM f GROUP BY department, title, education
"""

DEMOGRAPHIC_BREAKDOWN_SQL = f"""
WITH p AS ({PROFILE_SQL})
SELECT department, gender, education,
       count(*)::BIGINT AS employee_count,
       {_mean2_sql("salary")} AS avg_salary,
       {_mean2_sql("age")} AS avg_age,
       {_mean2_sql("years_of_experience")} AS avg_experience,
       sum(attrition)::BIGINT AS attrition_count
FROM p GROUP BY department, gender, education
"""

REPORT_PREVIEW_SQL = f"""
SELECT * FROM ({DEPARTMENT_STATS_SQL}) s
ORDER BY department ASC NULLS FIRST LIMIT 20
"""
