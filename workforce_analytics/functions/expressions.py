"""Reusable column expressions; all built-ins, so they stay in generated code."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed high-risk rule: salary below 75,000, tenure below 3 years and a commute
# longer than 30, all strict.
RISK_SALARY_BELOW = 75000.0
RISK_TENURE_BELOW = 3.0
RISK_DISTANCE_ABOVE = 30

# Logarithmic histogram buckets: 0 for |v| < 1e-12, else
# sign(v) * (1 + floor(ln(|v| / 1e-12) / ln 1.1)).
HISTOGRAM_FLOOR = 1e-12
HISTOGRAM_GROWTH = 1.1


def r2(col: Column) -> Column:
    """Round half-up to two places (Spark ``round``, not banker's rounding)."""
    return F.round(col, 2)


# Numbers below this magnitude are summed exactly, to ten decimal places.
EXACT_BELOW = 1e18


def exact(col: Column) -> Column:
    """A number as a decimal that can be summed exactly; null beyond ``EXACT_BELOW``."""
    return F.when(F.abs(col) < EXACT_BELOW, col).try_cast("decimal(28,10)")


def rounded_mean(total: Column, n: Column) -> Column:
    """Exact total / n rounded half-up to two places; null if n is 0 or the total has over 23 digits.

    Whole multiples of n are taken off before dividing, so that no quotient is rounded twice.
    """
    total = total.try_cast("decimal(33,10)")
    twice = F.when(n > 0, n * 2).cast("decimal(20,0)")
    doubled = F.abs(total) * 200 + n.cast("decimal(19,0)")
    cents = F.round((doubled - doubled % twice) / twice, 0).cast("double")
    return F.signum(total.cast("double")) * cents / 100


def mean_r2(col: Column) -> Column:
    """Mean rounded half-up to two places, summed exactly as decimals.

    An exact decimal sum makes the result independent of row order and
    partitioning, and the half-up rounding applies to the true mean rather
    than to a double that may sit just below a half cent. A group with a number
    of 10^18 or more, or one that is not finite, gets the mean of the doubles.
    """
    mean = rounded_mean(F.sum(exact(col)), F.count(col))
    return F.when(F.max(F.abs(col)) < EXACT_BELOW, mean).otherwise(F.round(F.avg(col), 2))


def salary_to_tenure_ratio(salary: Column, tenure: Column) -> Column:
    """salary / tenure rounded half-up to two places; null when either is null
    or tenure is 0. Numbers of up to six decimal places are divided as decimals, so
    that an exact half cent rounds up; others as doubles."""
    parts = [c.try_cast("decimal(18,6)") for c in (salary, tenure)]
    short = (parts[0].cast("double") == salary) & (parts[1].cast("double") == tenure)
    ratio = F.when(short, F.round(F.try_divide(*parts), 2).cast("double"))
    return F.coalesce(ratio, F.round(F.try_divide(salary, tenure), 2))


def is_high_risk(salary: Column, tenure: Column, distance: Column) -> Column:
    """The fixed risk rule; an unknown comparison counts as false, never null."""
    rule = (
        (salary < F.lit(RISK_SALARY_BELOW))
        & (tenure < F.lit(RISK_TENURE_BELOW))
        & (distance > F.lit(RISK_DISTANCE_ABOVE))
    )
    return F.coalesce(rule, F.lit(False))


def cents(rounded: Column) -> Column:
    """A value already rounded to two places as an exact decimal count of cents."""
    return F.round(rounded * 100, 0).cast("decimal(20,0)")


def mean_of_cents(cents_col: Column) -> Column:
    """Exact mean of cent amounts, divided once and rounded half-up to 2 places."""
    total = F.sum(cents_col).cast("decimal(36,0)")
    n = F.count(cents_col).cast("decimal(18,0)")
    # Whole numbers throughout, so that no quotient is rounded twice.
    twice = F.when(n > 0, n * 2)
    doubled = F.abs(total) * 2 + n
    mean = F.round((doubled - doubled % twice) / twice, 0).cast("double")
    return F.signum(total.cast("double")) * mean / 100


def log_bucket(value: Column) -> Column:
    """Fixed logarithmic histogram bucket of a value (needs no min/max pass)."""
    mag = F.abs(value)
    k = F.floor(F.log(mag / F.lit(HISTOGRAM_FLOOR)) / F.lit(math.log(HISTOGRAM_GROWTH))) + 1
    return F.when(mag < F.lit(HISTOGRAM_FLOOR), F.lit(0)).otherwise(
        (F.signum(value) * k).cast("int")
    )
