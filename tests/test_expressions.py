"""Rounded means and ratios against exact fractions, at both ends of the number range."""

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from workforce_analytics.functions.expressions import mean_r2, salary_to_tenure_ratio


def half_up(value: Fraction) -> float:
    cents = abs(value) * 100
    return math.copysign(math.floor(cents + Fraction(1, 2)) / 100, value)


@pytest.mark.parametrize("values", [
    [10.0**12, 1.0], [10.0**13, -1.0, 2.0], [2.44, 9.79], [-2.44, -9.79], [1e-7], [0.005], [0.015, None], [3.3333333333],
])
def test_means_are_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    known = [Fraction(Decimal(repr(v))) for v in values if v is not None]
    assert df.agg(mean_r2(df.v)).first()[0] == half_up(sum(known) / len(known))


def test_means_of_other_numbers(spark):
    for values, expected in (([], None), ([None], None), ([1e300, 3e300], 2e300), ([math.inf, 1.0], math.inf)):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        assert df.agg(mean_r2(df.v)).first()[0] == expected
    ints = spark.createDataFrame([(3,), (4,)], "v int")
    assert ints.agg(mean_r2(ints.v)).first()[0] == 3.5


def test_ratios(spark):
    rows = [(164915.55, 0.08), (50000.0, 1e-7), (1e12, 4.0), (1.0, 0.0), (None, 1.0), (1.0, None), (1e300, 2.0), (10.0, 3.123456789)]
    df = spark.createDataFrame(rows, "s double, t double")
    found = [r[0] for r in df.select(salary_to_tenure_ratio(df.s, df.t)).collect()]
    exact = Decimal("164915.55") / Decimal("0.08")
    assert found == [float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP)), 5e11, 2.5e11, None, None, None, 5e299, 3.2]
