"""Whether a saved model can be relied on: its accuracy per group, its reasons, and its inputs' drift."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import network as N
from .changefeed import utc_date
from .dictionary import count_values
from .features import CATEGORY_COLUMNS, FEATURE_ORDER, NUMERIC_COLUMNS
from .model import SavedModel, eligible, with_probability
from .ranking import running_totals


def audit_model(workforce: DataFrame, model: SavedModel) -> DataFrame:
    """How well a model ranks leavers: overall and by gender, age, education and marital status.

    ``auc`` is the share of pairs of a leaver and another employee in which the leaver has the
    higher probability, equal ones counting half. Pairs are counted from running totals
    over the probabilities of a group, rounded to nine places, and never formed.
    """
    scored = with_probability(workforce.filter(F.col("attrition").isNotNull()), model, "the workforce")
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    groups = {"all": F.lit(None).cast("string"), "gender": F.col("gender"), "education": F.col("education"),
              "marital_status": F.col("marital_status"), "age": decade}
    # Grouping aggregates before the shuffle, so the group of all employees does not land in a task.
    counted = scored.select(
        F.round("probability", 9).alias("p"), "attrition",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), v.alias("value")) for a, v in groups.items()])).alias("g"),
    ).groupBy("g.attribute", "g.value", "p").agg(
        F.count_if(F.col("attrition") == 1).alias("leavers"), F.count_if(F.col("attrition") != 1).alias("others")
    )
    totals = running_totals(counted, ["attribute", "value"], "p", ["others"])
    # Two points for a pair in the right order, one for equal probabilities.
    points = F.sum((F.col("leavers") * (2 * F.col("others_before") + F.col("others"))).cast("decimal(38,0)"))
    rows = F.col("leavers") + F.col("others")
    found = totals.groupBy("attribute", "value").agg(
        F.sum(rows).alias("employees"), F.sum("leavers").alias("leavers"), F.sum("others").alias("others"),
        (F.sum(F.col("p") * rows) / F.sum(rows)).alias("avg_probability"), points.alias("points"),
    )
    pairs = F.col("leavers").cast("double") * F.col("others")
    return found.select(
        "attribute", "value", "employees", "leavers", "avg_probability",
        F.try_divide(F.col("points").cast("double") / 2, pairs).alias("auc"),
    )


def explain_scores(employees: DataFrame, model: SavedModel) -> DataFrame:
    """How much each feature raises or lowers each employee's score (its Shapley value).

    A number that is not known takes the model's mean; a category that is not known takes
    every value of the vocabulary in turn. A feature's effect is the rise of the mean
    probability when it becomes known, averaged over all orders of the four features. Baseline
    and effects add up to the probability.
    """
    if sorted(model.pre.features) != sorted(FEATURE_ORDER):
        raise ValueError(f"model {model.model_id} has other features than {', '.join(FEATURE_ORDER)}")
    place = {c: i for i, c in enumerate(model.pre.features)}
    numbers = [place[c] for c in NUMERIC_COLUMNS]
    categories = [place[c] for c in CATEGORY_COLUMNS]
    codes = [sorted(model.pre.vocab[c].values()) for c in CATEGORY_COLUMNS]
    params = model.params

    def known_values(x: np.ndarray) -> np.ndarray:
        """Mean probability of each row for each set of known features, a bit for each."""
        out = np.zeros((len(x), 16))
        for mask in range(4):
            given, bits = x.copy(), 0
            for bit, at in enumerate(numbers):
                if mask >> bit & 1:
                    bits |= 1 << at
                else:
                    given[:, at] = 0.0  # the mean, standardised
            for first in codes[0]:
                for second in codes[1]:
                    given[:, categories[0]], given[:, categories[1]] = first, second
                    p = N.predict(given, params)
                    own = [x[:, categories[0]] == first, x[:, categories[1]] == second]
                    out[:, bits] += p / (len(codes[0]) * len(codes[1]))
                    out[:, bits | 1 << categories[0]] += p * own[0] / len(codes[1])
                    out[:, bits | 1 << categories[1]] += p * own[1] / len(codes[0])
                    out[:, bits | 1 << categories[0] | 1 << categories[1]] += p * (own[0] & own[1])
        return out

    @F.pandas_udf("array<double>")
    def explain(vectors: pd.Series) -> pd.Series:
        value = known_values(np.stack(vectors.to_numpy()).astype(np.float64))
        effects = np.zeros((len(value), 4))
        for known in range(16):
            size = known.bit_count()
            for i in range(4):
                if not known >> i & 1:
                    weight = math.factorial(size) * math.factorial(3 - size) / 24
                    effects[:, i] += weight * (value[:, known | 1 << i] - value[:, known])
        return pd.Series(list(np.column_stack([value[:, 0], effects, value[:, 15]])))

    explained = employees.filter(eligible(employees, model)).select("employee_id", explain(model.pre.vector()).alias("e"))
    return explained.select(
        "employee_id", F.col("e")[0].alias("baseline"),
        *[F.col("e")[place[c] + 1].alias(f"{c}_effect") for c in FEATURE_ORDER],
        F.col("e")[5].alias("probability"),
    )


def request_drift(parsed: DataFrame, training: DataFrame) -> DataFrame:
    """How far each month's valid requests differ from the training rows, per column.

    For numbers it is the greatest difference between the shares of both sides up to any value,
    for categories half the sum of the differences of all shares. Both sides are counted per
    value first; numbers are then compared by running totals.
    """
    requests = parsed.filter("valid").withColumn("month", F.trunc(utc_date(F.col("received_at")), "month"))
    size = training.count()

    def numbers(rows: DataFrame, *keys: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NUMERIC_COLUMNS])
        return rows.select(*keys, F.explode(pairs).alias("pair")).groupBy(*keys, "pair.column_name", "pair.value").count()

    asked = numbers(requests, "month").withColumnRenamed("count", "rows")
    points = asked.select("column_name", "value", F.lit(0).alias("known")).distinct().unionByName(
        numbers(training).withColumnRenamed("count", "known")
    ).groupBy("column_name", "value").agg(F.sum("known").alias("known"))
    known = running_totals(points, ["column_name"], "value", ["known"])
    share = [F.col("known_before") / size, (F.col("known_before") + F.col("known")) / size] if size else [F.lit(None)] * 2
    compared = running_totals(asked, ["month", "column_name"], "value", ["rows"]).join(known, ["column_name", "value"])
    # Between two values of requests only the employees' share grows, so its extremes are at these values.
    below = F.abs(F.col("rows_before") / F.col("rows_total") - share[0])
    upto = F.abs((F.col("rows_before") + F.col("rows")) / F.col("rows_total") - share[1])
    of_numbers = compared.groupBy("month", "column_name").agg(
        F.sum("rows").alias("requests"), F.max(F.greatest(below, upto)).cast("double").alias("distance")
    )

    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])
    asked = requests.select("month", F.explode(texts).alias("pair")).groupBy(
        "month", "pair.column_name", "pair.value"
    ).agg(F.count(F.lit(1)).alias("asked"))
    totals = requests.groupBy("month").agg(F.count(F.lit(1)).alias("requests"))
    learned = F.coalesce(F.col("rows"), F.lit(0)) / size if size else F.lit(None)
    # Values that no request of the month has differ by their whole share.
    of_texts = asked.join(count_values(training, CATEGORY_COLUMNS), ["column_name", "value"], "left").join(
        totals, "month"
    ).groupBy("month", "column_name").agg(
        F.first("requests").alias("requests"),
        ((F.sum(F.abs(F.col("asked") / F.col("requests") - learned)) + 1 - F.sum(learned)) / 2).cast("double").alias("distance"),
    )
    return of_numbers.unionByName(of_texts).select("month", "column_name", "requests", "distance")
