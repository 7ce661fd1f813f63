"""Unpenalized logistic regression of a 0/1 label on one feature, fitted by Newton's method.

The rows are first reduced to (feature, trials, successes) with a grouped
aggregation, so each Newton step is a single distributed aggregation over
the distinct feature values (a few thousand rating gaps), not over every
match.  Five sums come back to the driver per step: the gradient and the
Hessian of the log-likelihood.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NotConverged(ArithmeticError):
    """The likelihood has no finite maximum, or the steps did not reach it."""


def grouped_trials(df: DataFrame, feature, label) -> DataFrame:
    """(x, n, k): per distinct feature value, the row count and the number of positive labels."""
    return df.groupBy(feature.alias("x")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.count_if(label).cast("double").alias("k")
    )


def fit_logistic(grouped: DataFrame, max_iter: int = 50, tol: float = 1e-12) -> tuple[float, float]:
    """Maximum-likelihood (intercept, slope) of P(y=1) = 1 / (1 + exp(-(a + b x))).

    Not-a-number for both without rows; ``NotConverged`` if there is no maximum.
    """
    a, b = 0.0, 0.0
    for _ in range(max_iter):
        eta = F.lit(a) + F.lit(b) * F.col("x")
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        w = F.col("n") * p * (F.lit(1.0) - p)
        r = F.col("k") - F.col("n") * p
        s = grouped.agg(
            F.sum(r).alias("ga"),
            F.sum(r * F.col("x")).alias("gb"),
            F.sum(w).alias("haa"),
            F.sum(w * F.col("x")).alias("hab"),
            F.sum(w * F.col("x") * F.col("x")).alias("hbb"),
        ).first()
        if s is None or s["haa"] is None:
            return float("nan"), float("nan")
        det = s["haa"] * s["hbb"] - s["hab"] ** 2
        if not det > 1e-12 * s["haa"] * s["hbb"] or math.isinf(det):
            break
        da = (s["hbb"] * s["ga"] - s["hab"] * s["gb"]) / det
        db = (s["haa"] * s["gb"] - s["hab"] * s["ga"]) / det
        a, b = a + da, b + db
        if max(abs(da), abs(db)) < tol * (1.0 + max(abs(a), abs(b))):
            return a, b
    raise NotConverged("no finite maximum was reached: the label may be separable by the feature, or the feature constant")
