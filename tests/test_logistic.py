"""The Spark Newton fit against a plain NumPy Newton fit on the same rows."""

import numpy as np

from fixtura.operators.logistic import fit_logistic, grouped_trials
from pyspark.sql import functions as F


def _numpy_fit(x, y):
    a = b = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a + b * x)))
        w = p * (1 - p)
        g = np.array([np.sum(y - p), np.sum((y - p) * x)])
        h = np.array([[np.sum(w), np.sum(w * x)], [np.sum(w * x), np.sum(w * x * x)]])
        step = np.linalg.solve(h, g)
        a, b = a + step[0], b + step[1]
        if np.max(np.abs(step)) < 1e-13:
            break
    return a, b


def test_matches_numpy(spark):
    rng = np.random.default_rng(7)
    gaps = rng.integers(1, 700, size=3000)
    prob = 1 / (1 + np.exp(-(0.2 + 0.45 * gaps / 100)))
    won = rng.random(3000) < prob
    df = spark.createDataFrame([(int(g), bool(w)) for g, w in zip(gaps, won)], "gap int, won boolean")
    a, b = fit_logistic(grouped_trials(df, F.col("gap") / 100.0, F.col("won")))
    ea, eb = _numpy_fit(gaps / 100.0, won.astype(float))
    assert abs(a - ea) < 1e-9 and abs(b - eb) < 1e-9
