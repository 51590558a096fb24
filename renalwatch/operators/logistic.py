"""Logistic regression over a table of any size, by sums that Spark forms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_odds(terms: list[str], coefficients: list[float]) -> str:
    """SQL: the log odds of a row; the first coefficient stands alone."""
    return " + ".join([f"{coefficients[0]!r}D", *(f"{b!r}D * {t}" for b, t in zip(coefficients[1:], terms))])


def fit(rows: DataFrame, terms: list[str], outcome: str, penalty: float = 1.0) -> np.ndarray:
    """Coefficients that minimise the negative log-likelihood of ``outcome`` plus half the penalised squares.

    The first coefficient is the intercept and is not penalised. Newton's
    method: each step is one pass over ``rows`` that returns a few sums, so
    ``rows`` should be a stored table. ``outcome`` is 0 or 1, terms are never NULL.
    """
    columns = ["1D", *terms]
    n = len(columns)
    upper = [(i, j) for i in range(n) for j in range(i, n)]
    weights = penalty * np.r_[0.0, np.ones(n - 1)]

    def sums(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scored = rows.withColumn("_z", F.expr(log_odds(terms, b.tolist()))).withColumn("_p", F.expr("1 / (1 + exp(-_z))"))
        row = scored.agg(
            F.expr(f"sum(greatest(_z, 0D) + log1p(exp(-abs(_z))) - {outcome} * _z)"),
            *(F.expr(f"sum((_p - {outcome}) * {c})") for c in columns),
            *(F.expr(f"sum(_p * (1 - _p) * {columns[i]} * {columns[j]})") for i, j in upper),
        ).first()
        curve = np.zeros((n, n))
        for (i, j), value in zip(upper, row[1 + n :]):
            curve[i, j] = curve[j, i] = value
        return row[0] + weights @ b**2 / 2, np.array(row[1 : 1 + n]) + weights * b, curve + np.diag(weights)

    b = np.zeros(n)
    loss, slope, curve = sums(b)
    for _ in range(100):
        step = np.linalg.solve(curve, slope)
        while True:
            tried = sums(b - step)
            if tried[0] <= loss + 1e-9 * abs(loss) or np.abs(step).max() < 1e-12:
                break
            step /= 2
        b, (loss, slope, curve) = b - step, tried
        if np.abs(step).max() < 1e-9:
            break
    return b
