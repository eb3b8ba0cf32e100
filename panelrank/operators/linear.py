"""Least squares without intercept, solved from the normal equations.

The design enters Spark as one aggregate of cross products: for p features
that is p(p+1)/2 sums of x_i x_j plus p sums of x_i y, computed with partial
aggregation on every partition and merged into a single small row (optionally
one row per group, e.g. per bootstrap replicate).  Only that p x p system
reaches the driver, where it is checked for rank and solved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class SingularDesignError(ValueError):
    """Raised when X'X is singular, so least squares has no unique solution."""


def cross_product_aggs(features: list[str], label: str, weight: str | None = None) -> list[Column]:
    w = F.col(weight) if weight else F.lit(1.0)
    aggs = [F.sum(w).alias("__w")]
    p = len(features)
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(w * F.col(features[i]) * F.col(features[j])).alias(f"__xx_{i}_{j}"))
        aggs.append(F.sum(w * F.col(features[i]) * F.col(label)).alias(f"__xy_{i}"))
    return aggs


def normal_equations(row, p: int) -> tuple[np.ndarray, np.ndarray]:
    """X'X and X'y from one aggregate row produced by ``cross_product_aggs``."""
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            v = row[f"__xx_{i}_{j}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
        xty[i] = row[f"__xy_{i}"] or 0.0
    return xtx, xty


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray, rel_tol: float = 1e-12) -> np.ndarray:
    """Solve X'X b = X'y; raise ``SingularDesignError`` when X'X is rank deficient.

    The system is first scaled to a unit diagonal, so the rank test and the
    solve do not depend on the units of the features (market capitalisation
    next to a yield would otherwise look singular).
    """
    p = xtx.shape[0]
    diag = np.diag(xtx).copy()
    if p == 0 or np.any(diag <= 0):
        raise SingularDesignError("design matrix has an all-zero column; least squares is not unique")
    scale = 1.0 / np.sqrt(diag)
    scaled = xtx * scale[:, None] * scale[None, :]
    eig = np.linalg.eigvalsh(scaled)
    rank = int(np.sum(eig > eig.max() * rel_tol))
    if rank < p:
        raise SingularDesignError(f"design matrix has rank {rank} < {p}; least squares is not unique")
    return scale * np.linalg.solve(scaled, scale * xty)


@dataclass
class LinearFit:
    """Coefficients of a no-intercept least-squares fit, in feature order."""

    features: list[str]
    coefficients: list[float]

    def prediction(self) -> Column:
        """sum_i feature_i * coefficient_i as a column expression."""
        terms = [F.col(f) * F.lit(float(b)) for f, b in zip(self.features, self.coefficients)]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.prediction())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.features, [float(b) for b in self.coefficients]))
        return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_ols(df: DataFrame, features: list[str], label: str, weight: str | None = None) -> LinearFit:
    """Least squares of ``label`` on ``features`` with no intercept and no penalty."""
    row = df.agg(*cross_product_aggs(features, label, weight)).first()
    xtx, xty = normal_equations(row, len(features))
    return LinearFit(list(features), list(solve_normal_equations(xtx, xty)))


def mean_label(df: DataFrame, label: str, weight: str | None = None) -> float | None:
    """Mean of ``label`` over the rows (weighted by repeat counts if given)."""
    if weight:
        row = df.agg((F.sum(F.col(weight) * F.col(label)) / F.sum(weight)).alias("m")).first()
    else:
        row = df.agg(F.avg(label).alias("m")).first()
    return row["m"]
