"""Elastic-net case regressions and their diagnostics.

Spark's ``LinearRegression`` (standardised features and label, unpenalised
intercept) minimises

    SSE/(2n) + lam*alpha * sum_j s_j*|b_j| + lam*(1-alpha)/(2*s_y) * sum_j (s_j*b_j)^2

with ``s_j`` and ``s_y`` the population standard deviations of feature j and
of the label.  With at most a few thousand features it first aggregates the
normal equations in one pass over the data and then iterates on them, so
``max_iter`` costs no extra passes.

``moment_statistics`` computes the same sufficient statistics (count, means,
population covariances) as one Spark aggregate; ``solve_elastic_net`` finds
the exact minimiser from them and ``objective`` scores any weights.  These
give target weights that do not depend on an iterative solver stopping
early.  Only the statistics -- a fixed number of values per feature pair --
reach the driver.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_elastic_net(
    train: DataFrame,
    label: str,
    reg_param: float,
    elastic_net_param: float,
    max_iter: int,
    tol: float = 1e-6,
    features: str = "features",
) -> LinearRegressionModel:
    """Fit the elastic-net regression of ``label`` on the vector ``features``."""
    lr = LinearRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        tol=tol,
    )
    return lr.fit(train)


def coefficient_rows(
    spark: SparkSession, model: str, names: list[str], intercept: float, weights: list[float]
) -> DataFrame:
    """One row per term: the intercept, then one weight per feature name."""
    # Adding 0.0 turns a zeroed weight's -0.0 into 0.0.
    rows = [(model, "intercept", float(intercept) + 0.0)]
    rows += [(model, n, float(w) + 0.0) for n, w in zip(names, weights)]
    return spark.createDataFrame(rows, "model STRING, term STRING, value DOUBLE")


def scored(model: LinearRegressionModel, assembled: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Score assembled rows; negative predictions are kept as they are."""
    return model.setPredictionCol(prediction).transform(assembled)


def fit_metrics(scored_rows: DataFrame, label: str, prediction: str = "prediction",
                keys: list[str] | None = None) -> DataFrame:
    """RMSE and R^2 (about the rows' own label mean) per group of ``keys``.

    Rows with a null label are left out; a group without rows gives nulls.
    """
    y, p = F.col(label), F.col(prediction)
    # The aggregates skip null labels themselves, so a group whose labels are
    # all null still gets its row, with null metrics.
    grouped = scored_rows.groupBy(*keys) if keys else scored_rows.groupBy()
    stats = grouped.agg(
        F.count(y).alias("_n"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.var_pop(y).alias("_var"),
    )
    n = F.col("_n")
    rmse = F.when(n > 0, F.sqrt(F.col("_sse") / n))
    sst = F.col("_var") * n
    r2 = F.when((n > 0) & (sst != 0), F.lit(1.0) - F.col("_sse") / sst)
    return stats.select(*(keys or []), rmse.alias("rmse"), r2.alias("r2"))


# ---- sufficient statistics and the exact solution --------------------------------------


@dataclass(frozen=True)
class Moments:
    n: int
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float


def moment_statistics(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Count, means and population (co)variances of features and label: one aggregate."""
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("mean_y"), F.var_pop(label).alias("var_y")]
    aggs += [F.avg(f).alias(f"mean_x{i}") for i, f in enumerate(features)]
    aggs += [F.covar_pop(f, label).alias(f"cov_xy{i}") for i, f in enumerate(features)]
    aggs += [
        F.covar_pop(features[i], features[j]).alias(f"cov_xx{i}_{j}")
        for i in range(k) for j in range(i, k)
    ]
    return rows.agg(*aggs)


def collect_moments(stats: DataFrame, k: int) -> Moments:
    r = stats.first().asDict()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = r[f"cov_xx{i}_{j}"] or 0.0
    return Moments(
        n=int(r["n"]),
        mean_x=np.array([r[f"mean_x{i}"] or 0.0 for i in range(k)]),
        mean_y=float(r["mean_y"] or 0.0),
        cov_xx=cov,
        cov_xy=np.array([r[f"cov_xy{i}"] or 0.0 for i in range(k)]),
        var_y=float(r["var_y"] or 0.0),
    )


def objective(m: Moments, intercept: float, weights, lam: float, alpha: float) -> float:
    """The elastic-net objective of ``(intercept, weights)`` from the moments."""
    b = np.asarray(weights, dtype=float)
    sd = np.sqrt(np.clip(np.diag(m.cov_xx), 0.0, None))
    sy = math.sqrt(max(m.var_y, 0.0))
    resid_var = m.var_y - 2.0 * b @ m.cov_xy + b @ m.cov_xx @ b
    bias = m.mean_y - intercept - b @ m.mean_x
    loss = 0.5 * (max(resid_var, 0.0) + bias * bias)
    l1 = lam * alpha * float(np.sum(sd * np.abs(b)))
    l2 = 0.0 if sy == 0 else lam * (1 - alpha) / (2 * sy) * float(np.sum((sd * b) ** 2))
    return loss + l1 + l2


def _kkt_ok(R, c, w, l1, l2, tol) -> bool:
    grad = R @ w - c + l2 * w
    for j in range(len(w)):
        if w[j] != 0:
            if abs(grad[j] + l1 * np.sign(w[j])) > tol:
                return False
        elif abs(grad[j]) > l1 + tol:
            return False
    return True


def _active_set_solution(R, c, l1, l2) -> np.ndarray | None:
    """Exact minimiser by trying every support and sign pattern (small k)."""
    k = len(c)
    tol = 1e-9 * max(1.0, float(np.max(np.abs(c))))
    for signs in itertools.product((-1, 0, 1), repeat=k):
        support = [j for j in range(k) if signs[j] != 0]
        w = np.zeros(k)
        if support:
            s = np.array([signs[j] for j in support], dtype=float)
            system = R[np.ix_(support, support)] + l2 * np.eye(len(support))
            try:
                ws = np.linalg.solve(system, c[support] - l1 * s)
            except np.linalg.LinAlgError:
                continue
            if np.any(np.sign(ws) != s):
                continue
            w[support] = ws
        if _kkt_ok(R, c, w, l1, l2, tol):
            return w
    return None


def _coordinate_descent(R, c, w, l1, l2, tol, max_sweeps) -> np.ndarray:
    """Cyclic soft-threshold updates until no weight moves by more than
    ``tol`` relative to the largest weight."""
    w = w.copy()
    for _ in range(max_sweeps):
        change = 0.0
        for j in range(len(c)):
            r = c[j] - R[j] @ w + w[j]
            new = math.copysign(max(abs(r) - l1, 0.0), r) / (1.0 + l2)
            change = max(change, abs(new - w[j]))
            w[j] = new
        if change <= tol * max(1.0, float(np.max(np.abs(w)))):
            return w
    raise RuntimeError(f"the weights still move after {max_sweeps} sweeps")


def solve_elastic_net(m: Moments, lam: float, alpha: float, tol: float = 1e-10,
                      max_sweeps: int = 200_000) -> tuple[float, np.ndarray]:
    """Exact minimiser of the objective: ``(intercept, weights)``.

    Works in standardised coordinates ``w_j = s_j * b_j`` where the problem is
    a lasso-plus-ridge on the correlation matrix.  For a handful of features
    every support and sign pattern is tried and the one meeting the
    optimality conditions is kept; coordinate descent then polishes it (and
    is the whole method for many features).  A constant feature gets 0.
    """
    k = len(m.mean_x)
    sd = np.sqrt(np.clip(np.diag(m.cov_xx), 0.0, None))
    sy = math.sqrt(max(m.var_y, 0.0))
    beta = np.zeros(k)
    live = [j for j in range(k) if sd[j] > 0]
    if live and sy > 0:
        sl = sd[live]
        R = m.cov_xx[np.ix_(live, live)] / np.outer(sl, sl)
        np.fill_diagonal(R, 1.0)
        c = m.cov_xy[live] / sl
        l1 = lam * alpha
        l2 = lam * (1 - alpha) / sy
        start = _active_set_solution(R, c, l1, l2) if len(live) <= 8 else None
        w = _coordinate_descent(R, c, start if start is not None else np.zeros(len(live)), l1, l2, tol,
                                max_sweeps)
        beta[live] = w / sl
    intercept = m.mean_y - float(beta @ m.mean_x)
    return intercept, beta
