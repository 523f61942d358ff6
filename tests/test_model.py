"""Elastic-net fits against an independent solution of the same objective.

The rows are generated here with known weights, noise, one strongly
correlated feature pair and one constant feature.
"""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from mobipanel.operators import regression

LAM, ALPHA = 0.3, 0.8


def make_rows(n=400, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(5, 2, n)
    x2 = x1 * 0.9 + rng.normal(0, 0.3, n)  # correlated with x1
    x3 = rng.integers(0, 6, n).astype(float)
    x4 = np.full(n, 2.0)  # constant: its weight must be 0
    y = 100 + 30 * x1 - 12 * x2 + 4 * x3 + rng.normal(0, 5, n)
    return np.column_stack([x1, x2, x3, x4]), y


def independent_minimum(X, y, lam=LAM, alpha=ALPHA, iters=200_000):
    """FISTA on the standardised problem, straight from the raw numbers."""
    mu, sd = X.mean(0), X.std(0)
    live = sd > 0
    Z = (X[:, live] - mu[live]) / sd[live]
    yc = y - y.mean()
    sy = y.std()
    n = len(y)
    l1, l2 = lam * alpha, lam * (1 - alpha) / sy
    L = np.linalg.eigvalsh(Z.T @ Z / n).max() + l2
    w = np.zeros(Z.shape[1])
    v, t = w.copy(), 1.0
    for _ in range(iters):
        grad = -Z.T @ (yc - Z @ v) / n + l2 * v
        u = v - grad / L
        w_new = np.sign(u) * np.maximum(np.abs(u) - l1 / L, 0)
        t_new = (1 + math.sqrt(1 + 4 * t * t)) / 2
        v = w_new + (t - 1) / t_new * (w_new - w)
        if np.max(np.abs(w_new - w)) < 1e-13:
            w = w_new
            break
        w, t = w_new, t_new
    beta = np.zeros(X.shape[1])
    beta[live] = w / sd[live]
    return y.mean() - beta @ mu, beta


@pytest.fixture(scope="module")
def data(spark):
    X, y = make_rows()
    rows = [(float(v), [float(a) for a in x]) for x, v in zip(X, y)]
    df = spark.createDataFrame(rows, "cases DOUBLE, arr ARRAY<DOUBLE>")
    df = df.withColumn("features", array_to_vector("arr")).select(
        *[F.col("arr")[i].alias(f"x{i}") for i in range(4)], "features", "cases")
    return X, y, df


@pytest.fixture(scope="module")
def moments(data):
    _, _, df = data
    return regression.collect_moments(regression.moment_statistics(df, [f"x{i}" for i in range(4)], "cases"), 4)


def test_exact_solution_matches_independent_solver(data, moments):
    X, y, _ = data
    b0, beta = regression.solve_elastic_net(moments, LAM, ALPHA)
    ref_b0, ref_beta = independent_minimum(X, y)
    assert beta[3] == 0.0
    assert np.allclose(beta, ref_beta, rtol=1e-6, atol=1e-8)
    assert b0 == pytest.approx(ref_b0, rel=1e-8)


def test_objective_agrees_with_raw_rows(data, moments):
    X, y, _ = data
    b0, beta = regression.solve_elastic_net(moments, LAM, ALPHA)
    sd, sy = X.std(0), y.std()
    raw = (np.sum((y - b0 - X @ beta) ** 2) / (2 * len(y)) + LAM * ALPHA * np.sum(sd * np.abs(beta))
           + LAM * (1 - ALPHA) / (2 * sy) * np.sum((sd * beta) ** 2))
    assert regression.objective(moments, b0, beta, LAM, ALPHA) == pytest.approx(raw, rel=1e-9)


def test_spark_fit_reaches_the_minimum(data, moments):
    _, _, df = data
    model = regression.fit_elastic_net(df, "cases", LAM, ALPHA, max_iter=200, tol=1e-12)
    b0, beta = regression.solve_elastic_net(moments, LAM, ALPHA)
    best = regression.objective(moments, b0, beta, LAM, ALPHA)
    got = regression.objective(moments, model.intercept, model.coefficients.toArray(), LAM, ALPHA)
    assert got <= best * (1 + 1e-6)
    assert np.allclose(model.coefficients.toArray(), beta, rtol=1e-4, atol=1e-6)


def test_ten_iteration_fit_is_close(data, moments):
    _, _, df = data
    model = regression.fit_elastic_net(df, "cases", LAM, ALPHA, max_iter=10)
    b0, beta = regression.solve_elastic_net(moments, LAM, ALPHA)
    best = regression.objective(moments, b0, beta, LAM, ALPHA)
    got = regression.objective(moments, model.intercept, model.coefficients.toArray(), LAM, ALPHA)
    assert best <= got <= best * 1.01


def test_metrics_match_numpy(spark, data):
    X, y, df = data
    model = regression.fit_elastic_net(df, "cases", LAM, ALPHA, max_iter=200)
    scored = regression.scored(model, df)
    row = regression.fit_metrics(scored, "cases").first()
    pred = model.intercept + X @ model.coefficients.toArray()
    sse = np.sum((y - pred) ** 2)
    assert row.rmse == pytest.approx(math.sqrt(sse / len(y)), rel=1e-9)
    assert row.r2 == pytest.approx(1 - sse / np.sum((y - y.mean()) ** 2), rel=1e-9)


def test_metrics_skip_null_labels_and_empty_groups(spark):
    df = spark.createDataFrame([("m", 1.0, 1.5), ("m", None, 2.0), ("m", 3.0, 2.5), ("e", None, 1.0)],
                               "model STRING, cases DOUBLE, prediction DOUBLE")
    rows = {r.model: r for r in regression.fit_metrics(df, "cases", keys=["model"]).collect()}
    assert rows["m"].rmse == pytest.approx(0.5)
    assert rows["m"].r2 == pytest.approx(1 - 0.5 / 2.0)
    assert rows["e"].rmse is None and rows["e"].r2 is None  # no labelled rows: null metrics


def test_constant_label_gives_zero_weights(spark):
    df = spark.createDataFrame([(5.0, float(i), float(i % 3)) for i in range(20)], "cases DOUBLE, x0 DOUBLE, x1 DOUBLE")
    m = regression.collect_moments(regression.moment_statistics(df, ["x0", "x1"], "cases"), 2)
    b0, beta = regression.solve_elastic_net(m, LAM, ALPHA)
    assert list(beta) == [0.0, 0.0] and b0 == pytest.approx(5.0)
