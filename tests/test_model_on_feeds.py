"""Both case regressions on the sample feeds: the fitted weights reach the
minimum of the elastic-net objective, and the reports agree with each other."""

import os

import pytest

from mobipanel.operators import regression
from mobipanel.plans.model import MODEL_FEATURES, CaseModels
from mobipanel.settings import DEFAULT


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def models(spark, data_dir, request):
    return CaseModels.from_root(spark, os.path.join(data_dir, request.param))


@pytest.mark.parametrize("name", sorted(MODEL_FEATURES))
def test_fit_reaches_minimum(models, name):
    m = models.moments(name)
    b0, beta = regression.solve_elastic_net(m, DEFAULT.reg_param, DEFAULT.elastic_net_param)
    best = regression.objective(m, b0, beta, DEFAULT.reg_param, DEFAULT.elastic_net_param)
    fitted = models.models[name]
    got = regression.objective(m, fitted.intercept, fitted.coefficients.toArray(),
                               DEFAULT.reg_param, DEFAULT.elastic_net_param)
    assert best <= got * (1 + 1e-9)
    assert got <= best * 1.01


def test_report_counts_and_metrics_agree(models):
    report = {r.model: r for r in models.job_report().collect()}
    holdout = {r.model: r for r in models.holdout_metrics().collect()}
    training = {r.model: r for r in models.training_metrics().collect()}
    for name in MODEL_FEATURES:
        r = report[name]
        assert r.train_rows == models.training_rows(name).count()
        assert r.test_rmse == pytest.approx(holdout[name].rmse) and r.train_r2 == pytest.approx(training[name].r2)
        assert r.train_r2 <= 1 and r.test_r2 <= 1 and r.train_rmse >= 0 and r.test_rmse >= 0
    assert report["extended"].train_r2 > 0.99  # the target leak


def test_predictions_follow_the_reported_weights(models):
    coef = {}
    for r in models.coefficients("base").collect():
        coef[r.term] = r.value
    names = MODEL_FEATURES["base"]
    for row in models.predictions.where("model = 'base'").limit(50).collect():
        expected = coef["intercept"] + sum(coef[n] * x for n, x in zip(names, row.features))
        assert row.prediction == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_residuals_add_up(models):
    p = models.predictions.where("cases IS NOT NULL").count()
    rows = models.predictions.where("cases IS NOT NULL").selectExpr("cases - prediction AS residual",
                                                                    "prediction", "cases").collect()
    assert len(rows) == p
    assert all(r.residual + r.prediction == pytest.approx(r.cases) for r in rows)


def test_holdout_metrics_match_brute_force(models):
    rows = models.predictions.where("cases IS NOT NULL").select("model", "prediction", "cases").collect()
    got = {r.model: r for r in models.holdout_metrics().collect()}
    for name in MODEL_FEATURES:
        pairs = [(r.cases, r.prediction) for r in rows if r.model == name]
        n = len(pairs)
        mean = sum(y for y, _ in pairs) / n
        sse = sum((y - p) ** 2 for y, p in pairs)
        sst = sum((y - mean) ** 2 for y, _ in pairs)
        assert got[name].rmse == pytest.approx((sse / n) ** 0.5, rel=1e-9)
        assert got[name].r2 == pytest.approx(1 - sse / sst, rel=1e-9)
