"""Forecasts per store, product and cutoff, and their reports, against NumPy."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.operators import rollup
from panelcast.operators.features import FEATURES
from panelcast.plans import forecasting
from panelcast.sources import tables
from tests.conftest import data_dir
from tests.test_planning import ridge

CUTOFF = dt.date(2024, 6, 1)


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def fitted(rows, cutoff=CUTOFF):
    """Ridge on the feature rows before a month, as a function of one row."""
    old = [r for r in rows if r.period < cutoff]
    model = ridge(np.array([[float(r[f]) for f in FEATURES] for r in old]), np.array([float(r.revenue) for r in old]), 10.0)
    return lambda r: float(model(np.array([[float(r[f]) for f in FEATURES]]))[0])


@pytest.mark.parametrize("key, panel, job", [
    ("store_id", rollup.store_month_panel, forecasting.store_ridge_forecast),
    ("product_id", rollup.product_month_panel, forecasting.product_ridge_forecast)])
def test_forecasts_of_other_series(spark, base, key, panel, job):
    features = feat.feature_table(panel(tables.order_lines(spark, base)), [key], F.col(key).cast("string")).cache()
    model = fitted(features.collect())
    want = {(r[key], r.period_label): model(r) for r in fc.future_features_carry(features, 3, [key]).collect()}
    got = {(r[key], r.period_label): r.forecast for r in job(spark, base).collect()}
    assert got and got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-6, abs_tol=0.02) for k in want)


def test_product_features_look_back_within_the_product(spark, base):
    history = {}
    for r in rollup.product_month_panel(tables.order_lines(spark, base)).orderBy("period").collect():
        history.setdefault(r.product_id, []).append(r)
    rows = forecasting.product_month_features(spark, base).collect()
    assert rows
    for r in rows:
        earlier = [float(x.revenue) for x in history[r.product_id] if x.period < r.period]
        assert [float(r[f"revenue_lag{k}"]) for k in (1, 2, 3, 6)] == [earlier[-k] for k in (1, 2, 3, 6)]
        assert math.isclose(r.revenue_ma12, sum(earlier[-12:]) / 12, rel_tol=1e-9, abs_tol=1e-6)


def test_backtest_refits_at_each_cutoff(spark, base):
    features = forecasting.category_features(spark, base).cache()
    rows, sold = features.collect(), {(r.category, r.period): float(r.revenue) for r in forecasting.category_panel(spark, base).collect()}
    got = forecasting.rolling_origin_backtest(spark, base).collect()
    assert {r.cutoff for r in got} == {dt.date(2024, m, 1) for m in range(1, 11)}
    assert all(r.actual == sold.get((r.category, r.target_period)) for r in got)
    for cutoff in (dt.date(2024, 1, 1), dt.date(2024, 10, 1)):
        model = fitted(rows, cutoff)
        future = fc.future_features_carry(features.where(F.col("period") < F.lit(cutoff)), 3).collect()
        want = {(r.category, r.period): model(r) for r in future}
        some = {(r.category, r.target_period): r.forecast for r in got if r.cutoff == cutoff}
        assert some.keys() == want.keys() and all(math.isclose(some[k], want[k], rel_tol=1e-6) for k in want)
    for r in forecasting.forecast_accuracy_by_horizon(spark, base).collect():
        errors = [x.forecast - x.actual for x in got if x.h == r.h and x.actual is not None]
        assert math.isclose(r.rmse, math.sqrt(sum(e * e for e in errors) / len(errors)), rel_tol=1e-6)


def test_reports_of_the_test_months(spark, base):
    scored = forecasting.ridge_test_predictions(spark, base).where("split = 'test'").collect()
    for r in forecasting.per_series_test_errors(spark, base).collect():
        errors = [float(x.predicted) - float(x.actual) for x in scored if x.category == r.category]
        assert r.n_rows == len(errors) and math.isclose(r.bias, sum(errors) / len(errors), rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.mae, sum(map(abs, errors)) / len(errors), rel_tol=1e-6)
    timeline = forecasting.series_timeline(spark, base).collect()
    first = sorted({x.category for x in scored})[:6]
    features = forecasting.category_features(spark, base).where(F.col("category").isin(first)).collect()
    assert {(r.category, r.period): r.actual_k for r in timeline} == {(r.category, r.period): float(r.revenue) / 1000 for r in features}
    assert all((r.predicted_k is None) == (r.period < CUTOFF) == (r.split == "train") for r in timeline)
