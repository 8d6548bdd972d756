"""Planning jobs and ridge tables against NumPy, on the sample tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import planning
from panelcast.operators.features import FEATURES
from panelcast.plans import forecasting, planning as jobs
from panelcast.sources import tables
from tests.conftest import data_dir

CUTOFF = dt.date(2024, 6, 1)


def number(d):
    return d.year * 12 + d.month


def ridge(x, y, alpha):
    """Closed-form ridge on standardised columns, as a scoring function."""
    mean, std = x.mean(axis=0), x.std(axis=0)
    std = np.where(std == 0, 1.0, std)
    z = (x - mean) / std
    w = np.linalg.solve(z.T @ z + alpha * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    return lambda new: (new - mean) / std @ w + y.mean()


def matrix(df):
    rows = df.select("category", "period", "revenue", *FEATURES).collect()
    return ([(r.category, r.period) for r in rows], np.array([float(r.revenue) for r in rows]),
            np.array([[float(v) for v in r[3:]] for r in rows]))


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_ridge_predictions_and_baseline_match_numpy(spark, base):
    keys, y, x = matrix(forecasting.category_features(spark, base))
    old = np.array([p < CUTOFF for _, p in keys])
    want = dict(zip(keys, ridge(x[old], y[old], 10.0)(x)))
    got = {(r.category, r.period): r for r in forecasting.ridge_test_predictions(spark, base).collect()}
    assert set(got) == set(want)
    assert all(np.isclose(got[k].predicted, want[k], rtol=1e-6) for k in want)

    panel = forecasting.category_panel(spark, base).collect()
    result = jobs.univariate_baseline(spark, base).collect()
    assert len(result) == len({c for c, p in keys if p >= CUTOFF})
    for row in result:
        train = [r for r in panel if r.category == row.category and r.period < CUTOFF]
        test = [(p, float(a)) for (c, p), a in zip(keys, y) if c == row.category and p >= CUTOFF]

        def design(periods):
            return np.array([[number(p) - 24000, *(p.month == m for m in range(1, 13))] for p in periods], float)

        w = np.linalg.lstsq(design([r.period for r in train]), np.array([float(r.revenue) for r in train]))[0]
        error = design([p for p, _ in test]) @ w - [a for _, a in test]
        assert row.n_rows == len(test)
        assert np.isclose(row.univariate_rmse, np.sqrt(np.mean(error ** 2)), rtol=1e-6)
        linear = np.array([want[row.category, p] - a for p, a in test])
        assert np.isclose(row.ridge_rmse, np.sqrt(np.mean(linear ** 2)), rtol=1e-6)
        assert row.better == ("univariate" if row.univariate_rmse < row.ridge_rmse else "ridge")


def test_penalty_search_matches_numpy(spark, base):
    train = forecasting.train_rows(forecasting.category_features(spark, base))
    folds = forecasting.splits.expanding_folds_by_period(train)
    data = {(f, role): matrix(folds.filter((F.col("fold") == f) & (F.col("role") == role)))
            for f in range(4) for role in ("train", "validate")}
    got = forecasting.ridge_alpha_search(spark, base).collect()
    assert sorted(r.alpha for r in got) == [0.1, 1, 10, 100, 1000]
    for r in got:
        for f in range(4):
            (_, y, x), (_, actual, new) = data[f, "train"], data[f, "validate"]
            rmse = np.sqrt(np.mean((ridge(x, y, r.alpha)(new) - actual) ** 2))
            assert np.isclose(r[f"fold_rmse_{f}"], rmse, rtol=1e-5)
    assert [r.alpha for r in got if r.is_best] == [min(got, key=lambda r: (r.mean_rmse, r.alpha)).alpha]


def test_ranges_follow_past_errors(spark):
    forecast = spark.createDataFrame([("a", "2025-01", 100.0), ("a", "2025-02", 50.0)],
                                     "category string, period_label string, forecast double")
    past = spark.createDataFrame([("a", 1, 10.0, 10.0 + e) for e in (0.0, 10.0, 30.0)] + [("a", 2, 10.0, None)],
                                 "category string, h int, forecast double, actual double")
    one, two = sorted(planning.forecast_ranges(forecast, past).collect(), key=lambda r: r.h)
    assert (one.n_errors, one.low, one.high) == (3, pytest.approx(102.0), pytest.approx(126.0))
    assert (two.n_errors, two.low, two.high) == (0, None, None)


def test_products_share_the_forecast(spark):
    forecast = spark.createDataFrame([("a", "2024-07", 90.0)],
                                     "category string, period_label string, forecast double")
    origins = spark.createDataFrame([("a", dt.date(2024, 6, 1))], "category string, origin_period date")
    revenue = spark.createDataFrame(
        [("a", 1, dt.date(2024, 6, 1), 10.0), ("a", 1, dt.date(2023, 7, 1), 10.0),
         ("a", 1, dt.date(2023, 6, 1), 99.0), ("a", 2, dt.date(2024, 1, 1), 40.0),
         ("a", 3, dt.date(2024, 1, 1), -5.0), ("a", 4, dt.date(2024, 7, 1), 70.0), (None, 5, dt.date(2024, 1, 1), 1.0)],
        "category string, product_id long, period date, revenue double")
    got = {r.product_id: r.forecast for r in planning.split_over_products(forecast, revenue, origins).collect()}
    assert got == {1: pytest.approx(30.0), 2: pytest.approx(60.0)}


def test_planning_jobs_add_up(spark, base):
    plan = {(r.category, r.period_label): r.forecast for r in forecasting.ridge_forecast_run(spark, base).collect()}
    split = (jobs.product_forecast_split(spark, base).groupBy("category", "period_label")
             .agg(F.sum("share").alias("share"), F.sum("forecast").alias("forecast")).collect())
    assert {(r.category, r.period_label): pytest.approx(r.forecast) for r in split} == plan
    assert all(r.share == pytest.approx(1) for r in split)
    ranges = jobs.forecast_ranges(spark, base).collect()
    assert {(r.category, r.period_label): r.forecast for r in ranges} == plan
    assert all(r.low <= r.high for r in ranges if r.n_errors)
    errors = jobs.forecast_accuracy_by_category(spark, base).collect()
    assert all(r.rmse >= r.mae * (1 - 1e-9) and r.mae >= abs(r.bias) * (1 - 1e-9) for r in errors)
    brands = {r.brand for r in tables.products(spark, base).select("brand").collect()}
    rows = jobs.brand_ridge_forecast(spark, base).collect()
    assert rows and {r.brand for r in rows} <= brands and len(rows) == 3 * len({r.brand for r in rows})
