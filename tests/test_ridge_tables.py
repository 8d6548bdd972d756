"""Ridge jobs on the sample tables against a closed-form NumPy solve."""

import numpy as np
from pyspark.sql import functions as F

from panelcast.operators.features import FEATURES
from panelcast.plans import forecasting
from tests.conftest import data_dir


def test_ridge_coefficients_match_closed_form(spark):
    base = data_dir("sf0.01")
    train = forecasting.train_rows(forecasting.category_features(spark, base))
    rows = train.select(*[F.col(f).cast("double") for f in FEATURES],
                        F.col("revenue")).collect()
    x = np.array([r[:-1] for r in rows])
    y = np.array([r[-1] for r in rows])
    mean, std = x.mean(axis=0), x.std(axis=0)
    scale = np.where(std == 0, 1.0, std)
    z = (x - mean) / scale
    w = np.linalg.solve(z.T @ z + 10 * np.eye(len(FEATURES)), z.T @ (y - y.mean()))
    got = {r.term: r for r in forecasting.ridge_coefficients(spark, base).collect()}
    assert set(got) == set(FEATURES) | {"intercept"}
    for f, wi, si in zip(FEATURES, w, scale):
        assert np.isclose(got[f].std_coefficient, wi, rtol=1e-6, atol=1e-6)
        assert np.isclose(got[f].raw_coefficient, wi / si, rtol=1e-6, atol=1e-9)
    assert np.isclose(got["intercept"].std_coefficient, y.mean())
    raw_b = y.mean() - np.sum(w * mean / scale)
    assert np.isclose(got["intercept"].raw_coefficient, raw_b, rtol=1e-6)


def test_ridge_evaluation_splits(spark):
    rows = {r.split: r for r in forecasting.ridge_evaluation(spark, data_dir("sf0.01")).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"].n_rows > rows["test"].n_rows > 0
    assert all(r.model == "ridge" and r.rmse >= r.mae >= 0 for r in rows.values())
