"""Operators checked on small hand-built rows with known answers."""

import datetime as dt
import math
import unicodedata
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.labels import category_key
from panelcast.functions.metrics import error_metrics
from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.operators import ridge, rollup, splits

PANEL_SCHEMA = ("category string, year int, month int, period date, revenue decimal(28,2), "
                "n_orders bigint, avg_ticket double, avg_margin double, total_qty bigint")


def ramp(spark, n=20, drop=(), zero_at=None, null_ticket_at=None):
    """One series, t = 1..n from 2023-01: revenue 100t, ticket 10t, margin 20+t, orders t."""
    rows = []
    for t in range(1, n + 1):
        if t in drop:
            continue
        y, m = 2023 + (t - 1) // 12, (t - 1) % 12 + 1
        rev = Decimal(0) if t == zero_at else Decimal(100 * t)
        ticket = None if t == null_ticket_at else 10.0 * t
        rows.append(("ramp", y, m, dt.date(y, m, 1), rev, t, ticket, 20.0 + t, t))
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_category_key_folds_spellings(spark):
    decomposed = unicodedata.normalize("NFD", "Áudio e Vídeo")
    df = spark.createDataFrame([(decomposed,), ("  ÁUDIO E VÍDEO ",), ("áudio e vídeo",),
                                ("   ",), (None,)], "c string")
    keys = [r[0] for r in df.select(category_key(F.col("c"))).collect()]
    assert keys[:3] == ["áudio e vídeo"] * 3
    assert keys[3] is None and keys[4] is None


def test_rollup_of_messy_orders(spark):
    # Made-up order rows: a repeated id, a missing id, NaN ticket, null category, a refund.
    rows = [
        (1, "1", 2023, 1, "Móveis", Decimal("100.00"), 50.0, 20.0, 2),
        (2, "2", 2023, 1, "Móveis", Decimal("300.00"), 100.0, 30.0, 3),
        (3, "2", 2023, 1, "Móveis", Decimal("50.00"), float("nan"), 40.0, 1),
        (4, None, 2023, 1, "Móveis", Decimal("10.00"), 30.0, None, 1),
        (5, "5", 2023, 2, "Móveis", None, None, 25.0, None),
        (6, "6", 2023, 1, None, Decimal("999.00"), 999.0, 10.0, 9),
        (7, "7", 2023, 1, "Alimentos", Decimal("-20.00"), 20.0, 5.0, 1),
        (7, "7", 2023, 1, "Alimentos", Decimal("-20.00"), 20.0, 5.0, 1),
    ]
    lines = spark.createDataFrame(rows, "line_id long, order_id string, year int, month int, "
                                        "category string, net_revenue decimal(18,2), "
                                        "ticket double, margin_pct double, quantity long")
    got = {(r.category, r.month): r for r in rollup.monthly_panel(lines).collect()}
    assert set(got) == {("alimentos", 1), ("móveis", 1), ("móveis", 2)}
    a = got[("alimentos", 1)]
    assert (a.revenue, a.n_orders, a.avg_ticket, a.total_qty) == (Decimal("-20.00"), 1, 20.0, 1)
    m = got[("móveis", 1)]
    assert (m.revenue, m.n_orders, m.avg_ticket, m.avg_margin, m.total_qty) == (
        Decimal("460.00"), 3, 60.0, 30.0, 7)
    f = got[("móveis", 2)]
    assert (f.revenue, f.n_orders, f.avg_ticket, f.total_qty) == (Decimal("0.00"), 1, None, 0)


def test_ramp_features(spark):
    rows = feat.feature_table(ramp(spark)).orderBy("period").collect()
    assert len(rows) == 8
    r = rows[0]
    assert r.period == dt.date(2024, 1, 1)
    assert (r.revenue_lag1, r.revenue_lag2, r.revenue_lag3, r.revenue_lag6) == (
        1200, 1100, 1000, 700)
    assert (r.revenue_ma3, r.revenue_ma6, r.revenue_ma12) == (1100, 950, 650)
    assert r.revenue_growth_pct == pytest.approx(9.090909, abs=1e-6)
    assert r.month_sin == pytest.approx(0.5) and r.month_cos == pytest.approx(0.866025, abs=1e-6)
    assert (r.ticket_lag1, r.margin_lag1, r.n_orders_lag1) == (120, 32, 12)


def test_ramp_variants(spark):
    assert feat.feature_table(ramp(spark, n=12)).count() == 0
    gap = feat.feature_table(ramp(spark, drop=(15,))).orderBy("period").collect()
    assert len(gap) == 7
    assert [r.revenue_lag1 for r in gap if r.revenue == 1600] == [1400]
    zero = feat.feature_table(ramp(spark, zero_at=15)).orderBy("period").collect()
    assert len(zero) == 7
    assert [r.revenue_growth_pct for r in zero if r.revenue == 1600] == [-100]
    assert 1700 not in [r.revenue for r in zero]
    assert feat.feature_table(ramp(spark, null_ticket_at=15)).count() == 6


def test_future_features_both_modes(spark):
    panel = ramp(spark)
    features = feat.feature_table(panel)
    carry = fc.future_features_carry(features).orderBy("h").collect()
    assert [r.period_label for r in carry] == ["2024-09", "2024-10", "2024-11"]
    r = carry[0]
    assert (r.revenue_lag1, r.revenue_lag2, r.revenue_lag3, r.revenue_lag6) == (
        2000, 1900, 1800, 1700)
    assert (r.revenue_ma3, r.revenue_ma6, r.revenue_ma12) == (1800, 1650, 1350)
    assert r.revenue_growth_pct == pytest.approx(5.555556, abs=1e-6)
    assert (r.ticket_lag1, r.margin_lag1, r.n_orders_lag1) == (190, 39, 19)
    assert [x.is_q4 for x in carry] == [1, 1, 1]
    aligned = fc.future_features_aligned(features, panel).orderBy("h").collect()
    r = aligned[0]
    assert (r.revenue_lag1, r.revenue_lag2, r.revenue_lag3, r.revenue_lag6) == (
        2000, 1900, 1800, 1500)
    assert (r.revenue_ma3, r.revenue_ma6, r.revenue_ma12) == (1900, 1750, 1450)
    assert r.revenue_growth_pct == pytest.approx(5.263158, abs=1e-6)
    assert (r.ticket_lag1, r.margin_lag1, r.n_orders_lag1) == (200, 40, 20)
    assert [x.is_q4 for x in aligned] == [0, 1, 1]


def test_metrics_fixture(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 330.0), (0.0, 5.0)],
                               "actual double, predicted double").withColumn("g", F.lit(1))
    r = error_metrics(df, ["g"]).first()
    assert r.rmse == pytest.approx(16.770510, abs=1e-6)
    assert r.mae == pytest.approx(13.75)
    assert r.r2 == pytest.approx(0.9775)
    assert r.mape == pytest.approx(131.210723, abs=1e-6)


def test_metrics_edge_cases(spark):
    def r2(rows):
        df = spark.createDataFrame(rows, "actual double, predicted double").withColumn("g", F.lit(1))
        return error_metrics(df, ["g"]).first()
    assert r2([(5.0, 5.0), (5.0, 5.0)]).r2 == 1.0
    assert r2([(5.0, 5.0), (5.0, 6.0)]).r2 == 0.0
    assert r2([(5.0, 4.0)]).r2 is None
    only_minus_one = r2([(-1.0, 3.0), (-1.0, 2.0)])
    assert only_minus_one.mape is None


def test_ridge_small_fixture(spark):
    df = spark.createDataFrame([(1.0, 7.0, 2.0), (2.0, 7.0, 4.0), (3.0, 7.0, 6.0), (4.0, 7.0, 8.0)],
                               "x double, c double, revenue double")
    m = ridge.fit_ridge(df, 10.0, ["x", "c"])
    assert m.raw_coef[0] == pytest.approx(0.571429, abs=1e-6)
    assert m.raw_coef[1] == 0.0
    assert m.raw_intercept == pytest.approx(3.571429, abs=1e-6)


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 4)) * [1, 10, 100, 0.1]
    y = x @ [3, -1, 0.02, 40] + rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, d double, revenue double")
    m = ridge.fit_ridge(df, 10.0, ["a", "b", "c", "d"])
    mean, std = x.mean(axis=0), x.std(axis=0)
    z = (x - mean) / std
    w = np.linalg.solve(z.T @ z + 10 * np.eye(4), z.T @ (y - y.mean()))
    assert np.allclose(m.std_coef, w, rtol=1e-9)
    assert m.raw_intercept == pytest.approx(y.mean() - np.sum(w * mean / std), rel=1e-9)


def test_fold_bounds():
    assert [b[1] for b in splits.fold_bounds(23)] == [7, 11, 15, 19]
    assert [b[2] - b[1] for b in splits.fold_bounds(23)] == [4, 4, 4, 4]
    with pytest.raises(ValueError):
        splits.fold_bounds(4)


def test_folds_by_period_never_train_on_future(spark):
    features = feat.feature_table(ramp(spark, n=40))
    folds = splits.expanding_folds_by_period(features).collect()
    for f in range(4):
        tr = [r.period for r in folds if r.fold == f and r.role == "train"]
        va = [r.period for r in folds if r.fold == f and r.role == "validate"]
        assert tr and va and max(tr) < min(va)


def test_forecast_rounds_half_to_even(spark):
    df = spark.createDataFrame([("a", "2025-01", 0.125), ("b", "2025-01", 0.135)],
                               "category string, period_label string, p double")
    fcst = fc.forecast(df, F.col("p"))
    out = [r.forecast for r in fcst.orderBy("category").collect()]
    assert out == [0.12, 0.14]
    totals = fc.forecast_totals(fcst).first()
    assert totals.total == Decimal("0.26") and totals.n_series == 2
    assert not math.isnan(out[0])


def test_running_totals_over_many_ranges_of_keys(spark):
    rows = spark.range(500).select((F.col("id") * 7919 % 500).cast("string").alias("k"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.k: r.before for r in feat.running_totals(rows.repartition(3), ["k"], "id", "before").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total = 0
    for k, value in sorted((r.k, r.id) for r in rows.collect()):
        assert got[k] == total
        total += value
    assert len(got) == 500
