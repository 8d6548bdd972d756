"""Report tables on small rows, with results worked out by hand."""

import datetime as dt

import pytest

from panelcast.operators import forecast, reports

PAIR = "category string, period date, actual double, predicted double"


def pairs(spark, *predicted):
    days = [dt.date(2024, m, 1) for m in (6, 7)]
    return spark.createDataFrame([("a", d, x, p) for d, x, p in zip(days, (1000.0, 3000.0), predicted)], PAIR)


def test_leaderboard_best_model_and_scorecard(spark):
    stacked = reports.stacked_predictions({
        "first": pairs(spark, 1300.0, 3400.0), "second": pairs(spark, 700.0, 3400.0),
        "third": pairs(spark, 3000.0, 1000.0)})
    board = reports.leaderboard(stacked)
    rows = {r.model: r for r in reports.rounded_leaderboard(board).collect()}
    # Errors 300 and 400: rmse sqrt(125000), r2 1 - 250000 / 2000000. The tie goes to the earlier model.
    assert (rows["first"].rmse, rows["first"].mae, rows["first"].r2) == (353.55, 350.0, 0.88)
    assert [rows[m]["rank"] for m in ("first", "second", "third")] == [1, 2, 3]
    assert reports.best_model(board).collect()[0].model == "first"
    card = {r.model: r for r in reports.model_scorecard(board).collect()}
    assert card["third"].rmse_thousands == pytest.approx(2.0)
    assert [card[m].meets_r2_target for m in ("first", "third")] == [True, False]


def test_diagonal_ends_above_the_largest_value(spark):
    rows = reports.actual_vs_predicted(pairs(spark, 500.0, 4000.0)).collect()
    assert [r.axis_max for r in rows] == [pytest.approx(4200.0)] * 2
    assert reports.actual_vs_predicted(pairs(spark)).count() == 0


def test_top_features_break_ties_by_name(spark):
    weights = [("revenue_lag1", 0.4), ("month_sin", 0.2), ("is_q4", 0.2), ("category_code", 0.1), ("revenue_ma3", 0.1)]
    table = spark.createDataFrame(weights, "feature string, importance double")
    got = [(r.feature, r.family) for r in reports.top_features(table, 4).orderBy("rank").collect()]
    assert got == [("revenue_lag1", "history"), ("is_q4", "seasonal"), ("month_sin", "seasonal"),
                   ("category_code", "other")]


def test_pivot_has_a_column_per_month(spark):
    rows = spark.createDataFrame([("a", "2025-01", 1.5), ("a", "2025-02", 2.5), ("b", "2025-02", 3.5)],
                                 "category string, period_label string, forecast double")
    table = forecast.forecast_pivot(rows)
    assert table.columns == ["category", "2025-01", "2025-02"]
    assert sorted(map(tuple, table.collect())) == [("a", 1.5, 2.5), ("b", None, 3.5)]
