"""Forecasting jobs over the category panel (and store / product panels).

Each public function takes a Spark session and the folder holding the order
tables, and returns a DataFrame. Jobs that must leave tables behind write
them under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.metrics import error_metrics
from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.operators import reports, ridge, rollup, splits
from panelcast.session import new_workspace, write_table
from panelcast.sources import tables

CUTOFF = dt.date(2024, 6, 1)
ALPHA = 10.0
HORIZON = 3
KEYS = ["category"]


# -- building blocks ---------------------------------------------------------

def category_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.monthly_panel(tables.order_lines(spark, base_dir))


def category_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.feature_table(category_panel(spark, base_dir))


def materialize(spark: SparkSession, job: str, **dfs: DataFrame) -> dict[str, DataFrame]:
    """Write each DataFrame as a table of this run and return them read back."""
    root = new_workspace(spark, job)
    return {name: write_table(df, f"{root}/{name}") for name, df in dfs.items()}


def train_rows(features: DataFrame, cutoff=CUTOFF) -> DataFrame:
    return features.filter(F.col("period") < F.lit(cutoff))


def scored(features: DataFrame, prediction: Column, keys=KEYS, cutoff=CUTOFF) -> DataFrame:
    """(keys, period, split, actual, predicted) for every feature row."""
    return features.select(*keys, "period", splits.split_label(cutoff).alias("split"),
                           F.col("revenue").alias("actual"), prediction.alias("predicted"))


# -- panels and features -----------------------------------------------------

def monthly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category panel, written as a table."""
    return materialize(spark, "monthly_panel", panel=category_panel(spark, base_dir))["panel"]


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seventeen features per category-month, written as a table."""
    return materialize(spark, "feature_table",
                       features=category_features(spark, base_dir))["features"]


def product_month_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features for every product series (product id in decimal feeds the code)."""
    panel = rollup.product_month_panel(tables.order_lines(spark, base_dir))
    f = feat.feature_table(panel, ["product_id"], F.col("product_id").cast("string"))
    return materialize(spark, "product_month_features", features=f)["features"]


def panel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = materialize(spark, "panel_profile", panel=category_panel(spark, base_dir))
    return feat.panel_profile(t["panel"], feat.feature_table(t["panel"]))


def series_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.series_positions(category_panel(spark, base_dir))


def series_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.gap_report(category_panel(spark, base_dir))


def warmup_loss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = materialize(spark, "warmup_loss", panel=category_panel(spark, base_dir))
    return feat.warmup_loss(t["panel"], feat.feature_table(t["panel"]))


def temporal_split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.split_summary(category_features(spark, base_dir), CUTOFF)


def _train_features(spark, base_dir, job):
    t = materialize(spark, job, features=category_features(spark, base_dir))
    return t["features"], train_rows(t["features"])


def expanding_folds_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    _f, train = _train_features(spark, base_dir, "folds_by_row")
    return splits.expanding_folds_by_row(train).select("fold", "category", "period", "role")


def expanding_folds_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    _f, train = _train_features(spark, base_dir, "folds_by_period")
    return splits.expanding_folds_by_period(train).select("fold", "category", "period", "role")


# -- ridge -------------------------------------------------------------------

def feature_standardization(spark: SparkSession, base_dir: str) -> DataFrame:
    return ridge.feature_standardization(train_rows(category_features(spark, base_dir)))


def ridge_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    _f, train = _train_features(spark, base_dir, "ridge_coefficients")
    return ridge.coefficient_table(spark, ridge.fit_ridge(train, ALPHA))


def _ridge_scored(spark, base_dir, job):
    features, train = _train_features(spark, base_dir, job)
    model = ridge.fit_ridge(train, ALPHA)
    return features, model, scored(features, model.prediction())


def ridge_test_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ridge_scored(spark, base_dir, "ridge_test_predictions")[2]


def ridge_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _ridge_scored(spark, base_dir, "ridge_evaluation")[2]
    return (error_metrics(s, ["split"]).withColumn("model", F.lit("ridge"))
            .select("model", "split", "n_rows", "rmse", "mae", "r2", "mape"))


def naive_lag1_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    f = category_features(spark, base_dir)
    s = scored(f, F.col("revenue_lag1"))
    return error_metrics(s, ["split"]).select("split", "n_rows", "rmse", "mae", "r2", "mape")


def _leaderboard(spark, base_dir, job):
    features, _model, ridge_scored = _ridge_scored(spark, base_dir, job)
    test = features.filter(F.col("period") >= F.lit(CUTOFF))

    def naive(col):
        return test.select("category", "period", F.col("revenue").alias("actual"),
                           F.col(col).alias("predicted"))

    stacked = materialize(spark, job, stacked=reports.stacked_predictions({
        "ridge": ridge_scored.filter(F.col("split") == "test").drop("split"),
        "naive_lag1": naive("revenue_lag1"),
        "naive_ma3": naive("revenue_ma3"),
        "naive_ma12": naive("revenue_ma12"),
    }))["stacked"]
    return stacked, reports.leaderboard(stacked), features


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rounded_leaderboard(_leaderboard(spark, base_dir, "model_leaderboard")[1])


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.best_model(_leaderboard(spark, base_dir, "best_model")[1])


def model_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.model_scorecard(_leaderboard(spark, base_dir, "model_scorecard")[1])


def _winner_pairs(stacked: DataFrame, board: DataFrame) -> DataFrame:
    winner = board.filter(F.col("rank") == 1).select("model").first()[0]
    return stacked.filter(F.col("model") == winner).select("category", "period", "actual",
                                                           "predicted")


def actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    stacked, board, _f = _leaderboard(spark, base_dir, "actual_vs_predicted")
    return reports.actual_vs_predicted(_winner_pairs(stacked, board))


def series_timeline(spark: SparkSession, base_dir: str, max_series: int = 6) -> DataFrame:
    """Training history, test actuals and the winner's test predictions (in
    thousands) for the first ``max_series`` categories with test rows."""
    stacked, board, features = _leaderboard(spark, base_dir, "series_timeline")
    pairs = _winner_pairs(stacked, board)
    chosen = (features.filter(F.col("period") >= F.lit(CUTOFF)).select("category").distinct()
              .orderBy("category").limit(max_series))
    rows = features.join(chosen, "category", "left_semi")
    return (rows.join(pairs.select("category", "period", "predicted"),
                      ["category", "period"], "left")
            .select("category", "period", splits.split_label(CUTOFF).alias("split"),
                    (F.col("revenue") / 1000).alias("actual_k"),
                    F.when(F.col("period") >= F.lit(CUTOFF), F.col("predicted") / 1000)
                    .alias("predicted_k"),
                    F.lit(CUTOFF).alias("cutoff")))


def per_series_test_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _ridge_scored(spark, base_dir, "per_series_test_errors")[2]
    test = s.filter(F.col("split") == "test")
    m = error_metrics(test, ["category"], with_r2=False)
    bias = test.groupBy("category").agg(F.avg(F.col("predicted") - F.col("actual")).alias("bias"))
    return m.join(bias, "category").select("category", "n_rows", "rmse", "mae", "mape", "bias")


# -- forecasts ---------------------------------------------------------------

def latest_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.latest_observation(category_features(spark, base_dir))


def horizon_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = fc.latest_observation(category_features(spark, base_dir))
    return fc.horizon_periods(latest, HORIZON).select("category", "h", "origin_period",
                                                      "period", "period_label")


def future_features_carry(spark: SparkSession, base_dir: str) -> DataFrame:
    f = fc.future_features_carry(category_features(spark, base_dir), HORIZON)
    return f.select("category", *fc.FUTURE_COLUMNS)


def future_features_aligned(spark: SparkSession, base_dir: str) -> DataFrame:
    t = materialize(spark, "future_features_aligned", panel=category_panel(spark, base_dir))
    f = fc.future_features_aligned(feat.feature_table(t["panel"]), t["panel"], HORIZON)
    return f.select("category", *fc.FUTURE_COLUMNS)


def ridge_forecast(panel: DataFrame, keys: list[str], code_source: Column | None,
                   spark: SparkSession, job: str, cutoff=CUTOFF, alpha=ALPHA,
                   horizon=HORIZON) -> DataFrame:
    """Panel -> features -> ridge on rows before ``cutoff`` -> carry-mode forecast.

    The panel, the feature table and the forecast are written as tables; the
    model is fitted once, on training rows only.
    """
    t = materialize(spark, job, panel=panel)
    t.update(materialize(spark, job,
                         features=feat.feature_table(t["panel"], keys, code_source)))
    model = ridge.fit_ridge(train_rows(t["features"], cutoff), alpha)
    future = fc.future_features_carry(t["features"], horizon, keys)
    out = fc.forecast(future, model.prediction(), keys)
    return materialize(spark, job, forecast=out)["forecast"]


def ridge_forecast_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines -> category panel -> features -> ridge -> 3-month forecast."""
    return ridge_forecast(category_panel(spark, base_dir), KEYS, None, spark,
                          "ridge_forecast_run")


def forecast_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_totals(ridge_forecast_run(spark, base_dir))


def store_ridge_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = rollup.store_month_panel(tables.order_lines(spark, base_dir))
    return ridge_forecast(panel, ["store_id"], F.col("store_id").cast("string"), spark,
                          "store_ridge_forecast")


def product_ridge_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = rollup.product_month_panel(tables.order_lines(spark, base_dir))
    return ridge_forecast(panel, ["product_id"], F.col("product_id").cast("string"), spark,
                          "product_ridge_forecast")


# -- tuning and backtests ----------------------------------------------------

ALPHAS = [0.1, 1.0, 10.0, 100.0, 1000.0]
BACKTEST_CUTOFFS = [dt.date(2024, m, 1) for m in range(1, 11)]


def ridge_alpha_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean validation rmse of each ridge penalty over expanding monthly folds.

    All 4 folds x 5 penalties come from the same two aggregate passes (the
    fold is a grouping column); validation scoring joins the 20-row
    coefficient table by broadcast.
    """
    _f, train = _train_features(spark, base_dir, "ridge_alpha_search")
    folds = materialize(spark, "ridge_alpha_search",
                        folds=splits.expanding_folds_by_period(train))["folds"]
    fit_rows = folds.filter(F.col("role") == "train")
    models = ridge.fit_ridge_groups(fit_rows, ALPHAS, group="fold")
    coef_rows = [(int(g), float(a), float(m.raw_intercept), [float(c) for c in m.raw_coef])
                 for (g, a), m in models.items()]
    coefs = spark.createDataFrame(coef_rows, "fold int, alpha double, intercept double, "
                                             "coef array<double>")
    val = folds.filter(F.col("role") == "validate").join(F.broadcast(coefs), "fold")
    err = (val.withColumn("e", F.col("revenue") - ridge.grouped_prediction())
           .groupBy("alpha", "fold").agg(F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse")))
    wide = (err.groupBy("alpha").pivot("fold", [0, 1, 2, 3]).agg(F.first("rmse"))
            .select("alpha", *[F.col(str(i)).alias(f"fold_rmse_{i}") for i in range(4)]))
    mean = sum(F.col(f"fold_rmse_{i}") for i in range(4)) / 4
    from pyspark.sql import Window
    best = F.row_number().over(Window.orderBy(F.col("mean_rmse").asc_nulls_last(), "alpha")) == 1
    return wide.withColumn("mean_rmse", mean).withColumn("is_best", best)


def rolling_origin_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit ridge at every monthly cutoff and forecast 1-3 months ahead."""
    t = materialize(spark, "rolling_origin_backtest", panel=category_panel(spark, base_dir))
    return backtest(spark, t["panel"])


def backtest(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """Forecasts of a saved category panel from each cutoff, beside what was sold.

    Each feature row is copied to the cutoffs it precedes with ``explode``
    (no join); the ten fits share two grouped aggregate passes; origins,
    carry-mode features and predictions are computed per (cutoff, category).
    """
    features = feat.feature_table(panel)
    cut = F.explode(F.filter(F.array(*[F.lit(c) for c in BACKTEST_CUTOFFS]),
                             lambda c: F.col("period") < c)).alias("cutoff")
    history = materialize(spark, "rolling_origin_backtest",
                          history=features.select(cut, *features.columns))["history"]
    models = ridge.fit_ridge_groups(history, [ALPHA], group="cutoff")
    coefs = ridge.grouped_coefficients(spark, models, "cutoff", "date")
    keys = ["cutoff", "category"]
    future = fc.future_features_carry(history, HORIZON, keys)
    pred = future.join(F.broadcast(coefs), "cutoff").select(
        "cutoff", "category", "h", F.col("period").alias("target_period"),
        ridge.grouped_prediction().alias("forecast"))
    actual = panel.select("category", F.col("period").alias("target_period"),
                          F.col("revenue").cast("double").alias("actual"))
    return pred.join(actual, ["category", "target_period"], "left").select(
        "cutoff", "category", "h", "target_period", "forecast", "actual")


def forecast_accuracy_by_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    bt = rolling_origin_backtest(spark, base_dir).filter(F.col("actual").isNotNull())
    return error_metrics(bt, ["h"], "actual", "forecast", with_r2=False)


def forecast_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ridge forecast as a cross table: one row per category, one column
    per forecast month."""
    return fc.forecast_pivot(ridge_forecast_run(spark, base_dir))
