"""Jobs for planners: ranges and product figures of the forecast, forecasts by brand,
and where the model does worse than a simple one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import period_key
from panelcast.functions.labels import category_key
from panelcast.functions.metrics import metric_columns
from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.operators import planning, ridge, rollup
from panelcast.operators.dedup import distinct_lines
from panelcast.plans.forecasting import (ALPHA, CUTOFF, KEYS, backtest, category_panel, materialize,
                                         ridge_forecast, rolling_origin_backtest, train_rows)
from panelcast.sources import tables


def forecast_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category forecast with a range that past forecast errors make likely."""
    panel = materialize(spark, "forecast_ranges", panel=category_panel(spark, base_dir))["panel"]
    forecast = ridge_forecast(panel, KEYS, None, spark, "forecast_ranges")
    return planning.forecast_ranges(forecast, backtest(spark, panel))


def product_forecast_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category forecast divided over products by a year's revenue, written as a table.

    Lines are summed by label, product and month before anything is joined to them.
    """
    panel = materialize(spark, "product_forecast_split", panel=category_panel(spark, base_dir))["panel"]
    forecast = ridge_forecast(panel, KEYS, None, spark, "product_forecast_split")
    origins = materialize(spark, "product_forecast_split",
                          origins=fc.latest_observation(feat.feature_table(panel)))["origins"]
    lines = distinct_lines(tables.order_lines(spark, base_dir),
                           ["category", "product_id", "year", "month", "net_revenue"])
    revenue = (lines.filter(F.col("product_id").isNotNull())
               .groupBy("category", "product_id", "year", "month").agg(F.sum("net_revenue").alias("revenue"))
               .select(category_key(F.col("category")).alias("category"), "product_id",
                       period_key(F.col("year"), F.col("month")).alias("period"), "revenue"))
    split = planning.split_over_products(forecast, revenue, origins)
    return materialize(spark, "product_forecast_split", split=split)["split"]


def brand_ridge_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-month ridge forecast per catalog brand."""
    panel = rollup.brand_month_panel(tables.order_lines(spark, base_dir), tables.products(spark, base_dir))
    return ridge_forecast(panel, ["brand"], F.col("brand"), spark, "brand_ridge_forecast")


def forecast_accuracy_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors and bias of past forecasts per category and months ahead."""
    past = rolling_origin_backtest(spark, base_dir).filter(F.col("actual").isNotNull())
    return past.groupBy("category", "h").agg(
        F.count(F.lit(1)).alias("n_rows"), *metric_columns("actual", "forecast", with_r2=False),
        F.avg(F.col("forecast") - F.col("actual")).alias("bias"))


def univariate_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test errors of the ridge model and of a trend-and-season model per category."""
    panel = materialize(spark, "univariate_baseline", panel=category_panel(spark, base_dir))["panel"]
    features = materialize(spark, "univariate_baseline", features=feat.feature_table(panel))["features"]
    model = ridge.fit_ridge(train_rows(features), ALPHA)
    test = features.filter(F.col("period") >= F.lit(CUTOFF)).select(
        "category", "period", F.month("period").alias("month"), F.col("revenue").alias("actual"),
        model.prediction().alias("ridge"))
    both = test.join(planning.seasonal_trends(train_rows(panel)), ["category", "month"]).withColumn(
        "univariate", F.col("slope") * planning.running_month() + F.col("constant"))
    scores = {name: metric_columns("actual", name, with_r2=False) for name in ("univariate", "ridge")}
    return (both.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 *[column.alias(f"{name}_{metric}") for name, columns in scores.items()
                   for metric, column in zip(("rmse", "mae", "mape"), columns)])
            .select("category", "n_rows", "univariate_rmse", "univariate_mape", "ridge_rmse", "ridge_mape",
                    F.when(F.col("univariate_rmse") < F.col("ridge_rmse"), "univariate")
                    .otherwise("ridge").alias("better")))
