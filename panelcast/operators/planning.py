"""Tables that planners derive from forecasts: likely ranges, product figures
and a baseline model per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_ranges(forecast: DataFrame, backtest: DataFrame, low: float = 0.1,
                    high: float = 0.9) -> DataFrame:
    """Forecasts with a range from past errors of the same category and horizon.

    ``backtest`` holds ``category``, ``h``, ``forecast`` and ``actual``; rows without an
    actual don't count. The range is null where there are no past errors.
    """
    error = F.col("actual") - F.col("forecast")
    past = (backtest.filter(F.col("actual").isNotNull()).groupBy("category", "h")
            .agg(F.count(F.lit(1)).alias("n_errors"),
                 F.percentile(error, F.array(F.lit(low), F.lit(high))).alias("errors")))
    step = F.row_number().over(Window.partitionBy("category").orderBy("period_label")).cast("int")
    return forecast.withColumn("h", step).join(past, ["category", "h"], "left").select(
        "category", "period_label", "h", "forecast",
        F.coalesce("n_errors", F.lit(0)).alias("n_errors"),
        (F.col("forecast") + F.col("errors")[0]).alias("low"),
        (F.col("forecast") + F.col("errors")[1]).alias("high"))


def split_over_products(forecast: DataFrame, revenue: DataFrame, origins: DataFrame,
                        months: int = 12) -> DataFrame:
    """Category forecasts divided over products by their recent revenue.

    ``revenue`` holds one row per category, product and month (``period``). A product's
    weight is its revenue in the ``months`` months up to the category's
    ``origin_period``; products without positive weight get no share.
    """
    recent = revenue.join(origins.select("category", "origin_period"), "category").filter(
        (F.col("period") <= F.col("origin_period"))
        & (F.col("period") > F.add_months("origin_period", -months)))
    weights = (recent.groupBy("category", "product_id").agg(F.sum("revenue").alias("weight"))
               .filter(F.col("weight") > 0))
    totals = weights.groupBy("category").agg(F.sum("weight").alias("total"))
    share = F.col("weight").cast("double") / F.col("total").cast("double")
    return (weights.join(totals, "category").join(forecast, "category")
            .select("category", "product_id", "period_label", share.alias("share"),
                    (share * F.col("forecast")).alias("forecast")))


def seasonal_trends(panel: DataFrame) -> DataFrame:
    """Least-squares trend and month constants of each category's revenue.

    The model is ``slope * t`` plus one constant per calendar month, ``t`` being the
    running number of the month. Centring each calendar month on its own mean leaves the
    slope as a ratio of sums, so all categories are fitted by two aggregates. Returns
    ``category``, ``month``, ``slope`` and ``constant``; a category needs 13 rows that
    cover all calendar months.
    """
    t, y = running_month(), F.col("revenue").cast("double")
    months = panel.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg(t).alias("t"), F.avg(y).alias("y"),
        F.covar_pop(t, y).alias("ty"), F.var_pop(t).alias("tt"))
    slopes = (months.groupBy("category")
              .agg(F.count(F.lit(1)).alias("n_months"), F.sum("n").alias("n_rows"),
                   F.try_divide(F.sum(F.col("n") * F.col("ty")), F.sum(F.col("n") * F.col("tt")))
                   .alias("slope"))
              .filter("n_months = 12 and n_rows >= 13").select("category", "slope"))
    return months.join(slopes, "category").select(
        "category", "month", "slope", (F.col("y") - F.col("slope") * F.col("t")).alias("constant"))


def running_month():
    """Months since year 2000 of a row's ``period``."""
    return ((F.year("period") - 2000) * 12 + F.month("period")).cast("double")
