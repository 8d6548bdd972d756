"""The seventeen forecasting features of a monthly panel.

A series is the panel rows of one key ordered by period. Missing months are
not filled in, so every lag counts rows, not calendar months. All features of
a series come from one window specification, so Spark plans one shuffle by
series key, one sort and a single Window node; a window partition is one
series' history, which is bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import calendar as cal
from panelcast.functions.codes import series_code
from panelcast.session import checkpoint_root

# The model inputs, in the order they enter the design matrix.
FEATURES = [
    "revenue_lag1", "revenue_lag2", "revenue_lag3", "revenue_lag6",
    "revenue_ma3", "revenue_ma6", "revenue_ma12", "revenue_growth_pct",
    "month_sin", "month_cos", "is_q4", "is_nov_dec", "month_of_year",
    "ticket_lag1", "margin_lag1", "n_orders_lag1", "category_code",
]
TARGET = "revenue"
LAGS = (1, 2, 3, 6)
MEAN_WINDOWS = (3, 6, 12)

PANEL_COLUMNS = ["year", "month", "quarter", "revenue", "n_orders", "avg_ticket",
                 "avg_margin", "total_qty"]


def series_window(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("period")


def trailing_mean(y: Column, keys: list[str], n: int, end: int = -1) -> Column:
    """Mean of the ``n`` rows ending ``-end`` rows before the current one.

    NULL unless all ``n`` rows exist, like a full rolling window.
    """
    frame = series_window(keys).rowsBetween(end - n + 1, end)
    return F.when(F.count(y).over(frame) == n, F.sum(y).over(frame) / n)


def growth_pct(newer: Column, older: Column) -> Column:
    """Percent change from ``older`` to ``newer``; NULL when ``older`` is 0."""
    return (F.try_divide(newer, older) - 1) * 100


def feature_table(panel: DataFrame, keys: list[str] | None = None,
                  code_source: Column | None = None) -> DataFrame:
    """Lag, moving-mean, growth, calendar and code features per series row.

    Rows with any null column are dropped, so each series loses its first 12
    rows, and a month without a mean ticket or margin drops itself and the
    next row (through the one-row lag).
    """
    keys = keys or ["category"]
    w = series_window(keys)
    y = F.col("revenue").cast("double")
    month = F.col("month")
    code_key = code_source if code_source is not None else F.col(keys[0]).cast("string")
    out = panel.select(
        *keys, "period", "year", "month",
        cal.quarter_of(month).alias("quarter"),
        y.alias("revenue"), "n_orders", "avg_ticket", "avg_margin", "total_qty",
        *[F.lag(y, k).over(w).alias(f"revenue_lag{k}") for k in LAGS],
        *[trailing_mean(y, keys, n).alias(f"revenue_ma{n}") for n in MEAN_WINDOWS],
        growth_pct(F.lag(y, 1).over(w), F.lag(y, 2).over(w)).alias("revenue_growth_pct"),
        cal.month_sin(month).alias("month_sin"),
        cal.month_cos(month).alias("month_cos"),
        cal.is_q4(month).alias("is_q4"),
        cal.is_nov_dec(month).alias("is_nov_dec"),
        month.alias("month_of_year"),
        F.lag("avg_ticket", 1).over(w).alias("ticket_lag1"),
        F.lag("avg_margin", 1).over(w).alias("margin_lag1"),
        F.lag("n_orders", 1).over(w).alias("n_orders_lag1"),
        series_code(code_key).alias("category_code"),
    )
    return out.na.drop(how="any")


def running_totals(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """For each row, the sum of ``value`` over all rows with smaller keys; keys are unique.

    Rows are sorted into ranges of keys. Each range is added up by itself, so that no
    task gets all rows, and starts at the total of the ranges before it.
    """
    checkpoint_root(df.sparkSession)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # Which range a row is in must not change between the two steps.
    ranged = df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()).checkpoint()
    # One row per shuffle partition.
    starts = ranged.groupBy("_range").agg(F.sum(value).alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(before(Window.orderBy("_range"))), F.lit(0)).alias("_start"))
    within = F.coalesce(F.sum(value).over(before(Window.partitionBy("_range").orderBy(*keys))), F.lit(0))
    return (ranged.withColumn("_within", within).join(F.broadcast(starts), "_range")
            .select(*keys, (F.col("_start") + F.col("_within")).cast("long").alias(name)))


def series_positions(panel: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Position of each row within its series and in the stacked panel.

    Series are stacked in key order (code point order for strings) and rows
    within a series by period. Rows are counted per series, and the running
    total of these counts gives each series' offset.
    """
    keys = keys or ["category"]
    numbered = panel.select(*keys, "period").withColumn(
        "series_pos", F.row_number().over(series_window(keys)))
    sizes = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return (numbered.join(running_totals(sizes, keys, "n", "offset"), keys)
            .select(*keys, "period", F.col("series_pos").cast("int").alias("series_pos"),
                    (F.col("offset") + F.col("series_pos") - 1).alias("row_pos")))


def gap_report(panel: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per series: span, rows, missing calendar months and the longest gap."""
    keys = keys or ["category"]
    w = series_window(keys)
    gap = (F.months_between(F.col("period"), F.lag("period", 1).over(w)).cast("int") - 1)
    gaps = panel.select(*keys, "period", gap.alias("gap"))
    return (gaps.groupBy(*keys)
            .agg(F.min("period").alias("first_period"),
                 F.max("period").alias("last_period"),
                 F.count(F.lit(1)).cast("int").alias("n_months"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"))
            .withColumn("missing_months",
                        (F.months_between("last_period", "first_period").cast("int") + 1
                         - F.col("n_months")).cast("int"))
            .select(*keys, "first_period", "last_period", "n_months", "missing_months",
                    "longest_gap"))


def warmup_loss(panel: DataFrame, features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per series: panel rows, surviving feature rows, rows lost, null covariates."""
    keys = keys or ["category"]
    p = panel.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("panel_rows"),
        F.sum(F.when(F.col("avg_ticket").isNull() | F.col("avg_margin").isNull(), 1)
              .otherwise(0)).cast("int").alias("null_covariate_rows"))
    f = features.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("feature_rows"))
    return (p.join(f, keys, "left")
            .select(*keys, "panel_rows",
                    F.coalesce("feature_rows", F.lit(0)).alias("feature_rows"),
                    (F.col("panel_rows") - F.coalesce("feature_rows", F.lit(0)))
                    .cast("int").alias("dropped_rows"),
                    "null_covariate_rows",
                    (F.coalesce("feature_rows", F.lit(0)) > 0).alias("forecastable")))


def panel_profile(panel: DataFrame, features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Row count, first and last period and number of series of both tables."""
    keys = keys or ["category"]

    def profile(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("table"),
                      F.count(F.lit(1)).alias("n_rows"),
                      F.min("period").alias("first_period"),
                      F.max("period").alias("last_period"),
                      F.countDistinct(*keys).alias("n_series"))

    return profile(panel, "panel").unionByName(profile(features, "features"))
