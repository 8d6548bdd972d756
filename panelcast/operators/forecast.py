"""Multi-step forecasts from each series' last complete feature row.

The origin ``T`` of a series is its last feature row. The horizon is the
1st..3rd calendar month after ``T``. Two ways to build the features of those
future months:

* ``carry`` reproduces the legacy forecast definitions: history features are
  read off the origin row with the lags shifted by one (so lag 6 becomes the
  origin's lag 3), the means, growth and covariate lags are the origin's own
  (ending one row before ``T``), and the fourth-quarter flag uses
  ``floor(m / 3) + 1 == 4``, which is September to November.
* ``aligned`` applies the training definitions one step after ``T``: lags,
  means and growth end at ``T`` itself, covariates are ``T``'s values and the
  calendar flags are the training ones. It needs the panel, because the
  feature table has dropped the warm-up rows its windows read.

In both modes the history features are the same for every horizon step;
predictions are not fed back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions import calendar as cal
from panelcast.operators.features import FEATURES, growth_pct

ORIGIN_COLUMNS = ["revenue", "revenue_lag1", "revenue_lag2", "revenue_lag3",
                  "revenue_ma3", "revenue_ma6", "revenue_ma12", "revenue_growth_pct",
                  "ticket_lag1", "margin_lag1", "n_orders_lag1", "category_code"]


def latest_observation(features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each series' feature row with the latest period, as ``origin_period``.

    A grouped ``max_by`` keeps this a partial aggregate per task: no sort and
    no window over the feature table.
    """
    keys = keys or ["category"]
    row = F.struct(F.col("period").alias("origin_period"), *ORIGIN_COLUMNS)
    return (features.groupBy(*keys).agg(F.max_by(row, "period").alias("o"))
            .select(*keys, "o.*"))


def horizon_periods(latest: DataFrame, horizon: int = 3,
                    keys: list[str] | None = None) -> DataFrame:
    """One row per series and step h = 1..horizon with the target month."""
    keys = keys or ["category"]
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    return (latest.select(*keys, "origin_period", h)
            .select(*keys, F.col("h").cast("int").alias("h"), "origin_period",
                    F.add_months("origin_period", F.col("h")).alias("period"))
            .withColumn("period_label", cal.period_label(F.col("period"))))


def _calendar(month, carry: bool):
    return [
        cal.month_sin(month).alias("month_sin"),
        cal.month_cos(month).alias("month_cos"),
        (cal.carried_is_q4(month) if carry else cal.is_q4(month)).alias("is_q4"),
        cal.is_nov_dec(month).alias("is_nov_dec"),
        month.cast("int").alias("month_of_year"),
    ]


FUTURE_COLUMNS = ["h", "period_label", *FEATURES]


def future_features_carry(features: DataFrame, horizon: int = 3,
                          keys: list[str] | None = None) -> DataFrame:
    """Future-month features carried from the origin row (legacy definitions)."""
    keys = keys or ["category"]
    latest = latest_observation(features, keys)
    steps = horizon_periods(latest, horizon, keys)
    joined = steps.join(latest, keys + ["origin_period"])
    m = F.month("period")
    return joined.select(
        *keys, "h", "period_label", "period",
        F.col("revenue").alias("revenue_lag1"),
        F.col("revenue_lag1").alias("revenue_lag2"),
        F.col("revenue_lag2").alias("revenue_lag3"),
        F.col("revenue_lag3").alias("revenue_lag6"),
        "revenue_ma3", "revenue_ma6", "revenue_ma12", "revenue_growth_pct",
        *_calendar(m, carry=True),
        "ticket_lag1", "margin_lag1", "n_orders_lag1", "category_code")


def next_step_history(panel: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """For every panel row, the history features of the row that would follow it."""
    keys = keys or ["category"]
    w = Window.partitionBy(*keys).orderBy("period")
    y = F.col("revenue").cast("double")

    def mean_to_here(n: int):
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count(y).over(frame) == n, F.sum(y).over(frame) / n)

    return panel.select(
        *keys, F.col("period").alias("origin_period"),
        y.alias("revenue_lag1"),
        F.lag(y, 1).over(w).alias("revenue_lag2"),
        F.lag(y, 2).over(w).alias("revenue_lag3"),
        F.lag(y, 5).over(w).alias("revenue_lag6"),
        mean_to_here(3).alias("revenue_ma3"),
        mean_to_here(6).alias("revenue_ma6"),
        mean_to_here(12).alias("revenue_ma12"),
        growth_pct(y, F.lag(y, 1).over(w)).alias("revenue_growth_pct"),
        F.col("avg_ticket").alias("ticket_lag1"),
        F.col("avg_margin").alias("margin_lag1"),
        F.col("n_orders").alias("n_orders_lag1"))


def future_features_aligned(features: DataFrame, panel: DataFrame, horizon: int = 3,
                            keys: list[str] | None = None) -> DataFrame:
    """Future-month features with the training definitions applied after ``T``."""
    keys = keys or ["category"]
    latest = latest_observation(features, keys).select(*keys, "origin_period", "category_code")
    steps = horizon_periods(latest, horizon, keys)
    history = next_step_history(panel, keys)
    origin = latest.join(history, keys + ["origin_period"])
    joined = steps.join(origin, keys + ["origin_period"])
    m = F.month("period")
    return joined.select(
        *keys, "h", "period_label", "period",
        "revenue_lag1", "revenue_lag2", "revenue_lag3", "revenue_lag6",
        "revenue_ma3", "revenue_ma6", "revenue_ma12", "revenue_growth_pct",
        *_calendar(m, carry=False),
        "ticket_lag1", "margin_lag1", "n_orders_lag1", "category_code")


def forecast(future: DataFrame, prediction, keys: list[str] | None = None) -> DataFrame:
    """Score future features; the forecast is rounded to cents, half to even."""
    keys = keys or ["category"]
    return future.select(*keys, "period_label",
                         F.bround(prediction, 2).alias("forecast"))


def forecast_totals(fc: DataFrame) -> DataFrame:
    """Sum of the rounded forecasts per month, exact in cents, and series count."""
    return (fc.groupBy("period_label")
            .agg(F.sum(F.col("forecast").cast(T.DecimalType(18, 2)))
                 .cast(T.DecimalType(28, 2)).alias("total"),
                 F.count(F.lit(1)).alias("n_series")))


def forecast_pivot(fc: DataFrame, keys: list[str] | None = None,
                   labels: list[str] | None = None) -> DataFrame:
    """One row per series, one column per forecast month (NULL where absent).

    Pass ``labels`` to fix the columns and skip the extra job that finds them.
    """
    keys = keys or ["category"]
    return fc.groupBy(*keys).pivot("period_label", labels).agg(F.first("forecast"))
