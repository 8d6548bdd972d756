"""Model comparison and report tables (comparison charts, as data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.metrics import metric_columns


def stacked_predictions(scored: dict[str, DataFrame]) -> DataFrame:
    """Union per-model (keys, actual, predicted) tables with ``model`` and
    ``reg_order`` (registration order, used to break ties)."""
    out = None
    for order, (name, df) in enumerate(scored.items(), start=1):
        part = df.withColumn("model", F.lit(name)).withColumn("reg_order", F.lit(order))
        out = part if out is None else out.unionByName(part)
    return out


def leaderboard(stacked: DataFrame) -> DataFrame:
    """Unrounded test metrics per model with ``rank`` by rmse (ties: reg_order)."""
    m = stacked.groupBy("model", "reg_order").agg(*metric_columns())
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), "reg_order")
    return m.withColumn("rank", F.row_number().over(w).cast("int"))


def rounded_leaderboard(board: DataFrame) -> DataFrame:
    """The leaderboard with metrics rounded half to even to 2 decimals, for display."""
    return board.select("model", F.col("reg_order").cast("int").alias("reg_order"),
                        *[F.bround(c, 2).alias(c) for c in ("rmse", "mae", "r2", "mape")],
                        "rank")


def best_model(board: DataFrame) -> DataFrame:
    """The lowest-rmse model; earlier registration wins ties."""
    return board.filter(F.col("rank") == 1).select("model", "rmse")


def model_scorecard(board: DataFrame, r2_target: float = 0.8) -> DataFrame:
    return board.select("model", (F.col("rmse") / 1000).alias("rmse_thousands"), "r2",
                        F.coalesce(F.col("r2") >= r2_target, F.lit(False))
                        .alias("meets_r2_target"))


def actual_vs_predicted(test_pairs: DataFrame) -> DataFrame:
    """Test pairs with the end of the diagonal: 1.05 x the largest value shown.

    The maximum is one aggregate over the (test-sized) pairs, applied as a
    literal.
    """
    top = test_pairs.agg(F.greatest(F.max("actual"), F.max("predicted"))).first()[0]
    axis = None if top is None else float(top) * 1.05
    return test_pairs.select("category", "period", "actual", "predicted",
                             F.lit(axis).cast("double").alias("axis_max"))


def feature_family(name):
    return (F.when(name.contains("lag") | name.contains("_ma"), "history")
            .when(name.contains("month") | name.contains("q4"), "seasonal")
            .otherwise("other"))


def top_features(importance: DataFrame, k: int = 12) -> DataFrame:
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (importance.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .withColumn("family", feature_family(F.col("feature"))))
