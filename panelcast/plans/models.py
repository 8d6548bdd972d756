"""Jobs of the tree models, and the full comparison of models.

Fitted trees are saved as tables of nodes below the checkpoint folder, under a digest of the
training rows and parameters. A job that needs the same model again reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.metrics import error_metrics
from panelcast.operators import forecast as fc
from panelcast.operators import reports, ridge, splits, trees
from panelcast.operators.features import FEATURES, TARGET
from panelcast.operators.histogram_trees import Settings, TreeModel, fit_model, forest, training_table
from panelcast.plans.forecasting import (ALPHA, HORIZON, KEYS, _train_features, category_features, scored,
                                         train_rows)
from panelcast.session import checkpoint_root, new_workspace
from panelcast.stages import Stages, fingerprint

FOREST = forest(n_trees=300, max_depth=8, min_leaf=2, features_per_split=4)
CHOSEN_BOOSTED = Settings(n_trees=400, max_depth=4, learning_rate=0.05, row_sample=0.8, feature_sample=0.8)


def fitted(spark: SparkSession, train: DataFrame, settings: Settings) -> TreeModel:
    """The model of some training rows, read back if it was fitted before."""
    rows = train.select(*KEYS, "period", *FEATURES, TARGET)
    models = Stages(spark, f"{checkpoint_root(spark)}/panelcast/models")
    nodes = models.result(fingerprint(rows, settings), lambda: fit_model(
        training_table(rows, FEATURES, TARGET, [*KEYS, "period"]), settings))
    return TreeModel.read(nodes, FEATURES)


def random_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """300-tree forest fitted on training rows; every feature row scored."""
    features, train = _train_features(spark, base_dir, "random_forest_fit")
    return scored(features, fitted(spark, train, FOREST).prediction())


def boosted_trees_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees with the standard chosen parameters; every row scored."""
    features, train = _train_features(spark, base_dir, "boosted_trees_fit")
    return scored(features, fitted(spark, train, CHOSEN_BOOSTED).prediction())


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature's share of the boosted model's total gain."""
    _f, train = _train_features(spark, base_dir, "feature_importance")
    return fitted(spark, train, CHOSEN_BOOSTED).importance(spark)


def top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_features(feature_importance(spark, base_dir))


def _tuned(train: DataFrame, grid: dict | None) -> DataFrame:
    folds = splits.expanding_folds_by_row(train).select("fold", *KEYS, "period", "role")
    return trees.grid_search(train, folds, [*KEYS, "period"], grid)


def boosted_grid_search(spark: SparkSession, base_dir: str, grid: dict | None = None) -> DataFrame:
    """Every candidate of the grid with its mean error over four folds and its rank.

    The best candidate is fitted again on all training rows and saved for later jobs.
    """
    _f, train = _train_features(spark, base_dir, "boosted_grid_search")
    found = Stages(spark, new_workspace(spark, "boosted_grid_search")).result("candidates", lambda: _tuned(train, grid))
    fitted(spark, train, trees.best_settings(found))
    return found


def _compared(spark: SparkSession, stages: Stages, features: DataFrame, boosted: Settings) -> tuple[DataFrame, DataFrame, str]:
    """Error metrics and forecasts of ridge, forest and boosted trees, and the winner's name.

    The winner has the lowest test rmse; ties go to ridge, then to the forest.
    """
    train = train_rows(features)
    future = fc.future_features_carry(features, HORIZON)
    models = {"ridge": ridge.fit_ridge(train, ALPHA).prediction(),
              "random_forest": fitted(spark, train, FOREST).prediction(),
              "boosted_trees": fitted(spark, train, boosted).prediction()}

    def each(table) -> DataFrame:
        parts = [table(p).withColumn("model", F.lit(name)) for name, p in models.items()]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    metrics = stages.result("metrics", lambda: each(lambda p: error_metrics(scored(features, p), ["split"])))
    forecasts = stages.result("forecasts", lambda: each(lambda p: fc.forecast(future, p)))
    rmse = {r["model"]: r["rmse"] for r in metrics.where("split = 'test'").collect()}
    winner = min((name for name in models if rmse.get(name) is not None), key=rmse.get, default="ridge")
    stages.result("winner_forecast", lambda: forecasts.where(F.col("model") == winner).drop("model"))
    return metrics, forecasts, winner


def model_comparison_run(spark: SparkSession, base_dir: str, folder: str | None = None,
                         grid: dict | None = None) -> DataFrame:
    """From order lines to the winner's forecast, with boosted trees tuned over the whole grid.

    Returns the error metrics per model and split. The features, the candidates of the grid, the
    leaderboard, the winner's forecast and the importances of the boosted model are written as
    tables below ``folder``. Called again with the folder of a stopped run, it goes on after the
    last finished stage.
    """
    stages = Stages(spark, folder or new_workspace(spark, "model_comparison_run"))
    features = stages.result("features", lambda: category_features(spark, base_dir))
    train = train_rows(features)
    boosted = trees.best_settings(stages.result("candidates", lambda: _tuned(train, grid)))
    metrics, _forecasts, winner = _compared(spark, stages, features, boosted)
    test = F.col("split") == "test"
    stages.result("leaderboard", lambda: metrics.where(test).drop("split").orderBy("rmse"))
    stages.result("importance", lambda: fitted(spark, train, boosted).importance(spark))
    return metrics.select("model", "split", "rmse", "mae", "r2", "mape",
                          ((F.col("model") == winner) & test).alias("is_winner"))


def three_model_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge, forest and boosted trees with fixed parameters: each one's forecast of
    three months per category, its test rmse and whether it wins.

    The metrics per model and split and the winner's forecast are written as tables.
    """
    stages = Stages(spark, new_workspace(spark, "three_model_forecast"))
    features = stages.result("features", lambda: category_features(spark, base_dir))
    metrics, forecasts, winner = _compared(spark, stages, features, CHOSEN_BOOSTED)
    test = metrics.where("split = 'test'").select("model", F.col("rmse").alias("test_rmse"))
    return forecasts.join(test, "model", "left").select(
        "model", "category", "period_label", "forecast", "test_rmse", (F.col("model") == winner).alias("is_winner"))
