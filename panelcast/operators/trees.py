"""Tuning of boosted trees over a grid of parameters."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.features import FEATURES, TARGET
from panelcast.operators.histogram_trees import Fit, Settings, training_table, validation_errors

# Parameter grid of the boosted model, with names sorted alphabetically and the
# last name varying fastest (the order in which ties are broken).
BOOSTED_GRID = {
    "colsample_bytree": [0.8, 1.0],
    "learning_rate": [0.05, 0.1],
    "max_depth": [4, 6],
    "n_estimators": [200, 400],
    "subsample": [0.8, 1.0],
}


def grid_candidates(grid: dict | None = None) -> list[dict]:
    grid = grid or BOOSTED_GRID
    names = sorted(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def candidate_settings(candidate: dict, seed: int = 42) -> Settings:
    """The learner's parameters for one candidate of the grid."""
    return Settings(candidate["n_estimators"], candidate["max_depth"], candidate["learning_rate"],
                    candidate["subsample"], candidate["colsample_bytree"], seed=seed)


def grid_search(train: DataFrame, folds: DataFrame, keys: list[str], grid: dict | None = None,
                features: list[str] | None = None, target: str = TARGET, seed: int = 42) -> DataFrame:
    """Mean validation rmse of every grid candidate over the folds, and its rank.

    ``train`` has the rows with features and target; ``folds`` says by ``keys`` in which folds,
    counted from 0, a row is in the ``role`` ``train`` or ``validate``. All candidates are fitted
    side by side. Those that differ only in their number of trees share one fit, whose errors
    are taken after each of these numbers. Without a validation row the error is null.
    """
    features = features or FEATURES
    bit = F.expr("shiftleft(1, fold)")
    roles = folds.groupBy(*keys).agg(*[
        F.bit_or(F.when(F.col("role") == role, bit).otherwise(0)).alias(f"_{role}") for role in ("train", "validate")])
    n_folds = (folds.agg(F.max("fold")).first()[0] or 0) + 1
    table = training_table(train.select(*keys, *features, target).join(roles, keys), features, target, keys, n_folds,
                           F.col("_train"), F.col("_validate"))
    candidates = grid_candidates(grid)
    counts = sorted({c["n_estimators"] for c in candidates})
    longest = list(dict.fromkeys(candidate_settings(c | {"n_estimators": counts[-1]}, seed) for c in candidates))
    fits = [Fit(s, fold) for s in longest for fold in range(n_folds)]
    # A row for each fit and number of trees; the grid sets how many there are.
    errors = {(fits[r.fit].settings, fits[r.fit].fold, r.n_trees): math.sqrt(r.squares / r.n) if r.n else None
              for r in validation_errors(table, fits, counts).collect()}
    rows = []
    for order, c in enumerate(candidates):
        settings = candidate_settings(c | {"n_estimators": counts[-1]}, seed)
        per_fold = [errors.get((settings, fold, c["n_estimators"])) for fold in range(n_folds)]
        rmse = None if None in per_fold else sum(per_fold) / n_folds
        rows.append((c["n_estimators"], c["max_depth"], float(c["learning_rate"]), float(c["subsample"]),
                     float(c["colsample_bytree"]), rmse, order))
    rows.sort(key=lambda r: (r[5] is None, r[5], r[6]))
    return train.sparkSession.createDataFrame(
        [(*r[:6], rank) for rank, r in enumerate(rows, start=1)],
        "n_trees int, max_depth int, learning_rate double, row_sample double, feature_sample double, "
        "mean_rmse double, rank int")


def best_settings(grid: DataFrame, seed: int = 42) -> Settings:
    """The parameters of the candidate that a grid search ranked first."""
    best = grid.filter(F.col("rank") == 1).first()
    return Settings(best["n_trees"], best["max_depth"], best["learning_rate"], best["row_sample"],
                    best["feature_sample"], seed=seed)
