"""Histogram trees: splits against a plain search, and the same trees whatever the layout."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import histogram_trees as ht

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Invented rows whose target depends on two features."""
    r = random.Random(7)
    data = [(i, float(r.randint(0, 30)), r.random(), float(r.randint(0, 1)), i % 5) for i in range(300)]
    data = [(*d, 100 * (d[1] > 12) + 40 * d[3] * (d[2] > 0.5) + r.random()) for d in data]
    return spark.createDataFrame(data, "id long, a double, b double, c double, part int, y double").cache()


def nodes(table, fits):
    return sorted(map(tuple, ht.fitted_nodes(table, fits).collect()), key=str)


def plain_best_split(bins, residual, penalty):
    """Try every feature and range one after another."""
    score = lambda x: x.sum() ** 2 / (len(x) + penalty)
    best = (0.0, -1, -1)
    for f in range(bins.shape[1]):
        for cut in range(ht.MAX_BINS - 1):
            left = bins[:, f] <= cut
            if 0 < left.sum() < len(left):
                gain = score(residual[left]) + score(residual[~left]) - score(residual)
                if gain > best[0] + 1e-9:
                    best = (gain, f, cut)
    return best


def test_splits_equal_a_plain_search(rows):
    table = ht.training_table(rows, FEATURES, "y", ["id"])
    data = table.rows.orderBy("key").toArrow()
    bins, target = ht._matrix(data["bins"], 3), data["target"].to_numpy() - table.bases[0]
    settings = ht.Settings(n_trees=1, max_depth=3, row_sample=1.1, feature_sample=1.0)
    tree = next(ht.grow(settings, bins, data["key"].to_numpy(), target, table.unit))
    for level in range(3):
        at = tree.leaves(bins, level)
        for node in range(2 ** level - 1, 2 ** (level + 1) - 1):
            gain, feature, cut = plain_best_split(bins[at == node], target[at == node], 1.0)
            assert (tree.feature[node], tree.cut[node]) == (feature, cut if feature >= 0 else 0)
            assert tree.gain[node] * table.unit ** 2 == pytest.approx(gain, rel=1e-6)
    leaf = tree.leaves(bins)
    for node in np.unique(leaf):
        inside = target[leaf == node]
        assert tree.values(settings, table.unit)[node] == pytest.approx(0.05 * inside.sum() / (len(inside) + 1), rel=1e-6)


@pytest.mark.parametrize("settings", [ht.Settings(n_trees=5, max_depth=3), ht.forest(n_trees=6, max_depth=4, features_per_split=2)])
def test_one_task_and_the_whole_cluster_grow_the_same_trees(rows, monkeypatch, settings):
    fits = [ht.Fit(settings)]
    one = nodes(ht.training_table(rows.coalesce(1), FEATURES, "y", ["id"]), fits)
    monkeypatch.setattr(ht, "TASK_ROWS", 10)
    monkeypatch.setattr(ht, "SAVE_EVERY", 2)
    assert nodes(ht.training_table(rows.repartition(5), FEATURES, "y", ["id"]), fits) == one
    assert len({n[1] for n in one}) == settings.n_trees + 1


def test_errors_of_many_fits_equal_separate_fits(rows, monkeypatch):
    """Candidates and folds fitted together have the errors of each model's own predictions."""
    train = F.when(F.col("part") < 3, 1).otherwise(0) + F.when(F.col("part") < 4, 2).otherwise(0)
    validate = F.when(F.col("part") == 3, 1).when(F.col("part") == 4, 2).otherwise(0)
    table = ht.training_table(rows, FEATURES, "y", ["id"], 2, train, validate)
    fits = [ht.Fit(ht.Settings(n_trees=4, max_depth=d, learning_rate=0.5), fold) for d in (2, 3) for fold in (0, 1)]
    together = {(r.fit, r.n_trees): (round(r.squares, 6), r.n) for r in ht.validation_errors(table, fits, [2, 4]).collect()}
    for i, fit in enumerate(fits):
        model = ht.TreeModel.read(ht.fitted_nodes(table, [fit]), FEATURES)
        part = rows.where(F.col("part") == 3 + fit.fold)
        squares, n = part.select(F.sum((model.prediction() - F.col("y")) ** 2), F.count("*")).first()
        assert together[i, 4] == (pytest.approx(squares, rel=1e-5), n)
    monkeypatch.setattr(ht, "TASK_ROWS", 10)
    again = {(r.fit, r.n_trees): (round(r.squares, 6), r.n) for r in ht.validation_errors(table, fits, [2, 4]).collect()}
    assert again == together


def test_model_read_back_from_its_nodes(spark, rows, tmp_path):
    table = ht.training_table(rows, FEATURES, "y", ["id"])
    ht.fit_model(table, ht.Settings(n_trees=60, learning_rate=0.2)).write.parquet(str(tmp_path / "nodes"))
    model = ht.TreeModel.read(spark.read.parquet(str(tmp_path / "nodes")), FEATURES)
    error, spread = rows.select(F.avg((model.prediction() - F.col("y")) ** 2), F.var_pop("y")).first()
    assert error < 0.02 * spread
    shares = {r.feature: r.importance for r in model.importance(spark).collect()}
    assert sum(shares.values()) == pytest.approx(1) and shares["a"] > shares["b"] > 0


def test_forest_stays_within_the_training_range(rows):
    table = ht.training_table(rows, FEATURES, "y", ["id"])
    model = ht.TreeModel.read(ht.fit_model(table, ht.forest(50)), FEATURES)
    low, high, least, most = rows.select(F.min("y"), F.max("y"), F.min(model.prediction()), F.max(model.prediction())).first()
    assert low <= least < most <= high


def test_constant_target_and_single_row(rows):
    for some in (rows.withColumn("y", F.lit(5.0)), rows.limit(1)):
        table = ht.training_table(some, FEATURES, "y", ["id"])
        model = ht.TreeModel.read(ht.fit_model(table, ht.Settings(n_trees=2)), FEATURES)
        assert some.select(F.max(F.abs(model.prediction() - F.col("y")))).first()[0] < 1e-4
