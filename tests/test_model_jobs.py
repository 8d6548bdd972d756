"""Tuning, model jobs and long runs that were stopped and go on."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators import splits, trees
from panelcast.operators.features import FEATURES, TARGET
from panelcast.operators.histogram_trees import Fit, TreeModel, fitted_nodes, training_table
from panelcast.plans import forecasting, models, nightly
from panelcast.stages import Stages
from tests.conftest import data_dir

SMALL_GRID = {"colsample_bytree": [0.8], "learning_rate": [0.1, 0.3], "max_depth": [2], "n_estimators": [3, 6], "subsample": [1.0]}
KEYS = ["category", "period"]


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def train(spark, base):
    return forecasting.train_rows(forecasting.feature_table(spark, base)).cache()


def test_grid_search_equals_separate_fits(spark, train):
    folds = splits.expanding_folds_by_row(train).select("fold", *KEYS, "role").cache()
    found = trees.grid_search(train, folds, KEYS, SMALL_GRID).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert [r.mean_rmse for r in found] == sorted(r.mean_rmse for r in found)
    for row in found[:2]:
        errors = []
        for fold in range(4):
            part = train.join(folds.where(F.col("fold") == fold), KEYS)
            table = training_table(part, FEATURES, TARGET, KEYS, 1, F.when(F.col("role") == "train", 1).otherwise(0))
            settings = trees.candidate_settings({"n_estimators": row.n_trees, "max_depth": row.max_depth, "subsample": row.row_sample,
                                                 "learning_rate": row.learning_rate, "colsample_bytree": row.feature_sample})
            model = TreeModel.read(fitted_nodes(table, [Fit(settings)]), FEATURES)
            errors.append(part.where("role = 'validate'").select(F.avg((model.prediction() - F.col(TARGET)) ** 2)).first()[0])
        # Ranges of values are cut over all folds at once, so errors agree closely but not exactly.
        assert row.mean_rmse == pytest.approx(sum(map(math.sqrt, errors)) / 4, rel=0.05)


def test_full_grid_has_32_candidates():
    grid = trees.grid_candidates()
    assert len(grid) == 32 and [c["subsample"] for c in grid[:2]] == [0.8, 1.0]


def test_fits_beat_the_mean_and_repeat(spark, base, train):
    mean, spread = train.select(F.avg(TARGET), F.stddev_pop(TARGET)).first()
    for job in (models.random_forest_fit, models.boosted_trees_fit):
        rows = job(spark, base).where("split = 'train'")
        assert rows.select(F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2))).first()[0] < 0.8 * float(spread)
    other_layout = train.repartition(7)
    table = lambda rows: training_table(rows, FEATURES, TARGET, KEYS)
    nodes = [sorted(map(tuple, fitted_nodes(table(t), [Fit(models.FOREST, 0, 0, 4)]).collect()), key=str) for t in (train, other_layout)]
    assert nodes[0] == nodes[1]


def test_three_models_forecast_the_same_months(spark, base):
    rows = models.three_model_forecast(spark, base).collect()
    months = {m: {(r.category, r.period_label) for r in rows if r.model == m} for m in ("ridge", "random_forest", "boosted_trees")}
    assert months["ridge"] == months["random_forest"] == months["boosted_trees"]
    winners = {r.model for r in rows if r.is_winner}
    assert len(winners) == 1 and min(r.test_rmse for r in rows) == next(r.test_rmse for r in rows if r.is_winner)
    ridge = {(r.category, r.period_label): r.forecast for r in forecasting.ridge_forecast_run(spark, base).collect()}
    assert {(r.category, r.period_label): r.forecast for r in rows if r.model == "ridge"} == ridge


def test_stopped_comparison_goes_on_where_it_ended(spark, base, tmp_path, monkeypatch):
    whole = sorted(models.model_comparison_run(spark, base, str(tmp_path / "whole"), SMALL_GRID).collect())

    def stop(*_):
        raise RuntimeError("stopped")

    folder = str(tmp_path / "stopped")
    with monkeypatch.context() as m:
        m.setattr(models, "error_metrics", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            models.model_comparison_run(spark, base, folder, SMALL_GRID)
    assert set(Stages(spark, folder).finished()) == {"features", "candidates"}
    with monkeypatch.context() as m:
        m.setattr(models, "category_features", stop)
        m.setattr(trees, "grid_search", stop)
        assert sorted(models.model_comparison_run(spark, base, folder, SMALL_GRID).collect()) == whole
    assert {"leaderboard", "winner_forecast", "importance"} < set(Stages(spark, folder).finished())


def test_half_written_stage_is_built_again(spark, tmp_path):
    stages = Stages(spark, str(tmp_path))
    built = []

    def numbers(fails=False):
        built.append(1)
        return spark.range(5).select(F.raise_error(F.lit("lost")).alias("id") if fails else "id")

    with pytest.raises(Exception, match="lost"):
        stages.result("numbers", lambda: numbers(True))
    assert stages.finished() == {}
    assert [stages.result("numbers", numbers).count() for _ in range(2)] == [5, 5] and len(built) == 2


def test_stopped_nightly_run_goes_on(spark, base, tmp_path, monkeypatch):
    header = "pedido_id,data,ano,mes,categoria,receita_liquida,ticket_medio,margem_pct,qtd_itens\n"
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales" / "a.csv").write_text(header + "A1,2024-12-02,2024,12,Livros,500.25,9,1,1\nA2,2024-12-02,2024,13,Livros,7,9,1,1\n")
    sales = str(tmp_path / "sales")
    whole = sorted(nightly.nightly_forecast(spark, base, sales, str(tmp_path / "whole")).collect())
    folder = str(tmp_path / "stopped")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(nightly.feat, "feature_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            nightly.nightly_forecast(spark, base, sales, folder)
    with monkeypatch.context() as m:
        m.setattr(nightly.merge, "upsert", stop)
        m.setattr(nightly.exports, "write_ingest", stop)
        assert sorted(nightly.nightly_forecast(spark, base, sales, folder).collect()) == whole
    assert len(whole) % 3 == 0 and whole
