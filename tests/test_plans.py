"""Physical plans: pruning, pushdown, one window node and no Python in the hot path."""

from panelcast.operators import features as feat
from panelcast.plans import changes, forecasting
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_one_window_without_python(spark):
    plan = plan_text(feat.feature_table(forecasting.category_panel(spark, data_dir("sf0.01"))))
    assert plan.count("+- Window [") == 1
    assert "Python" not in plan
    assert "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_point_in_time_filters_reach_the_scans(spark):
    plan = plan_text(changes.panel_as_of(spark, data_dir("sf0.01")))
    assert "LessThan(loaded_at" in plan
    assert "LessThan(changed_at" in plan
    assert "Python" not in plan
