"""Each job against its reference SQL, on the sf0.01 tables and the odd tables."""

import pytest

from panelcast.plans import changes, forecasting, lines
from panelcast.plans.reference_sql import reference_queries
from tests.compare import duck, rows_match
from tests.conftest import data_dir

JOBS = {
    "monthly_panel": forecasting.monthly_panel,
    "store_month_panel": lines.store_month_panel,
    "product_month_panel": lines.product_month_panel,
    "brand_month_panel": lines.brand_month_panel,
    "channel_month_panel": lines.channel_month_panel,
    "order_dedup": lines.order_dedup,
    "category_labels": lines.category_labels,
    "booking_month_mismatch": lines.booking_month_mismatch,
    "orphan_product_lines": lines.orphan_product_lines,
    "late_arrival_profile": lines.late_arrival_profile,
    "refund_summary": lines.refund_summary,
    "order_quality_summary": lines.order_quality_summary,
    "feature_table": forecasting.feature_table,
    "category_codes": lines.category_codes,
    "series_positions": forecasting.series_positions,
    "series_gap_report": forecasting.series_gap_report,
    "warmup_loss_report": forecasting.warmup_loss_report,
    "panel_profile": forecasting.panel_profile,
    "temporal_split_summary": forecasting.temporal_split_summary,
    "naive_lag1_metrics": forecasting.naive_lag1_metrics,
    "feature_standardization": forecasting.feature_standardization,
    "latest_observation": forecasting.latest_observation,
    "horizon_periods": forecasting.horizon_periods,
    "future_features_carry": forecasting.future_features_carry,
    "future_features_aligned": forecasting.future_features_aligned,
    "quarterly_category_rollup": lines.quarterly_category_rollup,
    "yoy_category_growth": lines.yoy_category_growth,
    "category_revenue_share": lines.category_revenue_share,
    "top_stores_monthly": lines.top_stores_monthly,
    "top_products_per_category": lines.top_products_per_category,
    "seasonal_naive_backtest": lines.seasonal_naive_backtest,
    "order_upsert": changes.order_upsert,
    "panel_as_of": changes.panel_as_of,
    "change_feed_audit": lines.change_feed_audit,
    "clean_order_lines": lines.clean_order_lines,
    "expanding_folds_by_row": forecasting.expanding_folds_by_row,
    "expanding_folds_by_period": forecasting.expanding_folds_by_period,
}


def test_every_reference_query_has_a_job():
    assert set(reference_queries()) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, scale, name):
    base = data_dir(scale)
    df = JOBS[name](spark, base)
    con = duck(base)
    rel = con.execute(reference_queries()[name])
    sql_cols = [d[0] for d in rel.description]
    sql_rows = rel.fetchall()
    assert df.columns == sql_cols, (df.columns, sql_cols)
    rows_match(df.collect(), sql_rows, df.columns)
