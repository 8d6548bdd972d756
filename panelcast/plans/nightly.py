"""The nightly run: every source of orders into one panel, then the three-month forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.operators import merge, ridge, rollup
from panelcast.plans.forecasting import ALPHA, HORIZON, train_rows
from panelcast.session import new_workspace
from panelcast.sources import exports, sales_csv, tables
from panelcast.stages import Stages

PANEL_INPUTS = ["category", "year", "month", *rollup.MEASURE_INPUTS]


def nightly_forecast(spark: SparkSession, base_dir: str, sales_folder: str, folder: str | None = None) -> DataFrame:
    """Three months of revenue per category from all order sources.

    The sources are the landed lines with the change feed applied, the lines of the till exports
    and the sales CSV files below ``sales_folder``. They share no orders. Bad records and files
    are set aside with reasons below ``folder``, beside the accepted rows, the panel, the features
    and the forecast. Called again with the folder of a stopped run, the run goes on after its
    last finished stage.
    """
    folder = folder or new_workspace(spark, "nightly_forecast")
    stages = Stages(spark, folder)
    current = stages.result("current_lines", lambda: merge.upsert(
        tables.order_lines(spark, base_dir), tables.order_changes(spark, base_dir)).select(*PANEL_INPUTS))
    exported = stages.result("exported_lines", lambda: exports.write_ingest(
        tables.export_lines(spark, base_dir), new_workspace(spark, "exports", below=folder)).select(*PANEL_INPUTS))
    sold = stages.result("sales_files", lambda: sales_csv.ingest(
        spark, sales_folder, new_workspace(spark, "sales", below=folder)).select(*PANEL_INPUTS))
    lines = current.unionByName(exported).unionByName(sold).where(
        F.col("year").isNotNull() & F.col("month").between(1, 12))
    panel = stages.result("panel", lambda: rollup.monthly_panel(lines, unique=True))
    features = stages.result("features", lambda: feat.feature_table(panel))
    return stages.result("forecast", lambda: fc.forecast(
        fc.future_features_carry(features, HORIZON), ridge.fit_ridge(train_rows(features), ALPHA).prediction()))
