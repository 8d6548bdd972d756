"""Jobs that apply the change feed of order lines.

``order_upsert`` merges the feed into a state table loaded from the landed
lines; ``panel_as_of`` replays lines and changes up to an instant and rolls
the result up into the category panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import merge, rollup, state_table
from panelcast.session import new_workspace
from panelcast.sources import tables

AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every order line after the whole change feed.

    The state table is created from the landed lines, then the feed is merged
    into it; running the merge a second time changes nothing.
    """
    path = new_workspace(spark, "order_upsert") + "/order_state"
    state_table.create(tables.order_lines(spark, base_dir), path)
    state_table.merge(spark, path, tables.order_changes(spark, base_dir))
    return state_table.current(spark, path)


def panel_as_of(spark: SparkSession, base_dir: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """The category panel as it stood at ``instant``: only lines loaded and
    changes made before it are replayed. Both filters reach the Parquet scans."""
    ts = F.lit(instant).cast("timestamp")
    lines = tables.order_lines(spark, base_dir).filter(F.col("loaded_at") < ts)
    changes = tables.order_changes(spark, base_dir).filter(F.col("changed_at") < ts)
    return rollup.monthly_panel(merge.upsert(lines, changes), unique=True)
