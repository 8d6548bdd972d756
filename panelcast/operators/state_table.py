"""A table of order lines on plain Parquet that accepts merges.

The table is a folder with the landed lines and a log of changes. A merge appends
the winning event of each line to the log and rewrites nothing, so it costs as
much as its events, and a stop at any moment loses no line: the merge is repeated,
and events that are then in the log twice change nothing. Reading the table applies
the log to the landed lines. Deletions stay in the log, so an older event arriving
late cannot bring a line back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import merge as merging
from panelcast.operators.dedup import distinct_lines
from panelcast.sources.tables import LINE_IMAGE_COLUMNS, ORDER_CHANGE_SCHEMA


def create(lines: DataFrame, path: str) -> None:
    """Load landed lines as a new table at ``path``."""
    distinct_lines(lines, LINE_IMAGE_COLUMNS).write.parquet(f"{path}/landed")
    lines.sparkSession.createDataFrame([], ORDER_CHANGE_SCHEMA).write.parquet(f"{path}/changes")


def landed(spark: SparkSession, path: str) -> DataFrame:
    """The lines as they landed."""
    return spark.read.parquet(f"{path}/landed")


def changes(spark: SparkSession, path: str) -> DataFrame:
    """The events merged so far that once decided a line."""
    return spark.read.schema(ORDER_CHANGE_SCHEMA).parquet(f"{path}/changes")


def merge(spark: SparkSession, path: str, events: DataFrame) -> None:
    """Merge change events into the table; merging them again changes nothing."""
    merging.winning_events(events).write.mode("append").parquet(f"{path}/changes")


def current(spark: SparkSession, path: str) -> DataFrame:
    """Surviving lines in the published order-line column order."""
    return merging.upsert(landed(spark, path), changes(spark, path))


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Copy the table to ``target`` with one event per changed line and no superseded lines."""
    log = changes(spark, path)
    landed(spark, path).join(log.select("line_id"), "line_id", "left_anti").write.parquet(f"{target}/landed")
    merging.winning_events(log).write.parquet(f"{target}/changes")
