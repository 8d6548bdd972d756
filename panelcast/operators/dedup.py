"""Collapse re-delivered order lines.

The landing process sometimes delivers a line twice; copies carry the same
``line_id`` and identical values. Deduplication is a hash aggregation on the
needed columns: Spark pre-aggregates inside each input partition before the
shuffle, so a line repeated many times in one file costs one shuffled row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``line_id`` keeping ``columns`` (all when None).

    Project first, so that only the needed columns travel through the shuffle.
    """
    if columns is not None:
        wanted = ["line_id"] + [c for c in columns if c != "line_id"]
        lines = lines.select(*wanted)
    return lines.distinct()


def order_dedup(lines: DataFrame) -> DataFrame:
    """Every distinct line once, unchanged, with ``copies``: rows that carried it."""
    others = [c for c in lines.columns if c != "line_id"]
    return (lines.groupBy("line_id")
            .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
            .select("line_id", *others, "copies"))
