"""Applying the change feed of order lines: latest event wins.

Each change event carries the full image of a line after the change (``I``
insert, ``U`` update) or marks it deleted (``D``). For every line the event
with the greatest ``changed_at`` wins, ties going to the greater
``change_id``; events always supersede the landed row. The rule is
order-free and idempotent, so events may be applied in any grouping, twice,
or after a restart, and give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.dedup import distinct_lines
from panelcast.sources.tables import LINE_IMAGE_COLUMNS

STATE_COLUMNS = ["line_id", *LINE_IMAGE_COLUMNS, "last_change_id"]


def winning_events(changes: DataFrame) -> DataFrame:
    """One row per line: its winning event (duplicate deliveries collapse).

    ``max_by`` over a (changed_at, change_id) struct is a partial aggregate,
    so lines with very many events are reduced inside each task first.
    """
    order = F.struct("changed_at", "change_id")
    image = F.struct("changed_at", "change_id", "op", *LINE_IMAGE_COLUMNS)
    return (changes.groupBy("line_id").agg(F.max_by(image, order).alias("e"))
            .select("line_id", "e.*"))


def upsert(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Landed lines merged with the change feed: the current state of every line.

    Landed lines without events are kept by an anti join, which leaves them where
    they are as long as the changed line ids are few enough to broadcast; the
    others take the image of their winning event.
    """
    landed = distinct_lines(lines, LINE_IMAGE_COLUMNS)
    untouched = (landed.join(changes.select("line_id"), "line_id", "left_anti")
                 .withColumn("last_change_id", F.lit(None).cast("long")))
    changed = (winning_events(changes).filter(F.col("op") != "D")
               .withColumnRenamed("change_id", "last_change_id"))
    return untouched.select(*STATE_COLUMNS).unionByName(changed.select(*STATE_COLUMNS))
