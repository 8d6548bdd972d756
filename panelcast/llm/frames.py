"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelcast.session import new_workspace, write_table

#: Rows up to which a table of a few numbers per row is sent to every executor.
BROADCAST_ROWS = 500_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back."""
    return write_table(df, new_workspace(df.sparkSession, name))


def is_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> bool:
    """Whether a saved table has at most ``limit`` rows, with each entry of a list counted like a row."""
    lists = [F.greatest(F.size(column(f.name)), F.lit(0)) for f in df.schema if isinstance(f.dataType, ArrayType)]
    if not lists:
        return df.limit(limit + 1).count() <= limit
    return (df.agg(F.sum(sum(lists, F.lit(1)))).first()[0] or 0) <= limit


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table for broadcast if it is small.

    A larger table comes back as it is, and Spark joins it by shuffling.
    """
    return F.broadcast(df) if is_small(df, limit) else df


def own_columns(df: DataFrame) -> list[Column]:
    """All columns of a table, whatever characters their names have."""
    return [column(c) for c in df.columns]


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    return name if name.lower() not in taken else f"{name}_{uuid.uuid4().hex}"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
