"""Removal of exact copies that stays even when one text fills much of the corpus.

Copies are combined three times, each time comparing whole texts: within each
task as it reads its rows, then within salted groups, then across the salts. Of a
text with a billion copies, no task ever sees more than one row per task and salt.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import ascii_lower, unused

SALTS = 64


def _keys(text: Column) -> list[Column]:
    """SHA-256 of the normalised text, and a second hash that tells apart texts sharing it."""
    return [F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("text_hash")]


def text_groups(documents: DataFrame, text: str = "text", id_column: str = "doc_id",
                salts: int = SALTS) -> DataFrame:
    """One row per distinct text: its two hashes, ``keep_id`` (the largest id) and ``group_size``."""
    rows = documents.select(F.col(id_column).alias("id"), ascii_lower(F.col(text)).alias("content"),
                            F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    content = [*_keys(F.col("content")), F.col("content")]
    names = ["text_sha256", "text_hash", "content"]
    salted = (rows.select("id", "salt", *content).groupBy(*names, "salt")
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    return (salted.groupBy(*names)
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .drop("content"))


def mark_copies(documents: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Every document's id with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. The largest id of a group stays. Rows without an id lose to any row with
    one; if a whole group has none, its ``keep_id`` is null and its rows count as
    kept. A row that comes twice with the winning id is marked kept both times.
    An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column), ascii_lower(F.col(text)).alias("content"))
    rows = rows.select(id_column, *_keys(F.col("content")))
    groups = text_groups(documents, text, id_column)
    return rows.join(groups, ["text_sha256", "text_hash"]).select(
        id_column, "keep_id", "group_size",
        F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one_copy(documents: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The documents that stay, with their own columns: one row per distinct text.

    If the winning id occurs on several rows of the same text, the row whose text
    comes first in byte order stays.
    """
    first, second, third, whole = (unused(documents, c) for c in ("text_sha256", "text_hash", "id_key", "whole_row"))
    keys = _keys(ascii_lower(F.col(text)))
    id_key = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = documents.withColumns({first: keys[0], second: keys[1], third: id_key(id_column)})
    winners = text_groups(documents, text, id_column).select(
        F.col("text_sha256").alias(first), F.col("text_hash").alias(second), id_key("keep_id").alias(third))
    # The rows are grouped by the columns that they are joined on, so their texts move once for both.
    return (rows.join(winners, [first, second, third], "left_semi").groupBy(first, second, third)
            .agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in documents.columns]),
                          F.coalesce(F.col(text), F.lit(""))).alias(whole))
            .select(f"{whole}.*"))
