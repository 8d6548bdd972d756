"""Removal of lines that many documents share, such as licences and site notices.

Lines are exploded and hashed, the distinct documents of each hash are counted,
and the positions of the lines over the threshold go back to their documents,
which are put together again from the positions left. Only hashes and positions
are shuffled by line; the texts move once, by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import ascii_lower, is_small, saved
from panelcast.llm.text import WHITE_SPACE

#: Parts into which the lines of each key are split where they can't be looked up in a small table.
SALTS = 16


def _line_keys(documents: DataFrame, names: list[str], text: str, min_chars: int) -> DataFrame:
    """Names, position and a 128-bit hash of each line's key, for keys that are long enough."""
    lines = documents.select(*names, F.posexplode(F.split(ascii_lower(F.col(text)), "\n", -1))
                             .alias("position", "line"))
    key = F.btrim(F.col("line"), F.lit(WHITE_SPACE.decode()))
    return (lines.select(*names, "position", key.alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select(*names, "position", F.xxhash64("key").alias("hash"),
                    F.xxhash64(F.lit(1), "key").alias("hash2")))


def drop_common_lines(documents: DataFrame, text: str = "text", id_column: str = "doc_id",
                      min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Every document's id, ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends, with A-Z lower-cased.
    Keys of at least ``min_chars`` characters that occur in at least
    ``min_documents`` documents lose all their lines. Null counts as one empty line;
    a document that loses every line has an empty text. Rows that repeat an id with
    the same text count as one document and each come back. An empty table gives an
    empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    names = ["id", "content_hash"]
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(content).alias("content_hash"),
                            content.alias("content"))
    keys = _line_keys(rows, names, "content", min_chars)
    common = (keys.select("hash", "hash2", *names).distinct().groupBy("hash", "hash2").count()
              .where(F.col("count") >= min_documents).select("hash", "hash2"))
    dropped = (_with_common(keys, saved(common, "common-lines")).groupBy(*names)
               .agg(F.collect_set("position").alias("dropped"))
               .select(F.col("id").alias("d_id"), F.col("content_hash").alias("d_hash"), "dropped"))
    marked = rows.select(*names, F.split("content", "\n", -1).alias("lines")).join(
        dropped, F.col("id").eqNullSafe(F.col("d_id"))
        & (F.col("content_hash") == F.col("d_hash")), "left")
    return marked.select(F.col("id").alias(id_column), _without("lines", "dropped").alias("kept_text"),
                         F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def _with_common(keys: DataFrame, common: DataFrame) -> DataFrame:
    """The lines whose key is common.

    A large table of common keys is repeated once for each salt, so that the lines of one very
    common key are spread over many tasks.
    """
    if is_small(common):
        return keys.join(F.broadcast(common), ["hash", "hash2"])
    salt = F.pmod(F.xxhash64("content_hash", "position"), F.lit(SALTS))
    return keys.withColumn("salt", salt).join(
        common.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt")),
        ["hash", "hash2", "salt"])


def _without(lines: str, dropped: str) -> Column:
    """The lines at the positions that aren't dropped, joined by line feeds."""
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped))
    return F.when(F.col(dropped).isNull(), F.array_join(lines, "\n")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(F.col(lines), i)), "\n"))
