"""Quality rules whose verdicts are made per host.

Each document is measured against a few rules. The failures are summed by host,
each host's failure rate is drawn towards the rate of all hosts by a beta prior
fitted to the hosts themselves, and a host whose drawn-in rate is above the limit
loses all of its documents. A small host with a few bad pages therefore stays.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import column, own_columns, saved, sized, unused
from panelcast.llm.text import SHINGLE_WORDS, WHITE_SPACE, Texts, in_pieces, mix, window_hashes
from panelcast.session import ship_package

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(column: pa.Array) -> pa.Array:
    """Count words, characters in words, symbols, repeated lines and repeated words."""
    texts = Texts(column)
    starts, ends = texts.runs(WHITE_SPACE)
    owner = texts.text_of(starts)
    count = lambda owners: np.bincount(owners, minlength=texts.count).astype(np.int64)
    words = count(owner)

    not_space = np.ones(256, dtype=bool)
    not_space[list(WHITE_SPACE)] = False
    not_space[0x80:0xC0] = False  # bytes that continue a character
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True

    line_starts, line_ends = texts.runs(b"\n")
    worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = texts.text_of(line_starts)
    keys = texts.hashes(line_starts, line_ends) ^ mix(line_owner.astype(np.uint64))
    firsts = np.unique(keys, return_index=True)[1]

    windows = window_hashes(texts.hashes(starts, ends))
    last = SHINGLE_WORDS - 1
    inside = np.flatnonzero(owner[:len(windows)] == owner[last:last + len(windows)])
    keys = windows[inside] ^ mix(owner[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = inside[order[np.append(same, False) | np.append(False, same)]] if len(order) else inside
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + SHINGLE_WORDS, -1)
    covered = np.cumsum(cover[:-1]) > 0

    values = [words, texts.per_text(not_space[texts.data]), texts.per_text(symbol[texts.data]),
              count(line_owner) - count(line_owner[firsts]), count(owner[covered])]
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], MEASURES)


def measured(text: Column) -> Column:
    """The measures of each text as one struct column; null counts as empty."""
    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def run(texts: pa.Array) -> pa.Array:
        parts = [measure(p) for p in in_pieces(texts)]
        return pa.concat_arrays(parts) if parts else measure(texts)

    return run(text.cast("string"))


def base_failed(m: Column) -> Column:
    """Too few words, or more than a fifth of the words in repeated passages."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def rule_failures(m: Column) -> dict[str, Column]:
    """The rules that hosts are judged by, each true where a document breaks it."""
    return {
        "base": base_failed(m),
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": 5 * m["n_dup_lines"] > m["n_words"],
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    }


def host_verdicts(documents: DataFrame, host: str, measures: str,
                  max_rate: float = 0.5) -> DataFrame:
    """One row per host: ``host``, ``host_documents`` and ``host_kept``.

    For each rule, the prior's mean is the mean rate of the hosts, and its weight
    comes from how far the hosts' rates spread (method of moments, between 1 and
    1000 documents). Documents without a host belong to none.
    """
    rules = rule_failures(F.col(measures))
    hosts = saved(documents.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("host_documents"),
        *[F.sum(failed.cast("long")).alias(r) for r, failed in rules.items()]), "host-rules")
    rates = {r: F.col(r) / F.col("host_documents") for r in rules}
    spread = hosts.agg(*[F.avg(x).alias(f"{r}_mean") for r, x in rates.items()],
                       *[F.var_pop(x).alias(f"{r}_var") for r, x in rates.items()]).first()
    too_bad = []
    for r in rules:
        mean, variance = spread[f"{r}_mean"] or 0.0, spread[f"{r}_var"] or 0.0
        weight = min(1000.0, max(1.0, mean * (1 - mean) / variance - 1)) if variance else 1000.0
        too_bad.append((F.col(r) + weight * mean) / (F.col("host_documents") + weight) > max_rate)
    return hosts.select("host", "host_documents",
                        (~reduce(lambda a, b: a | b, too_bad)).alias("host_kept"))


def judge(documents: DataFrame, text: str = "text", host: str = "source",
          max_rate: float = 0.5) -> DataFrame:
    """Every document's identifier and host with its measures and verdict.

    Adds ``measures`` (struct), ``base_failed`` and ``kept``; the texts stay behind.
    A document is kept if it passes the base rules and its host is kept. A null or
    empty text has no words and fails; a document without a host is judged alone.
    Repeated rows are judged one by one; an empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    rest = [column(c) for c in documents.columns if c not in (text, "measures", "base_failed", "kept")]
    rows = saved(documents.select(*rest, measured(F.col(text)).alias("measures")), "quality-measures")
    mark = unused(rows, "bad_host")
    bad = saved(host_verdicts(rows, host, "measures", max_rate).where(~F.col("host_kept"))
                .select(F.col("host").alias(host), F.lit(True).alias(mark)), "bad-hosts")
    return (rows.join(sized(bad), host, "left")
            .withColumn("base_failed", base_failed(F.col("measures")))
            .withColumn("kept", ~F.col("base_failed") & F.col(mark).isNull())
            .drop(mark))


def keep_good(documents: DataFrame, text: str = "text", host: str = "source",
              max_rate: float = 0.5) -> DataFrame:
    """The documents that pass, with their own columns."""
    ship_package(documents.sparkSession)
    m = unused(documents, "measures")
    rows = documents.withColumn(m, measured(F.col(text)))
    bad = saved(host_verdicts(rows.select(host, m), host, m, max_rate)
                .where(~F.col("host_kept")).select(F.col("host").alias(host)), "bad-hosts")
    return rows.where(~base_failed(F.col(m))).drop(m).join(sized(bad), host, "left_anti").select(
        *own_columns(documents))
