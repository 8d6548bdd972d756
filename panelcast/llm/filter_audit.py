"""How filters on documents interact: what each one removes in every order of applying them.

Each document gets a bit mask of the filters that it fails. Spark counts, for each part of
the corpus and each of the 2**n coalitions of filters, the documents that the coalition
removes. All other figures follow from these counts:

* what a filter removes at a step is the difference of two coalitions;
* a filter's Shapley value, its average removal over all orders, is the solution of a
  least-squares fit of the coalitions' removals by a sum of one value per filter. The fit is
  weighted by the Shapley kernel and constrained to give the removal of all filters together.
  Its normal equations are solved once in fractions, for any counts, so results are exact.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def kernel_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, the weight of every coalition's removal in n! Shapley values.

    Coalitions are bit masks from 0 to 2**n - 1. The unknowns of the equations are the
    filters' values and the multiplier of the constraint.
    """
    whole = 2 ** n - 1
    left = [[Fraction(0)] * (n + 1) for _ in range(n + 1)]
    right = [[Fraction(0)] * (whole + 1) for _ in range(n + 1)]
    for coalition in range(1, whole):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            right[i][coalition] += weight
            for j in members:
                left[i][j] += weight
    for i in range(n):
        left[i][n] = left[n][i] = Fraction(1)
    right[n][whole] = Fraction(1)
    rows = [a + b for a, b in zip(left, right)]
    for k in range(n + 1):
        pivot = next(i for i in range(k, n + 1) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(n + 1):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k])]
    return [[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def _steps(names: str) -> Column:
    """Every step of every order: its filter, and the coalitions before and after it."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, start=1):
            steps.append({"filter_order": "".join(names[k] for k in order), "step": step, "filter": i,
                          "before": before, "after": before | 1 << i, "alone": 1 << i,
                          "others": 2 ** len(names) - 1 - (1 << i)})
            before |= 1 << i
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, filter int, "
                                                 "before int, after int, alone int, others int>>")


def audit(judged: DataFrame, names: str) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``judged`` has a row per document with its ``part``, ``failed`` (bit i is set if it fails
    the filter named by the i-th letter of ``names``), ``good`` and ``toxic``. A table without
    rows has no parts and gives no rows. The number of orders grows as the factorial of the
    number of filters, so this suits about six at most.
    """
    n = len(names)
    cells = judged.groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0

    def removed(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(hit & which, F.col("n"))), F.lit(0))

    coalitions = (cells.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2 ** n - 1))))
                  .groupBy("part", "coalition")
                  .agg(F.sum("n").alias("documents"), removed(F.lit(True)).alias("all"),
                       removed(F.col("good")).alias("good"), removed(F.col("toxic")).alias("toxic")))
    tables = (coalitions.groupBy("part")
              .agg(F.max("documents").alias("documents"),
                   F.sort_array(F.collect_list(F.struct("coalition", "all", "good", "toxic"))).alias("removed")))
    values = F.array(*[sum((F.get("removed", F.lit(s))["all"] * w for s, w in enumerate(weights) if w), F.lit(0))
                       for weights in kernel_weights(n)])
    steps = (tables.select("part", "documents", "removed", values.alias("values"), F.explode(_steps(names)).alias("at")))

    def by(coalition: str, count: str = "all") -> Column:
        return F.get("removed", F.col(f"at.{coalition}"))[count]

    return steps.select(
        "part", "at.filter_order", "at.step",
        (F.col("documents") - by("after")).alias("kept"),
        (by("after") - by("before")).alias("removed"),
        (by("alone") - by("after") + by("before")).alias("redundant"),
        (F.get("removed", F.lit(2 ** n - 1))["all"] - by("others")).alias("unique_fails"),
        (by("after", "good") - by("before", "good")).alias("good_lost"),
        (by("after", "toxic") - by("before", "toxic")).alias("toxic_lost"),
        F.get("values", F.col("at.filter")).cast("long").alias("shapley"))


def text_failures(text: Column) -> list[Column]:
    """Whether a text is short, repeats its words, has many capitals, or holds odd signs."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, CAPITALS, ""))
    return [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 3 * F.char_length(text), text.rlike(r"[#$%&*|]")]


def judged_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The failures of each document in ``text_failures`` and, as the last bit, of being a repeat.

    A document is a repeat if one with a smaller ``doc_id`` has the same text; null counts as
    the empty text, and documents without an id are never repeats. Parts are the values of
    ``lang``, null being the empty string. A document is good or toxic if any of its labels says so.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    checks = text_failures(text)
    mask = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(checks)), F.lit(0))
    rows = saved(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("failed"),
                                  F.sha2(text, 256).alias("digest")), "filter-failures")
    # One row per text leaves this aggregate; joining on text and id spreads the copies of a text.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeat = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left").select(
        "part", (F.col("failed") + F.when(repeat, 1 << len(checks)).otherwise(0)).alias("failed"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
