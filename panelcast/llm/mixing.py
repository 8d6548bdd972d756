"""Mixing of sources to target weights that change over the course of training.

Each source has a weight at the start and at the end of training and a straight
line between them. The line's integral is the source's share of the mixture. The
documents of a source stand in a random but repeatable order, begun again when the
source is used up; each is trained on at the time at which the source's demand,
summed up to then, reaches it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import column, saved, sized
from panelcast.llm.text import WHITE_SPACE, compressed, restored
from panelcast.session import ship_package

#: Documents that one task puts in order at a time.
SHARD_DOCUMENTS = 20_000


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    words = "[^" + "".join(f"\\x{b:02X}" for b in WHITE_SPACE) + "]+"
    return F.coalesce(F.regexp_count(text, F.lit(words)), F.lit(0)).cast("long")


def targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to a saved table of ``source_size``, ``start_weight`` and ``end_weight``.

    All sizes together are shared out by weight. A target stops at ``max_repeats``
    times its source's size, and what is over goes to the other sources by weight.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    most = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        full = (weight * level >= most) if level else F.lit(False)
        sums = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, most)).alias("full"),
                           F.sum(F.when(~full, weight)).alias("open")).first()
        new = ((sums.total or 0) - (sums.full or 0)) / sums.open if sums.open else level
        if new <= level:
            break
        level = new
    return sources.withColumn("target", F.least(weight * level, most).cast("double"))


def _time(share: Column) -> Column:
    """When, between 0 and 1, a source's summed weight has reached a share of its integral."""
    a, b = F.col("start_weight"), F.col("end_weight")
    area = share * (a + b) / 2
    return F.coalesce(2 * area / F.nullif(a + F.sqrt(a * a + 2 * (b - a) * area), F.lit(0.0)), F.lit(0.0))


def schedule(documents: DataFrame, weights: DataFrame, text: str = "text", source: str = "source",
             id_column: str = "doc_id", max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """How often each document is taken, and the source's figures to place it in time.

    ``weights`` has a row per source: ``source``, ``start_weight`` and ``end_weight``
    (null is a source like others). Returns the id, ``content_hash``, ``rows`` (equal
    rows taken together), ``size`` in words, ``source_size``, ``target``, ``copies``
    and what ``positions`` needs. Documents are taken whole, so a source may miss its
    target by half a document. Sources without a weight aren't taken.
    """
    content = F.xxhash64(F.coalesce(F.col(text), F.lit("")), F.lit(0), F.col(source))
    rows = saved(documents.select(
        F.col(id_column).alias("id"), F.col(source).alias("source"), content.alias("content_hash"),
        word_count(F.col(text)).alias("size")).groupBy("id", "source", "content_hash", "size")
        .agg(F.count("*").alias("rows")), "mixing-sizes")
    sources = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    weights = weights.withColumnRenamed("source", "weight_source")
    sources = saved(sources.join(weights, F.col("source").eqNullSafe(F.col("weight_source"))).drop("weight_source"),
                    "mixing-sources")
    figures = saved(targets(sources, max_repeats), "mixing-targets").withColumnRenamed("source", "of_source")

    shards = max(0, math.ceil(math.log2(max(1, rows.count()) / SHARD_DOCUMENTS)))
    order = F.xxhash64("id", "content_hash", F.lit(seed))
    rows = rows.withColumn("order", order).withColumn("shard", F.shiftrightunsigned("order", 64 - shards)
                                                      if shards else F.lit(0).cast("long"))
    mass = F.col("size") * F.col("rows")
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_sums = saved(rows.groupBy("source", "shard").agg(F.sum(mass).alias("mass")).select(
        F.col("source").alias("s_source"), F.col("shard").alias("s_shard"),
        F.coalesce(F.sum("mass").over(earlier), F.lit(0)).alias("earlier")), "mixing-shards")
    inside = (Window.partitionBy("source", "shard").orderBy("order", "id", "content_hash")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.withColumn("within", F.coalesce(F.sum(mass).over(inside), F.lit(0)))
    placed = (placed.join(sized(shard_sums), F.col("source").eqNullSafe(F.col("s_source"))
                          & (F.col("shard") == F.col("s_shard")))
              .join(sized(figures), F.col("source").eqNullSafe(F.col("of_source"))))
    middle = F.col("earlier") + F.col("within") + mass / 2
    copies = F.ceil((F.col("target") - middle) / F.nullif(F.col("source_size"), F.lit(0)))
    return placed.select(
        F.col("id").alias(id_column), "content_hash", "rows", "size", "source_size", "target",
        F.greatest(F.coalesce(copies, F.lit(0)), F.lit(0)).cast("int").alias("copies"),
        middle.alias("middle"), "start_weight", "end_weight")


def positions() -> Column:
    """The times, from 0 to 1, at which a scheduled document is trained on."""
    share = lambda copy: F.least((F.col("middle") + copy * F.col("source_size")) / F.col("target"), F.lit(1.0))
    return F.when(F.col("copies") > 0, F.transform(
        F.sequence(F.lit(0), F.greatest("copies", F.lit(1)) - 1), lambda k: _time(share(k))))


def in_order(documents: DataFrame, plan: DataFrame, text: str = "text", source: str = "source",
             id_column: str = "doc_id", with_times: bool = True, compress: bool = False) -> DataFrame:
    """The documents of a schedule in the order of training, each as often as it is taken.

    ``with_times`` adds ``_mix_hash``, the schedule's ``content_hash``, and ``_mix_position``, the time.
    ``compress`` moves a third less data, but needs memory for Python workers.
    """
    ship_package(documents.sparkSession)
    taken = saved(plan.select(F.col(id_column).alias("_mix_id"), F.col("content_hash").alias("_mix_hash"),
                              F.explode(positions()).alias("_mix_position")), "mixing-plan")
    content = F.xxhash64(F.coalesce(F.col(text), F.lit("")), F.lit(0), F.col(source))
    # Texts are shuffled twice: to their places in the plan, and into order.
    pack, unpack = (compressed, restored) if compress else (lambda x: x, lambda x: x)
    rows = documents.select(F.col(id_column).alias("id"), content.alias("hash"), F.struct(*[
        (pack(F.col(text)) if c == text else column(c)).alias(c) for c in documents.columns]).alias("document"))
    placed = (rows.join(taken, F.col("id").eqNullSafe(F.col("_mix_id")) & (F.col("hash") == F.col("_mix_hash")))
              .repartitionByRange("_mix_position").sortWithinPartitions("_mix_position", "_mix_id"))
    fields = {c: F.col("document").getField(c) for c in documents.columns}
    return placed.select(*[(unpack(x) if c == text else x).alias(c) for c, x in fields.items()],
                         *(["_mix_hash", "_mix_position"] if with_times else []))


def mix(documents: DataFrame, weights: DataFrame, text: str = "text", source: str = "source",
        id_column: str = "doc_id", max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """The documents in the order of training, with their own columns.

    A document comes as often as it is taken. Null texts have no words and cost
    nothing; they are taken like their neighbours in the order. Rows that repeat
    another are taken together. An empty table gives an empty result.
    """
    plan = schedule(documents, weights, text, source, id_column, max_repeats, seed)
    return in_order(documents, plan, text, source, id_column, with_times=False)


def cycling_weights(documents: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle`` for the sources by code point, null last, over and over.

    Light sources fade out over training and heavy ones grow. One task numbers the
    sources, of which there is one row each.
    """
    names = saved(documents.select(F.col(source).alias("source")).distinct(), "mixing-names")
    weight = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % cycle + 1
    tilt = (F.col("weight") - 1) / max(1, cycle - 1) - 0.5
    return names.withColumn("weight", weight.cast("double")).select(
        "source", (F.col("weight") * (1 - tilt)).alias("start_weight"),
        (F.col("weight") * (1 + tilt)).alias("end_weight"))
