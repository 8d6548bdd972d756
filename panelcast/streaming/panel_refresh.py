"""Keep the monthly category panel current as change events arrive.

The panel is kept as sums per label and month that can be added up, beside the image of every
line that they count. A refresh (one micro-batch of events) looks up the old images of its own
lines, subtracts their values and adds the new ones, so it reads neither the other lines nor
the order-line table. Images are stored by range of line id, and only the ranges with an event
are opened.

Nothing is overwritten. What a refresh writes counts once its run is listed as finished. An
event that the panel has counted changes nothing when it comes again, so a refresh may be
repeated after a stop, and events may be grouped in any way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.calendar import period_key
from panelcast.functions.labels import category_key, nan_to_null
from panelcast.operators import merge, rollup, state_table
from panelcast.streaming.upsert_stream import change_stream

KEY = ["category", "year", "month"]
IMAGE = [*KEY, *rollup.MEASURE_INPUTS]
EVENT = ["changed_at", "change_id", "op"]
#: Neighbouring line ids that are stored together, and the most folders that this may give.
RANGE_LINES = 1_000_000
MOST_RANGES = 1024


def _range_of(line_id: Column) -> Column:
    return F.pmod(F.floor(line_id / RANGE_LINES), F.lit(MOST_RANGES)).cast("int")


def _exact(x: Column) -> Column:
    """A finite double as a decimal, so that what was added can be taken away again."""
    return nan_to_null(x).cast("decimal(30,10)")


def _signed_sums(images: DataFrame) -> DataFrame:
    """Sums and counts per label and month; rows whose ``sign`` is -1 are subtracted."""
    def total(x: Column) -> Column:
        return F.sum(x * F.col("sign"))

    def number(x: Column) -> Column:
        return F.sum(F.when(x.isNotNull(), F.col("sign")).otherwise(0))

    ticket, margin = _exact(F.col("ticket")), _exact(F.col("margin_pct"))
    return images.groupBy(*KEY).agg(
        F.sum("sign").alias("n_lines"), number(F.col("order_id")).alias("n_orders"), total(F.col("quantity")).alias("total_qty"),
        total(F.col("net_revenue")).cast("decimal(38,2)").alias("revenue"),
        total(ticket).cast("decimal(38,10)").alias("ticket"), number(ticket).alias("n_tickets"),
        total(margin).cast("decimal(38,10)").alias("margin"), number(margin).alias("n_margins"))


def _write(panel_path: str, run: str, images: DataFrame, sums: DataFrame) -> None:
    """Store a run's sums and line images, and then list the run as finished.

    The sums come first: a write to the line images makes Spark drop cached tables that were read
    from them, and the run's old images would be looked up again.
    """
    sums.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{panel_path}/sums")
    (images.withColumns({"run": F.lit(run), "id_range": _range_of(F.col("line_id"))}).repartition("id_range")
     .write.mode("append").partitionBy("id_range").parquet(f"{panel_path}/lines"))
    images.sparkSession.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{panel_path}/runs")


def _finished(spark: SparkSession, panel_path: str, table: str) -> DataFrame:
    """Rows of the runs that ended."""
    return spark.read.parquet(f"{panel_path}/{table}").join(spark.read.parquet(f"{panel_path}/runs"), "run", "left_semi")


def build(spark: SparkSession, lines: DataFrame, state_path: str, panel_path: str) -> None:
    """Initial load: the order-line table and the panel over the landed lines."""
    state_table.create(lines, state_path)
    landed = state_table.landed(spark, state_path).select("line_id", *IMAGE)
    first = landed.select("line_id", F.lit(None).cast("timestamp").alias("changed_at"),
                          F.lit(None).cast("long").alias("change_id"), F.lit("I").alias("op"), *IMAGE)
    _write(panel_path, f"{0:09d}-{uuid.uuid4().hex[:8]}", first, _signed_sums(landed.withColumn("sign", F.lit(1))))


def panel(spark: SparkSession, panel_path: str) -> DataFrame:
    """The panel as of the last refresh; months without a line left have no row."""
    sums = _finished(spark, panel_path, "sums").drop("run").groupBy(*KEY).agg(
        *[F.sum(c).alias(c) for c in ("n_lines", "n_orders", "total_qty", "revenue", "ticket", "n_tickets", "margin", "n_margins")])
    by_category = (sums.withColumn("category", category_key(F.col("category"))).where(F.col("category").isNotNull())
                   .groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in KEY]).where("n_lines > 0"))

    def mean(total: str, n: str) -> Column:
        return F.try_divide(F.col(total).cast("double"), F.col(n))

    return by_category.select(
        *KEY, period_key(F.col("year"), F.col("month")).alias("period"),
        F.coalesce("revenue", F.lit(0)).cast(rollup.MONEY).alias("revenue"), "n_orders",
        mean("ticket", "n_tickets").alias("avg_ticket"), mean("margin", "n_margins").alias("avg_margin"),
        F.coalesce("total_qty", F.lit(0)).cast("long").alias("total_qty"))


def _counted(spark: SparkSession, panel_path: str, ids: DataFrame) -> DataFrame:
    """The image of each of some lines that the panel counts, read from their id ranges only."""
    # At most MOST_RANGES numbers come to the driver.
    ranges = [r[0] for r in ids.select(_range_of(F.col("line_id"))).distinct().collect()]
    images = _finished(spark, panel_path, "lines").where(F.col("id_range").isin(ranges))
    return (images.join(ids, "line_id", "left_semi").groupBy("line_id")
            .agg(F.max_by(F.struct(*EVENT, *IMAGE), "run").alias("old")))


def refresh(spark: SparkSession, events: DataFrame, state_path: str, panel_path: str,
            progress_path: str) -> None:
    """Apply one group of events to the order-line table and to the sums of the months they touch."""
    if events.isEmpty():
        return
    state_table.merge(spark, state_path, events)
    new = merge.winning_events(events).select("line_id", F.struct(*EVENT, *IMAGE).alias("new"))
    old = _counted(spark, panel_path, events.select("line_id").distinct())
    newer = F.col("old.changed_at").isNull() | (
        F.struct("new.changed_at", "new.change_id") > F.struct("old.changed_at", "old.change_id"))
    changed = new.join(old, "line_id", "left").where(newer).persist()
    signed = [changed.where(F.col(f"{side}.op") != "D").select(F.lit(sign).alias("sign"), f"{side}.*")
              for side, sign in (("old", -1), ("new", 1))]
    last = spark.read.parquet(f"{panel_path}/runs").agg(F.max("run")).first()[0]
    _write(panel_path, f"{int(last.split('-')[0]) + 1:09d}-{uuid.uuid4().hex[:8]}",
           changed.select("line_id", "new.*"), _signed_sums(signed[0].unionByName(signed[1])))
    changed.unpersist()
    events.agg(F.max("change_id").alias("last_change_id")).write.mode("append").parquet(progress_path)


def start_refresh_stream(spark: SparkSession, source_dir: str, state_path: str,
                         panel_path: str, progress_path: str, checkpoint: str,
                         max_files: int | None = None) -> StreamingQuery:
    def apply(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        refresh(spark, batch, state_path, panel_path, progress_path)
        batch.unpersist()

    return (change_stream(spark, source_dir, max_files).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def last_applied(spark: SparkSession, progress_path: str):
    """The greatest change_id applied so far (NULL before the first refresh)."""
    return spark.read.parquet(progress_path).agg(F.max("last_change_id")).first()[0]
