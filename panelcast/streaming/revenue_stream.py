"""On-time revenue per category-month from the stream of landed order lines.

A line is on time when it lands (``loaded_at``) before the first instant of
the month after its booking month plus an allowance (30 days). Late lines
go to a side table. Lines are deduplicated on ``line_id``: copies carry the same
``loaded_at``, so each batch is held against the lines that earlier batches counted
from the same span of time. No line is dropped for arriving out of order. Every batch
adds its partial sums, in a partition named by the batch, so a batch repeated after a
stop replaces its own sums. The partial sums
also carry the latest ``loaded_at``, the arrival clock: a month is final once the
clock has passed its deadline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.labels import category_key
from panelcast.session import read_if_there
from panelcast.sources.tables import ORDER_LINE_SCHEMA

KEY = ["category", "year", "month"]


def deadline(allowance_days: int = 30):
    """First instant (UTC) of the month after the booking month, plus the allowance."""
    nxt = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    return F.timestamp_seconds((F.unix_date(nxt).cast("long") + allowance_days) * 86400)


def _replace(df: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch's rows in place of those that an earlier attempt left."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _uncounted(lines: DataFrame, batch_id: int, counted_path: str) -> DataFrame:
    """One row for each line of the batch that no earlier batch has counted."""
    distinct = lines.dropDuplicates(["line_id"])
    counted = read_if_there(lines.sparkSession, counted_path, "line_id long, loaded_at timestamp, batch_id long")
    if counted is None:
        return distinct
    # The span comes from the batch as it landed, so that copies are removed only once, below.
    first, last = lines.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    earlier = counted.where((F.col("batch_id") < batch_id) & F.col("loaded_at").between(F.lit(first), F.lit(last)))
    return distinct.join(earlier.select("line_id"), "line_id", "left_anti")


def add_batch(lines: DataFrame, batch_id: int, sums_path: str, late_path: str,
              allowance_days: int = 30) -> None:
    """Add the partial sums and the late lines of one batch; copies of a line count once.

    The ids of the counted lines are kept beside the sums.
    """
    counted_path = f"{sums_path.rstrip('/')}-lines"
    lines = _uncounted(lines, batch_id, counted_path).persist()
    on_time = F.col("loaded_at") < deadline(allowance_days)
    sums = lines.groupBy(*KEY).agg(
        F.sum(F.when(on_time, F.col("net_revenue"))).alias("revenue"),
        F.count(F.when(on_time, True)).alias("n_lines"), F.max("loaded_at").alias("clock"))
    _replace(sums, batch_id, sums_path)
    late = lines.filter(~on_time).withColumn("category", category_key(F.col("category")))
    _replace(late.filter(F.col("category").isNotNull()), batch_id, late_path)
    _replace(lines.select("line_id", "loaded_at"), batch_id, counted_path)
    lines.unpersist()


def start_revenue_stream(spark: SparkSession, source_dir: str, sums_path: str,
                         late_path: str, checkpoint: str, allowance_days: int = 30,
                         max_files: int | None = None) -> StreamingQuery:
    """Process the lines that have landed, in any order, then stop."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.parquet(source_dir).select("line_id", *KEY, "net_revenue", "loaded_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, sums_path, late_path, allowance_days)

    return (lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def totals(spark: SparkSession, sums_path: str, allowance_days: int = 30,
           ended: bool = False) -> DataFrame:
    """Totals of the months that are final: all of them once the feed has ended."""
    sums = spark.read.parquet(sums_path)
    if not ended:
        clock = sums.agg(F.max("clock").alias("now"))
        sums = sums.join(F.broadcast(clock), deadline(allowance_days) <= F.col("now"))
    return (sums.withColumn("category", category_key(F.col("category")))
            .filter(F.col("category").isNotNull()).groupBy(*KEY)
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                 F.sum("n_lines").alias("n_lines"))
            .filter("n_lines > 0"))
