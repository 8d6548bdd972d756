"""Apply the order change feed as a stream to the order-line state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators import state_table
from panelcast.sources.tables import ORDER_CHANGE_SCHEMA


def change_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Change events arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(ORDER_CHANGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def start_upsert_stream(spark: SparkSession, source_dir: str, state_path: str,
                        checkpoint: str, max_files: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of change events into the state table.

    The merge keeps, per line, the event with the greatest (changed_at,
    change_id) and ignores older ones, so a batch replayed after a restart,
    a duplicate delivery or an event overtaken by a newer one leaves the
    table unchanged.
    """
    def apply(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        state_table.merge(spark, state_path, batch)
        batch.unpersist()

    writer = (change_stream(spark, source_dir, max_files).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
