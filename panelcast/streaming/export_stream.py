"""Ingest export files as they arrive, with the batch ingest's typing rules.

Each micro-batch holds whole export files (the unit in which they land).
Its accepted rows, quarantined lines and rejected files are written into a
partition named by the batch id with dynamic partition overwrite, so a batch
replayed after a restart replaces its own output and no row is added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources import exports
from panelcast.sources.tables import EXPORT_LINE_SCHEMA


def start_export_stream(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                        max_files: int | None = None) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        classified = exports.classify_lines(batch).persist()
        outputs = {
            "orders": exports.accepted_rows(classified),
            "quarantine": exports.quarantined_lines(classified),
            "rejected_files": exports.rejected_files(exports.file_headers(batch)),
        }
        for name, df in outputs.items():
            (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out_root}/{name}"))
        classified.unpersist()
        batch.unpersist()

    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (reader.parquet(source_dir).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def accepted(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/orders").select(*exports.ACCEPTED_COLUMNS)
