"""Long runs as a list of finished stages, so that a stopped run goes on where it ended."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import read_if_there, write_table


class Stages:
    """Tables below one folder, and a list of those that were written in full.

    The list is a table itself, to which each stage appends a single row when it has ended.
    A stage that was stopped half-way isn't in it and is built again, in a new folder. The
    folder must be on storage that all executors share.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def finished(self) -> dict[str, str]:
        """Each finished stage and the path of its table."""
        listed = read_if_there(self.spark, f"{self.folder}/finished")
        return {} if listed is None else {r.stage: r.path for r in listed.orderBy("path").collect()}

    def result(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table of a stage, built only if it isn't finished yet."""
        path = self.finished().get(stage)
        table = None if path is None else read_if_there(self.spark, path)
        if table is None:
            path = f"{self.folder}/{stage}-{uuid.uuid4().hex[:12]}"
            table = write_table(build(), path)
            self.spark.createDataFrame([(stage, path)], "stage string, path string").coalesce(1).write.mode(
                "append").parquet(f"{self.folder}/finished")
        return table


def fingerprint(df: DataFrame, *more: object) -> str:
    """A short digest of a table's rows in any order, and of further values."""
    total = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((tuple(map(str, total)), df.columns, more)).encode()).hexdigest()[:24]
