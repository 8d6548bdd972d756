"""Reader for sales CSV files, the usual input of the forecasting run.

Each file has a header, and its columns are bound by name. Large files are read in byte ranges
by several tasks. As quoted fields may hold line breaks, a first pass finds out whether each
range begins inside quotes, and how many records come before it. Values are typed by Spark. A
file that lacks a column is rejected whole; a record with surplus fields or a value of the
wrong type is set aside with a reason.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import new_workspace, ship_package, write_table

#: Header name, output column and type.
COLUMNS = [
    ("pedido_id", "order_id", "string"), ("data", "order_date", "date"), ("ano", "year", "int"),
    ("mes", "month", "int"), ("categoria", "category", "string"),
    ("receita_liquida", "net_revenue", "decimal(18,2)"), ("ticket_medio", "ticket", "double"),
    ("margem_pct", "margin_pct", "double"), ("qtd_itens", "quantity", "bigint"),
]
MISSING = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"]
PATTERNS = {
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "int": r"^[+-]?[0-9]+(\.0+)?$", "bigint": r"^[+-]?[0-9]+(\.0+)?$",
    "decimal(18,2)": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$", "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$",
}
#: Bytes of a file that one task reads.
RANGE_BYTES = 64 << 20
_ROWS = 5000


class _Lines:
    """The lines of a file from one offset to the line that ends at or after another."""

    def __init__(self, path: str, start: int = 0, end: int | None = None):
        files, name = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))
        self.file = io.BufferedReader(files.open_input_file(name), 1 << 20)
        self.at, self.end, self.ended = start, end, False
        if start:
            # A range begins after the first line end at or after its offset.
            self.file.seek(start - 1)
            self.at += len(self.file.readline()) - 1

    def __iter__(self) -> Iterator[str]:
        while self.end is None or self.at < self.end:
            line = self.file.readline()
            if not line:
                break
            text = line.decode("utf-8-sig" if self.at == 0 else "utf-8")
            # Single carriage returns end a line too; what they part stays in one range.
            *first, last = re.findall(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", text) or [""]
            yield from first
            self.at += len(line)
            yield last
        self.ended = True


def _scan(path: str, start: int, end: int, quoted: bool) -> tuple[int, bool]:
    """Number of records that begin in a range, and whether it ends inside quotes.

    ``quoted`` says whether the range begins inside quotes; the record there began before it.
    """
    lines, found = _Lines(path, start, end), 0
    if lines.at >= end:
        return 0, quoted
    inside = False
    for row in csv.reader(itertools.chain(['"'] if quoted else [], lines)):
        found += bool(row)
        # The reader asked for more lines to end this record.
        inside = lines.ended
    return found - quoted, inside


def _before(parts: pa.Table) -> pa.Table:
    """From the scans of one file's ranges: how each begins, and the records before it."""
    rows, quoted, record = [], False, 0
    for row in sorted(parts.to_pylist(), key=lambda r: r["start"]):
        rows.append({"path": row["path"], "start": row["start"], "end": row["end"], "quoted": quoted, "record": record})
        found, quoted = (row["found_in"], row["ends_in"]) if quoted else (row["found_out"], row["ends_out"])
        record += found
    return pa.Table.from_pylist(rows, _RANGES)


_RANGES = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("quoted", pa.bool_()),
                     ("record", pa.int64())])


def _records(path: str, start: int, end: int, quoted: bool, record: int) -> Iterator[tuple]:
    """File name, record number, missing column, surplus flag and the fields by name, as text."""
    short, names = path.rpartition("/")[2], [h for h, _, _ in COLUMNS]
    csv.field_size_limit(1 << 30)
    header = next((r for r in csv.reader(_Lines(path)) if r), [])
    missing = next((n for n in names if n not in header), None)
    if missing:
        if start == 0:
            yield short, 0, missing, False, *[None] * len(names)
        return
    places = [header.index(n) for n in names]
    lines = _Lines(path, start)
    if lines.at >= end:
        return
    rows = csv.reader(itertools.chain(['"'] if quoted else [], lines))
    if quoted:
        next(rows, None)
    while lines.at < end:
        row = next(rows, None)
        if row is None:
            return
        if row:
            if record:
                yield (short, record, None, len(row) > len(header),
                       *[row[p] if p < len(row) else None for p in places])
            record += 1


def raw_records(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all files below a folder, with their fields as text."""
    ship_package(spark)
    fields = ["file_name", "record", "missing_column", "surplus", *(h for h, _, _ in COLUMNS)]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.bool_(), *[pa.string()] * len(COLUMNS)]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for ranges in batches for r in ranges.to_pylist() for row in _records(**r))
        while some := list(itertools.islice(rows, _ROWS)):
            yield batch(some)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)
        for ranges in batches:
            for r in ranges.to_pylist():
                (found_out, ends_out), (found_in, ends_in) = (_scan(**r, quoted=q) for q in (False, True))
                yield pa.RecordBatch.from_pylist([r | {"found_out": found_out, "ends_out": ends_out,
                                                       "found_in": found_in, "ends_in": ends_in}])

    # Only the files' names and sizes are read here, not their contents.
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "length", F.explode(starts).alias("start")).select(
        "path", "length", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    whole = ranges.where(F.col("length") <= range_bytes).select(
        "path", "start", "end", F.lit(False).alias("quoted"), F.lit(0).cast("long").alias("record"))
    parts = ranges.where(F.col("length") > range_bytes).select("path", "start", "end")
    n_parts = parts.count()
    if n_parts:
        scanned = parts.repartition(n_parts).mapInArrow(
            scan, "path string, start long, end long, found_out long, ends_out boolean, found_in long, ends_in boolean")
        # A row per range of a file, so even a file of a terabyte has few.
        whole = whole.union(scanned.groupBy("path").applyInArrow(
            _before, "path string, start long, end long, quoted boolean, record long"))
        whole = write_table(whole, new_workspace(spark, "csv-ranges"))
    return whole.repartition(max(1, whole.count())).mapInArrow(
        read, "file_name string, record long, missing_column string, surplus boolean, "
        + ", ".join(f"{h} string" for h, _, _ in COLUMNS))


def _typed(text: Column, kind: str) -> Column:
    """The typed value of a text; null if it isn't valid."""
    if kind == "string":
        return text
    plain = F.regexp_replace(text, r"\.0+$", "") if kind in ("int", "bigint") else text
    return F.when(text.rlike(PATTERNS[kind]), plain.try_cast(kind))


def typed_records(raw: DataFrame) -> DataFrame:
    """Records with their typed values, and the reason if one is to be set aside."""
    # Step by step, so that each value is checked and parsed once per record.
    texts = F.transform(F.array(*[F.col(header) for header, _, _ in COLUMNS]), lambda v: F.when(~v.isin(MISSING), v))
    data = raw.withColumn("texts", texts)
    data = data.withColumns({name: _typed(F.col("texts")[i], kind) for i, (_, name, kind) in enumerate(COLUMNS)})
    reasons = [F.when(F.col("surplus"), F.lit("surplus fields")),
               *[F.when(F.col("texts")[i].isNotNull() & F.col(name).isNull(), F.lit(f"invalid {name}"))
                 for i, (_, name, _) in enumerate(COLUMNS)]]
    return data.withColumn("reason", F.coalesce(*reasons)).drop("texts")


def ingest(spark: SparkSession, folder: str, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the files below ``folder`` into typed order rows, written below ``root``.

    Writes ``orders`` (returned), ``set_aside`` (file, record number, reason and the
    fields as text) and ``rejected_files`` (file and missing column).
    """
    fields, names = [header for header, _, _ in COLUMNS], [name for _, name, _ in COLUMNS]
    # Only records that are set aside keep their fields as text.
    data = write_table(typed_records(raw_records(spark, folder, range_bytes)).select(
        "file_name", "record", "missing_column", "reason", *names,
        *[F.when(F.col("reason").isNotNull(), F.col(header)).alias(header) for header in fields]), f"{root}/records")
    write_table(data.where(F.col("missing_column").isNotNull()).select("file_name", "missing_column"),
                f"{root}/rejected_files")
    found = data.where(F.col("missing_column").isNull())
    write_table(found.where(F.col("reason").isNotNull()).select("file_name", "record", *fields, "reason"),
                f"{root}/set_aside")
    return write_table(found.where(F.col("reason").isNull()).select(*names), f"{root}/orders")
