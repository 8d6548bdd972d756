"""Typed access to the retail tables, with a by-name schema check.

The tables are Parquet folders or files named ``<table>.parquet`` below one
directory. Readers select only the columns a job needs so that Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("net_revenue", T.DecimalType(18, 2)),
    T.StructField("ticket", T.DoubleType()),
    T.StructField("margin_pct", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Full image columns of a line, shared by order_lines and order_changes.
LINE_IMAGE_COLUMNS = [
    "order_id", "line_no", "order_date", "year", "month", "category", "store_id",
    "product_id", "net_revenue", "ticket", "margin_pct", "quantity",
]

ORDER_CHANGE_SCHEMA = T.StructType(
    [T.StructField("change_id", T.LongType()),
     T.StructField("line_id", T.LongType()),
     T.StructField("op", T.StringType()),
     T.StructField("changed_at", T.TimestampType())]
    + [f for f in ORDER_LINE_SCHEMA.fields if f.name in LINE_IMAGE_COLUMNS]
)

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


class SchemaMismatch(ValueError):
    """Raised when a table lacks a column or holds it with another type."""


def check_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Check ``df`` against ``expected`` by column name and type.

    Extra columns are allowed and dropped; the result has exactly the expected
    columns in the expected order. Only the schema is inspected, so no data is
    read.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            got = actual[field.name]
            # timestamp_ntz and timestamp both hold instants written in UTC here
            if not (isinstance(field.dataType, T.TimestampType)
                    and isinstance(got, T.TimestampNTZType)):
                problems.append(
                    f"column {field.name} is {got.simpleString()}, "
                    f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in expected.fields])


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed order lines, schema-checked."""
    return check_schema(read_table(spark, base_dir, "order_lines"), ORDER_LINE_SCHEMA)


def order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed of order lines, schema-checked."""
    return check_schema(read_table(spark, base_dir, "order_changes"), ORDER_CHANGE_SCHEMA)


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CSV export files, one row per text line."""
    return check_schema(read_table(spark, base_dir, "export_lines"), EXPORT_LINE_SCHEMA)


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products")


def stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stores")
