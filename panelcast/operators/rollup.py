"""Monthly rollups of order lines into panels of series.

A panel has one row per series key and booking month. The booking month comes
from the ``year`` and ``month`` columns, never from ``order_date``. Measures:

* ``revenue``: sum of ``net_revenue`` (decimal, exact), 0 when all are null;
* ``n_orders``: lines with a non-null ``order_id`` (lines, not distinct orders);
* ``avg_ticket``, ``avg_margin``: unweighted means skipping null and NaN;
* ``total_qty``: sum of ``quantity``, 0 when all are null.

Refunds count with their negative values. Each rollup is a partial hash
aggregate in every input task followed by one small shuffle, so its cost is
one pass over the lines however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.calendar import period_key
from panelcast.functions.labels import category_key, nan_to_null
from panelcast.operators.dedup import distinct_lines

MONEY = T.DecimalType(28, 2)
MEASURE_INPUTS = ["order_id", "net_revenue", "ticket", "margin_pct", "quantity"]


def panel_measures() -> list[Column]:
    """The five panel aggregates over (deduplicated) order lines."""
    return [
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count("order_id").alias("n_orders"),
        F.avg(nan_to_null(F.col("ticket"))).alias("avg_ticket"),
        F.avg(nan_to_null(F.col("margin_pct"))).alias("avg_margin"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_qty"),
    ]


PANEL_MEASURES = ["revenue", "n_orders", "avg_ticket", "avg_margin", "total_qty"]


def monthly_rollup(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Roll lines up to one row per ``keys`` and booking month, with ``period``.

    ``lines`` must already hold one row per line and the key columns.
    """
    return (lines.groupBy(*keys, "year", "month")
            .agg(*panel_measures())
            .select(*keys, "year", "month",
                    period_key(F.col("year"), F.col("month")).alias("period"),
                    *PANEL_MEASURES))


def keyed_lines(lines: DataFrame, extra: list[str] | None = None,
                unique: bool = False) -> DataFrame:
    """Deduplicated lines with the normalised ``category`` key; null keys dropped.

    Pass ``unique=True`` when ``lines`` already holds one row per line (a merge
    result) to skip the deduplication shuffle.
    """
    cols = ["line_id", "category", "year", "month"] + MEASURE_INPUTS + (extra or [])
    unique = lines.select(*cols) if unique else distinct_lines(lines, cols)
    return (unique.withColumn("category", category_key(F.col("category")))
            .filter(F.col("category").isNotNull()))


def _partial_sums(lines: DataFrame, key: str) -> DataFrame:
    """Sums and counts per ``key`` and booking month, which can be added up further."""
    means = {"avg_ticket": nan_to_null(F.col("ticket")), "avg_margin": nan_to_null(F.col("margin_pct"))}
    return lines.groupBy(key, "year", "month").agg(
        F.sum("net_revenue").alias("revenue"), F.count("order_id").alias("n_orders"),
        F.sum("quantity").alias("total_qty"),
        *[F.sum(x).alias(f"{m}_sum") for m, x in means.items()],
        *[F.count(x).alias(f"{m}_n") for m, x in means.items()])


def _panel_of_sums(sums: DataFrame, key: str) -> DataFrame:
    """The panel of ``key`` from partial sums of a finer key."""
    return (sums.groupBy(key, "year", "month").agg(
                F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
                F.sum("n_orders").alias("n_orders"),
                *[F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(m)
                  for m in ("avg_ticket", "avg_margin")],
                F.coalesce(F.sum("total_qty"), F.lit(0)).cast("long").alias("total_qty"))
            .select(key, "year", "month",
                    period_key(F.col("year"), F.col("month")).alias("period"), *PANEL_MEASURES))


def monthly_panel(lines: DataFrame, unique: bool = False) -> DataFrame:
    """Category panel: one row per normalised category and booking month.

    Lines are first summed by their label as typed, so that only the few distinct
    labels are normalised, and then added up by category.
    """
    if not unique:
        lines = distinct_lines(lines, ["category", "year", "month"] + MEASURE_INPUTS)
    by_label = _partial_sums(lines, "category").withColumn("category", category_key(F.col("category")))
    return _panel_of_sums(by_label.filter(F.col("category").isNotNull()), "category")


def store_month_panel(lines: DataFrame) -> DataFrame:
    """Store panel; the category is ignored, so lines without one still count."""
    unique = distinct_lines(lines, ["store_id", "year", "month"] + MEASURE_INPUTS)
    return monthly_rollup(unique, ["store_id"])


def product_month_panel(lines: DataFrame) -> DataFrame:
    """Product panel; lines without a product are dropped, unknown ids kept."""
    unique = distinct_lines(lines, ["product_id", "year", "month"] + MEASURE_INPUTS)
    return monthly_rollup(unique.filter(F.col("product_id").isNotNull()), ["product_id"])


def brand_month_panel(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Brand panel: lines take their product's brand; unknown products drop out.

    Lines are summed by product before the catalog join, so a best-seller is
    one row per month there and no task gets all of its lines.
    """
    unique = distinct_lines(lines, ["product_id", "year", "month"] + MEASURE_INPUTS)
    by_product = _partial_sums(unique.filter(F.col("product_id").isNotNull()), "product_id")
    return _panel_of_sums(by_product.join(products.select("product_id", "brand"), "product_id"), "brand")


def channel_month_panel(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, lines, stores and units per channel, region and booking month."""
    unique = distinct_lines(lines, ["store_id", "year", "month", "net_revenue", "quantity"])
    # Pre-aggregate per store and month before the join: the join then sees
    # one row per store-month instead of one per line.
    per_store = (unique.groupBy("store_id", "year", "month")
                 .agg(F.sum("net_revenue").alias("revenue"),
                      F.count(F.lit(1)).alias("n_lines"),
                      F.sum("quantity").alias("qty")))
    joined = per_store.join(stores.select("store_id", "channel", "region"), "store_id")
    return (joined.groupBy("channel", "region", "year", "month")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.sum("n_lines").cast("long").alias("n_lines"),
                 F.countDistinct("store_id").alias("n_stores"),
                 F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("total_qty")))


def quarterly_rollup(panel: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Roll a monthly panel up to quarters: sums of revenue, orders and units."""
    keys = keys or ["category"]
    q = (F.floor((F.col("month") - 1) / 3) + 1).cast("int")
    return (panel.withColumn("quarter", q)
            .groupBy(*keys, "year", "quarter")
            .agg(F.sum("revenue").cast(T.DecimalType(38, 2)).alias("revenue"),
                 F.sum("n_orders").cast("long").alias("n_orders"),
                 F.sum("total_qty").cast("long").alias("total_qty"),
                 F.count(F.lit(1)).cast("int").alias("n_months")))
