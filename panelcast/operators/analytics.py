"""Business views over the panels: shares, growth, top-k and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.rollup import MONEY


def category_revenue_share(panel: DataFrame) -> DataFrame:
    """Each category's share and rank of the year's revenue."""
    yearly = (panel.groupBy("category", "year")
              .agg(F.sum("revenue").cast(T.DecimalType(38, 2)).alias("revenue")))
    w = Window.partitionBy("year")
    total = F.sum("revenue").over(w)
    return yearly.select(
        "category", "year", "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
        F.rank().over(w.orderBy(F.desc("revenue"))).cast("int").alias("rank"))


def yoy_growth(panel: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Revenue against the same month one year before (matched by period, not row)."""
    keys = keys or ["category"]
    prior = panel.select(*keys, F.add_months("period", 12).alias("period"),
                         F.col("revenue").alias("prior_revenue"))
    joined = panel.select(*keys, "period", "revenue").join(prior, keys + ["period"], "left")
    return joined.select(
        *keys, "period", "revenue", "prior_revenue",
        F.when(F.col("prior_revenue") != 0,
               (F.col("revenue").cast("double") / F.col("prior_revenue").cast("double") - 1)
               * 100).alias("yoy_pct"))


def top_k_per_group(df: DataFrame, group: list[str], value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows with strictly larger value) is at most ``k``.

    Ties at rank ``k`` are all kept. Spark plans this as a window with a
    rank-limit filter that keeps only the top rows per group in each task
    before the shuffle, so a large group never has to be held whole.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(value))
    return df.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)


def top_stores_monthly(store_panel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue stores of each month, ties kept, with share."""
    total = store_panel.groupBy("year", "month").agg(F.sum("revenue").alias("_total"))
    top = top_k_per_group(store_panel.select("year", "month", "store_id", "revenue"),
                          ["year", "month"], "revenue", k)
    return (top.join(total, ["year", "month"])
            .select("year", "month", "store_id", "revenue", "rank",
                    F.when(F.col("_total") != 0, F.col("revenue").cast("double")
                           / F.col("_total").cast("double")).alias("share")))


def top_products_per_category(keyed: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue per category and year, with their names."""
    revenue = (keyed.filter(F.col("product_id").isNotNull())
               .groupBy("category", "year", "product_id")
               .agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY).alias("revenue")))
    top = top_k_per_group(revenue, ["category", "year"], "revenue", k)
    names = products.select("product_id", "product_name")
    return (top.join(names, "product_id", "left")
            .select("category", "year", "product_id", "product_name", "revenue", "rank"))


def approx_distinct_orders(keyed: DataFrame) -> DataFrame:
    """Number of distinct order ids per category-month.

    Counted in two steps, each pre-aggregated in its tasks: the distinct ids, then
    their number. The lines shrink to one row per order before the count, and small
    groups are as exact as large ones, which a sketch can't promise.
    """
    keys = ["category", "year", "month"]
    orders = keyed.select(*keys, "order_id").distinct()
    return orders.groupBy(*keys).agg(F.count("order_id").alias("approx_orders"))


def approx_ticket_quantiles(keyed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ticket per category-year.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    cost is one pass and the rank error is at most ``1 / accuracy``.
    """
    vals = keyed.filter(F.col("ticket").isNotNull() & ~F.isnan("ticket"))
    q = F.percentile_approx("ticket", [0.5, 0.9, 0.99], accuracy)
    return (vals.groupBy("category", "year")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("category", "year", "n_values", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_hitters(unique_lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products holding at least ``min_share`` of all lines with a product.

    Counted exactly: a partial count per task and one shuffle of
    (product, count) pairs. The total is summed from those per-product counts
    (a table the size of the catalog, not of the lines) and applied as a
    literal threshold, so the result is exact and well within the tolerance an
    approximate sketch would need.
    """
    lines = unique_lines.filter(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    counts = counts.persist()
    total = counts.agg(F.sum("approx_lines")).first()[0] or 0
    return counts.filter(F.col("approx_lines") >= F.lit(total * min_share))
