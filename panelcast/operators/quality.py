"""Data-quality reports over the landed order lines and the change feed.

Each report is one or two aggregations; where lines are compared with a
catalog (products) or with the landed lines, the comparison is a left or
anti equi-join that adaptive execution broadcasts when the other side is
small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.labels import category_key, clean_form, strip_edges
from panelcast.operators.dedup import distinct_lines
from panelcast.operators.rollup import MONEY


def category_labels(lines: DataFrame) -> DataFrame:
    """Every raw category spelling, its series key, its line count and whether
    it is the clean spelling of its key (NFC, trimmed, and the most frequent
    raw value of the key; ties to the smallest by code point)."""
    unique = distinct_lines(lines, ["category"])
    counts = (unique.groupBy(F.col("category").alias("raw_category"))
              .agg(F.count(F.lit(1)).alias("n_lines"))
              .withColumn("category_key", category_key(F.col("raw_category"))))
    w = Window.partitionBy("category_key").orderBy(F.desc("n_lines"), F.asc("raw_category"))
    top = F.row_number().over(w) == 1
    return counts.select(
        "raw_category", "category_key", "n_lines",
        (F.col("category_key").isNotNull()
         & (F.col("raw_category") == clean_form(F.col("raw_category"))) & top)
        .alias("is_clean"))


def booking_month_mismatch(lines: DataFrame) -> DataFrame:
    """Lines whose booking year/month disagree with the calendar month of order_date."""
    unique = distinct_lines(lines, ["order_id", "order_date", "year", "month"])
    apart = (F.col("year") * 12 + F.col("month")
             - (F.year("order_date") * 12 + F.month("order_date")))
    return (unique.filter(F.col("order_date").isNotNull() & (apart != 0))
            .select("line_id", "order_id", "order_date", "year", "month",
                    apart.cast("int").alias("months_apart")))


def orphan_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id missing from the catalog: lines, revenue and date span."""
    unique = distinct_lines(lines, ["product_id", "net_revenue", "order_date"])
    by_product = (unique.filter(F.col("product_id").isNotNull()).groupBy("product_id")
                  .agg(F.count(F.lit(1)).alias("n_lines"),
                       F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
                       F.min("order_date").alias("first_order_date"),
                       F.max("order_date").alias("last_order_date")))
    return by_product.join(products.select("product_id"), "product_id", "left_anti")


def _rows_not_in(lines: DataFrame, column: str, catalog: DataFrame, check_name: str) -> DataFrame:
    """Number of rows whose value of ``column`` the catalog lacks; nulls don't count.

    Rows are counted by value first, so the join sees each value once.
    """
    counts = lines.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(catalog.select(column), column, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"))
            .select(F.lit(check_name).alias("check_name"), "n_rows"))


def order_quality_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One count per defect kind over all rows (repeats included); 0 for an empty table."""
    late = (F.col("loaded_at").cast("long")
            > (F.unix_date("order_date").cast("long") + 20) * 86400)
    cat = F.col("category")
    defects = {
        "null_order_id": F.col("order_id").isNull(),
        "null_order_date": F.col("order_date").isNull(),
        "null_category": cat.isNull() | (strip_edges(cat) == ""),
        "null_net_revenue": F.col("net_revenue").isNull(),
        "refund_rows": F.col("net_revenue") < 0,
        "nan_or_null_ticket": F.col("ticket").isNull() | F.isnan("ticket"),
        "nan_or_null_margin": F.col("margin_pct").isNull() | F.isnan("margin_pct"),
        "null_quantity": F.col("quantity").isNull(),
        "null_product_id": F.col("product_id").isNull(),
        "period_mismatch": ((F.year("order_date") != F.col("year"))
                            | (F.month("order_date") != F.col("month"))),
        "late_rows": late,
    }
    stats = lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count(F.lit(1)) - F.countDistinct("line_id")).alias("repeated_rows"),
        *[F.count_if(defect).alias(name) for name, defect in defects.items()])
    items = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("n_rows"))
                      for c in stats.columns])
    return (stats.select(F.inline(items))
            .union(_rows_not_in(lines, "product_id", products, "unknown_product_id"))
            .union(_rows_not_in(lines, "category", products, "noncanonical_category")))


def change_feed_audit(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per operation: events, duplicate deliveries, late arrivals, timestamp ties
    and updates or deletes on lines that never existed."""
    deliveries = (changes.groupBy("change_id")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.first("line_id").alias("line_id"), F.first("op").alias("op"),
                       F.first("changed_at").alias("changed_at")))
    w_line = Window.partitionBy("line_id").orderBy("change_id")
    earlier_max = F.max("changed_at").over(w_line.rowsBetween(Window.unboundedPreceding, -1))
    first_insert = F.min(F.when(F.col("op") == "I", F.col("change_id"))).over(
        Window.partitionBy("line_id"))
    tie_count = F.count(F.lit(1)).over(Window.partitionBy("line_id", "changed_at"))
    per_event = deliveries.select(
        "change_id", "line_id", "op", "copies",
        (earlier_max > F.col("changed_at")).alias("late"),
        (tie_count > 1).alias("tied"),
        first_insert.alias("first_insert"))
    landed = lines.select("line_id").distinct().withColumn("_landed", F.lit(True))
    flagged = per_event.join(landed, "line_id", "left")
    unknown = (F.col("op").isin("U", "D") & F.col("_landed").isNull()
               & (F.col("first_insert").isNull()
                  | (F.col("first_insert") > F.col("change_id"))))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (flagged.groupBy("op")
            .agg(F.sum("copies").cast("long").alias("n_events"),
                 F.sum(F.col("copies") - 1).cast("long").alias("duplicate_deliveries"),
                 n(F.col("late")).alias("late_arrivals"),
                 n(F.col("tied")).alias("tied_events"),
                 n(unknown).alias("unknown_lines")))


def delay_days():
    """Whole days from order_date (midnight UTC) to loaded_at, rounded down."""
    return F.floor(F.col("loaded_at").cast("double") / 86400 - F.unix_date("order_date"))


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Per booking month: lines, worst delay, share over 7 and 30 days."""
    unique = distinct_lines(lines, ["order_date", "loaded_at", "year", "month", "net_revenue"])
    d = unique.filter(F.col("order_date").isNotNull()).withColumn("delay", delay_days())
    return (d.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.max("delay").cast("int").alias("max_delay_days"),
                 F.avg(F.when(F.col("delay") > 7, 1.0).otherwise(0.0)).alias("share_over_7"),
                 F.avg(F.when(F.col("delay") > 30, 1.0).otherwise(0.0)).alias("share_over_30"),
                 F.coalesce(F.sum(F.when(F.col("delay") > 30, F.col("net_revenue"))), F.lit(0))
                 .cast(MONEY).alias("revenue_over_30")))


def refund_summary(keyed: DataFrame) -> DataFrame:
    """Refund lines, revenue, units and share of gross revenue per category-month.

    ``keyed`` holds one row per line with the normalised category key.
    """
    refund = F.col("net_revenue") < 0
    return (keyed.groupBy("category", "year", "month")
            .agg(F.sum(F.when(refund, 1).otherwise(0)).cast("long").alias("refund_lines"),
                 F.sum(F.when(refund, F.col("net_revenue"))).cast(MONEY).alias("refund_revenue"),
                 F.coalesce(F.sum(F.when(refund, F.col("quantity"))), F.lit(0))
                 .cast("long").alias("refund_qty"),
                 F.sum(F.when(F.col("net_revenue") > 0, F.col("net_revenue"))).alias("gross"))
            .filter(F.col("refund_lines") > 0)
            .select("category", "year", "month", "refund_lines", "refund_revenue", "refund_qty",
                    F.when(F.coalesce(F.col("gross"), F.lit(0)) != 0,
                           -F.col("refund_revenue").cast("double") / F.col("gross").cast("double"))
                    .alias("refund_share")))
