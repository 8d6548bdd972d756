"""Jobs over the landed order lines: cleaning, data quality and business views.

Each public function takes a Spark session and the folder holding the order
tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.labels import category_key, nan_to_null
from panelcast.operators import analytics, dedup, quality, rollup
from panelcast.operators import features as feat
from panelcast.operators.dedup import distinct_lines
from panelcast.plans.forecasting import CUTOFF, category_panel, materialize
from panelcast.functions.metrics import error_metrics
from panelcast.session import new_workspace, write_table
from panelcast.sources import tables


def _lines(spark, base_dir):
    return tables.order_lines(spark, base_dir)


# -- cleaning ----------------------------------------------------------------

def order_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source line once, with the number of copies that landed."""
    return materialize(spark, "order_dedup", lines=dedup.order_dedup(_lines(spark, base_dir)))["lines"]


def clean_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated lines into (clean, quarantine).

    Clean lines carry the normalised category key and NULL instead of NaN in
    ticket and margin. A line is quarantined when its key is null or empty
    (reason ``missing_category``) or its month is outside 1..12
    (``bad_month``).
    """
    unique = distinct_lines(lines)
    key = category_key(F.col("category"))
    reason = (F.when(key.isNull(), "missing_category")
              .when(~F.col("month").between(1, 12), "bad_month"))
    tagged = unique.withColumn("_reason", reason).withColumn("_key", key)
    clean = (tagged.filter(F.col("_reason").isNull())
             .withColumn("category", F.col("_key"))
             .withColumn("ticket", nan_to_null(F.col("ticket")))
             .withColumn("margin_pct", nan_to_null(F.col("margin_pct")))
             .select(*tables.ORDER_LINE_SCHEMA.fieldNames()))
    quarantine = tagged.filter(F.col("_reason").isNotNull()).select(
        "line_id", F.col("_reason").alias("reason"))
    return clean, quarantine


def clean_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema-checked, deduplicated, normalised lines; unusable lines set aside."""
    lines = tables.order_lines(spark, base_dir)   # checks names and types first
    root = new_workspace(spark, "clean_order_lines")
    unique = write_table(distinct_lines(lines), f"{root}/unique")
    clean, quarantine = clean_lines(unique)
    write_table(quarantine, f"{root}/quarantine")
    return write_table(clean, f"{root}/clean")


# -- panels --------------------------------------------------------------------

def store_month_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.store_month_panel(_lines(spark, base_dir))


def product_month_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.product_month_panel(_lines(spark, base_dir))


def brand_month_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.brand_month_panel(_lines(spark, base_dir), tables.products(spark, base_dir))


def channel_month_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.channel_month_panel(_lines(spark, base_dir), tables.stores(spark, base_dir))


def quarterly_category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.quarterly_rollup(category_panel(spark, base_dir))


# -- quality -------------------------------------------------------------------

def category_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.category_labels(_lines(spark, base_dir))


def category_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category key's MD5 code and how many keys share that code."""
    from pyspark.sql import Window
    from panelcast.functions.codes import series_code
    labels = _lines(spark, base_dir).select("category").distinct()
    keys = (labels.select(category_key(F.col("category")).alias("category"))
            .filter(F.col("category").isNotNull()).distinct())
    coded = keys.withColumn("category_code", series_code(F.col("category")))
    return coded.withColumn("n_sharing", F.count(F.lit(1)).over(
        Window.partitionBy("category_code")).cast("int"))


def order_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.order_quality_summary(_lines(spark, base_dir), tables.products(spark, base_dir))


def booking_month_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.booking_month_mismatch(_lines(spark, base_dir))


def orphan_product_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_product_lines(_lines(spark, base_dir), tables.products(spark, base_dir))


def change_feed_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.change_feed_audit(tables.order_changes(spark, base_dir), _lines(spark, base_dir))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_arrival_profile(_lines(spark, base_dir))


def _keyed(spark, base_dir, extra=None):
    return rollup.keyed_lines(_lines(spark, base_dir), extra)


def refund_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.refund_summary(_keyed(spark, base_dir))


# -- business views ----------------------------------------------------------

def category_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.category_revenue_share(category_panel(spark, base_dir))


def yoy_category_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.yoy_growth(category_panel(spark, base_dir))


def top_stores_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_stores_monthly(rollup.store_month_panel(_lines(spark, base_dir)))


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    keyed = _keyed(spark, base_dir, ["product_id"])
    return analytics.top_products_per_category(keyed, tables.products(spark, base_dir))


def approx_distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_distinct_orders(_keyed(spark, base_dir))


def approx_ticket_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_ticket_quantiles(_keyed(spark, base_dir))


def heavy_hitter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    unique = distinct_lines(_lines(spark, base_dir), ["product_id"])
    return analytics.heavy_hitters(unique)


def seasonal_naive_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same month last year as the forecast, scored per category on test months."""
    panel = category_panel(spark, base_dir)
    prior = panel.select("category", F.add_months("period", 12).alias("period"),
                         F.col("revenue").alias("predicted"))
    test = (panel.filter(F.col("period") >= F.lit(CUTOFF))
            .select("category", "period", F.col("revenue").alias("actual"))
            .join(prior, ["category", "period"]))
    return error_metrics(test, ["category"], with_r2=False)
