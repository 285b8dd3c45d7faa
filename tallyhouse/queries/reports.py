"""Reports and audits over the warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import audits, products, sales, timeliness
from tallyhouse.analytics.reconciliation import count_quarantine_reasons
from tallyhouse.plans import views
from tallyhouse.sources.snapshot import read_table, read_tables
from tallyhouse.tables import (
    FACTS,
    LANDING_ARCHIVE,
    LEDGER,
    QUARANTINE,
    RUN_LOG,
    STAGING,
)


def store_daily_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report revenue, transactions and units per store and day, as `vw_store_daily_summary`."""
    return views.STORE_DAILY_SUMMARY.define(partial(read_table, spark, snapshot))


def reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report reconciliation totals for all raw lines (`vw_reconciliation`)."""
    return views.RECONCILIATION.define(partial(read_table, spark, snapshot))


def file_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the logged counts of every load attempt (`vw_file_reconciliation`)."""
    return views.FILE_RECONCILIATION.define(partial(read_table, spark, snapshot))


def error_reason_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count quarantined lines by error reason."""
    return count_quarantine_reasons(read_table(spark, snapshot, QUARANTINE))


def warehouse_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cross-check the ledger, run log, quarantine and fact tables for every file."""
    return audits.audit_file_consistency(
        *read_tables(spark, snapshot, LEDGER, RUN_LOG, QUARANTINE, FACTS)
    )


def fact_lineage_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find fact rows that no longer match their source file, and loaded lines with no fact row."""
    return audits.audit_lineage(*read_tables(spark, snapshot, FACTS, STAGING, LEDGER))


def daily_file_calendar(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report whether each day's file is loaded, stuck, pending or missing."""
    return timeliness.build_file_calendar(
        *read_tables(spark, snapshot, LEDGER, LANDING_ARCHIVE, FACTS)
    )


def arrival_completeness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each day's cumulative sales across later loads, to assess when it is complete."""
    return timeliness.compute_arrival_curves(read_table(spark, snapshot, FACTS))


def approx_load_delay(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the latency from sale to warehouse load for each store."""
    return timeliness.estimate_load_latency(read_table(spark, snapshot, FACTS))


def store_feed_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find date ranges in which a store reported no sales."""
    return timeliness.find_sales_gaps(read_table(spark, snapshot, FACTS))


def sales_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Roll up sales to store-month, store, month and chain totals for period close."""
    return sales.aggregate_period_totals(read_table(spark, snapshot, FACTS))


def product_daily_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report revenue, units, selling stores and price range per product and day."""
    return sales.aggregate_daily_product_sales(read_table(spark, snapshot, FACTS))


def top_products_per_store(
    spark: SparkSession, snapshot: str, per_store: int = 5
) -> DataFrame:
    """List each store's best-selling products by revenue."""
    return sales.rank_best_sellers(read_table(spark, snapshot, FACTS), per_store)


def store_revenue_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each store's daily revenue, rolling seven-day total and week-over-week change."""
    return sales.compute_revenue_trend(read_table(spark, snapshot, FACTS))


def sku_catalog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a product catalog from sales, with each SKU's current name."""
    return products.build_product_catalog(read_table(spark, snapshot, FACTS))


def product_alias_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group the SKUs of each renamed and recoded product to report its combined revenue."""
    return products.group_sku_aliases(read_table(spark, snapshot, FACTS))


def price_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find sales whose price passes validation but is an outlier for the product."""
    return products.find_price_outliers(read_table(spark, snapshot, FACTS))


def approx_price_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate price quantiles per product as a basis for validation thresholds."""
    return products.estimate_price_percentiles(read_table(spark, snapshot, FACTS))


def price_elasticity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate each product's price elasticity from the quantity and price of its sales."""
    return products.estimate_price_elasticities(read_table(spark, snapshot, FACTS))
