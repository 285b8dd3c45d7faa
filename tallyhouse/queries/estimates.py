"""Queries that fit a model to the sales facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.forecast import backtest_weekly_forecast
from tallyhouse.models.missing_sales import estimate_missing_sales
from tallyhouse.models.prices import predict_holdout_prices, estimate_unpriced_revenue
from tallyhouse.models.segments import segment_stores
from tallyhouse.sources.snapshot import read_table, read_tables
from tallyhouse.tables import FACTS, QUARANTINE

# By default, train on the feed's first six weeks and hold out the later days.
DEFAULT_CUTOFF = date(2026, 2, 12)


def expected_price_model(
    spark: SparkSession, snapshot: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a model of expected price by product and store, and predict prices from `cutoff` on."""
    return predict_holdout_prices(read_table(spark, snapshot, FACTS), cutoff)


def unpriced_sales_value(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the revenue of sales that were quarantined for an unparseable price."""
    return estimate_unpriced_revenue(*read_tables(spark, snapshot, QUARANTINE, FACTS))


def store_revenue_forecast(
    spark: SparkSession, snapshot: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each store's forecast and actual daily revenue for the week starting at `cutoff`."""
    return backtest_weekly_forecast(read_table(spark, snapshot, FACTS), cutoff)


def missing_sales_estimate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate how many transactions are missing on days when a store sent no data."""
    return estimate_missing_sales(read_table(spark, snapshot, FACTS))


def store_segments(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster the stores by their hourly sales profile, for peer comparison."""
    return segment_stores(read_table(spark, snapshot, FACTS))
