"""Seven-day revenue forecast per store: baseline revenue times a weekday seasonality factor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    median,
    pmod,
)

from tallyhouse.execution import materialize
from tallyhouse.operators.summary import STORE_DAY_KEYS, aggregate_store_days

# Candidate weights for the chain-wide weekday factors, in equivalent weeks of store history.
_CHAIN_WEIGHTS = (1, 2, 4, 8, 16)


def forecast_week(summary: DataFrame, start_date: date) -> DataFrame:
    """Forecast the seven days beginning on `start_date` using earlier store-day totals.

    The baseline and weekday factors use medians over days with sales, so they are robust to
    outages, missing files and one-off spikes. Stores with little history are shrunk towards the
    chain-wide factors, using the weight with the lowest error on the previous week.
    """
    summary = materialize(summary.filter(col("business_date") < start_date))
    error = expr(
        "sum(abs(CAST(forecast_revenue AS decimal(31,2)) - total_revenue)) AS error"
    )
    backtest = _build_candidate_forecasts(summary, start_date - timedelta(days=7)).join(
        summary, list(STORE_DAY_KEYS)
    )
    best = (
        backtest.groupBy("chain_weight")
        .agg(error)
        .orderBy("error", "chain_weight")
        .first()
    )
    is_best_weight = col("chain_weight") == (
        best.chain_weight if best else _CHAIN_WEIGHTS[0]
    )
    return (
        _build_candidate_forecasts(summary, start_date)
        .filter(is_best_weight)
        .drop("chain_weight")
    )


def _build_candidate_forecasts(summary: DataFrame, start_date: date) -> DataFrame:
    """Build a seven-day forecast for each candidate `chain_weight`."""
    history = summary.filter(col("business_date") < start_date).select(
        "store_id",
        pmod(datediff("business_date", lit(start_date)), 7).alias("weekday"),
        col("total_revenue").cast("double").alias("revenue"),
    )
    store_factors = materialize(
        history.withColumn(
            "level", median("revenue").over(Window.partitionBy("store_id"))
        )
        .groupBy("store_id", "level", "weekday")
        .agg(
            expr("count(*) AS weeks"), expr("try_divide(median(revenue), level) AS own")
        )
    )
    # At most seven rows. Decimal sums are order-independent, and the cap limits outlier stores.
    chain_factors = store_factors.groupBy("weekday").agg(
        expr("double(avg(CAST(least(nvl(own, 1), 3) AS decimal(7,6)))) AS chain")
    )
    store_weight = "nvl(weeks / (weeks + chain_weight), 0)"
    blended_factor = (
        f"{store_weight} * nvl(own, 1) + (1 - {store_weight}) * nvl(chain, 1)"
    )
    return (
        store_factors.select("store_id", "level")
        .distinct()
        .withColumn("weekday", expr("explode(sequence(0, 6))"))
        .join(store_factors.drop("level"), ["store_id", "weekday"], "left")
        .join(broadcast(chain_factors), "weekday", "left")
        .withColumn("chain_weight", explode(lit(list(_CHAIN_WEIGHTS))))
        .select(
            "chain_weight",
            "store_id",
            date_add(lit(start_date), "weekday").alias("business_date"),
            expr(f"level * ({blended_factor}) AS forecast_revenue"),
        )
    )


def backtest_weekly_forecast(facts: DataFrame, start_date: date) -> DataFrame:
    """Return forecast and actual revenue per store-day for the week beginning on `start_date`."""
    summary = aggregate_store_days(facts)
    actuals = summary.filter(
        col("business_date").between(start_date, start_date + timedelta(days=6))
    )
    return (
        forecast_week(summary, start_date)
        .join(actuals, list(STORE_DAY_KEYS), "left")
        .selectExpr(
            *STORE_DAY_KEYS,
            "nvl(total_revenue, 0) AS actual_revenue",
            "forecast_revenue",
        )
    )
