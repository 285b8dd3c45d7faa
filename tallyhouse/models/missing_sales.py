"""Impute transaction counts for days on which a store reported no sales.

Each store-day count is modelled as a store factor times a date factor, fitted to preserve the
per-store and per-date totals over the observed store-days (quasi-independence).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    date_from_unix_date,
    expr,
    from_json,
    lit,
    posexplode,
    unix_date,
    when,
)

from tallyhouse.execution import materialize, run_concurrently
from tallyhouse.models.date_factors import fit_date_factors
from tallyhouse.operators.components import label_components
from tallyhouse.operators.lookup import Lookup


def estimate_missing_sales(facts: DataFrame) -> DataFrame:
    """Estimate `expected_transactions` for each store's gap days on which the chain had sales.

    The estimate is null when no path of observed store-days connects the store to the date,
    because their relative scale is then not identifiable.
    """
    store_day_counts = materialize(
        facts.groupBy("store_id", unix_date("business_date").alias("epoch_day")).count()
    )
    # One row per date, so this is safe to collect and broadcast. Days are indexed in date order.
    daily_totals = dict(
        sorted(store_day_counts.groupBy("epoch_day").sum("count").collect())
    )
    epoch_days = _literal_array(np.array(list(daily_totals)), "int")
    days = facts.sparkSession.range(1).select(
        posexplode(epoch_days).alias("day", "epoch_day")
    )
    stores = materialize(
        store_day_counts.join(broadcast(days), "epoch_day")
        .groupBy("store_id")
        .agg(expr("sort_array(collect_list(day)) AS days"), expr("sum(count) AS total"))
    )
    factors, day_components = run_concurrently(
        facts.sparkSession,
        lambda: fit_date_factors(
            stores, np.array(list(daily_totals.values()), dtype=float)
        ),
        lambda: Lookup(label_components(days, "day", _build_day_edges(stores))),
    )

    date_factors = _literal_array(factors, "double")
    store_factors = stores.select(
        "*", _store_factor(date_factors), expr("days[0] AS day")
    )
    gaps = day_components.join(store_factors, ["day"]).selectExpr(
        "store_id",
        "store_factor",
        "component AS store_component",
        "explode(array_except(sequence(day, array_max(days)), days)) AS day",
    )
    expected = col("store_factor") * date_factors[col("day")]
    return day_components.join(gaps, ["day"]).select(
        "store_id",
        date_from_unix_date("epoch_day").alias("business_date"),
        when(expr("component = store_component"), expected).alias(
            "expected_transactions"
        ),
    )


def _build_day_edges(stores: DataFrame) -> DataFrame:
    return stores.selectExpr("days[0] AS first_day", "explode(days) AS day")


def _store_factor(date_factors: Column) -> Column:
    exposure = aggregate("days", lit(0.0), lambda acc, day: acc + date_factors[day])
    return (col("total") / exposure).alias("store_factor")


def _literal_array(values: np.ndarray, element_type: str) -> Column:
    """Build an array literal from JSON, avoiding the JVM call per element that `lit` makes."""
    return from_json(lit(str(values.tolist())), f"array<{element_type}>")
