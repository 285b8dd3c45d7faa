"""Sales aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.tables import MONEY_TYPE


def revenue() -> Column:
    """Return the exact sum of price times quantity."""
    return expr(f"CAST(sum(price * quantity) AS {MONEY_TYPE})")


def sales_totals() -> list[Column]:
    """Aggregate revenue, transaction count and units. Expects one row per transaction."""
    return [
        revenue().alias("total_revenue"),
        expr("count(*) AS total_transactions"),
        expr("sum(quantity) AS total_units"),
    ]


def sum_sales_totals() -> list[Column]:
    """Roll up `sales_totals` rows to a coarser grain, returning zeros for empty input."""
    return [
        expr(f"CAST(coalesce(sum(total_revenue), 0) AS {MONEY_TYPE}) AS total_revenue"),
        *sum_counts("total_transactions", "total_units"),
    ]


def sum_counts(*count_columns: str) -> list[Column]:
    """Sum each count column, preserving its name and returning zero for empty input."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns]
