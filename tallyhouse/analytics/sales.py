"""Revenue reports. Window functions run only on per-store daily or product aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    expr,
    lag,
    lead,
    row_number,
    trunc,
)

from tallyhouse.functions.measures import revenue, sales_totals, sum_sales_totals
from tallyhouse.operators.summary import STORE_DAY_KEYS, aggregate_store_days
from tallyhouse.tables import MONEY_TYPE


def store_day_report(facts: DataFrame) -> DataFrame:
    """Report revenue, transactions and units, grouped and ordered by store and business day."""
    return aggregate_store_days(facts).orderBy(*STORE_DAY_KEYS)


def aggregate_period_totals(facts: DataFrame) -> DataFrame:
    """Aggregate sales at the `store_month`, `store`, `month` and `total` levels.

    Facts are pre-aggregated so the cube only expands store-month rows. A cube over empty input has
    no grand total, so a row of zeros is added for that level.
    """
    month = trunc("business_date", "month").alias("month_start")
    store_months = facts.groupBy("store_id", month).agg(*sales_totals())
    zero_totals = store_months.limit(0).agg(*sum_sales_totals())
    level = expr(
        "elt(int(grouping_id()) + 1, 'store_month', 'store', 'month', 'total')"
    )
    return (
        store_months.unionByName(zero_totals, allowMissingColumns=True)
        .cube("store_id", "month_start")
        .agg(level.alias("level"), *sum_sales_totals())
        .filter("total_transactions > 0 OR level = 'total'")
        .select("level", *store_months.columns)
    )


def aggregate_daily_product_sales(facts: DataFrame) -> DataFrame:
    """Report sales totals, distinct store count and price range per SKU and business day."""
    return facts.groupBy("sku", "business_date").agg(
        *sales_totals(),
        count_distinct("store_id").alias("store_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def rank_best_sellers(facts: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` SKUs by revenue for each store, breaking ties by ascending SKU."""
    rank_window = Window.partitionBy("store_id").orderBy(desc("revenue"), "sku")
    return (
        facts.filter("sku != ''")
        .groupBy("store_id", "sku")
        .agg(revenue().alias("revenue"), F.sum("quantity").alias("units"))
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top_n)
        .select("store_id", "product_rank", "sku", "revenue", "units")
    )


def compute_revenue_trend(facts: DataFrame) -> DataFrame:
    """Compute each store's daily revenue from its first sale to its last, filling gaps with zero.

    Each row also includes the rolling seven-day total and the week-over-week change.
    """
    store_window = Window.partitionBy("store_id").orderBy("business_date")
    fill_end_date = coalesce(
        lead("business_date").over(store_window) - 1, "business_date"
    )
    daily_revenue = (
        aggregate_store_days(facts)
        .withColumn("idle_days", datediff(fill_end_date, "business_date"))
        .selectExpr("*", "explode(sequence(0, idle_days)) AS offset")
        .selectExpr(
            "store_id",
            "business_date + offset AS business_date",
            "IF(offset = 0, total_revenue, 0) AS revenue",
        )
    )
    week_total = F.sum("revenue").over(store_window.rowsBetween(-6, 0))
    week_change = col("revenue") - lag("revenue", 7).over(store_window)
    return daily_revenue.withColumns(
        {
            "revenue_7d": week_total.cast(MONEY_TYPE),
            "week_change": week_change.cast(MONEY_TYPE),
        }
    )
