"""Product and pricing analytics. Sales without a SKU are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, when

from tallyhouse.execution import materialize
from tallyhouse.functions.measures import revenue
from tallyhouse.operators.components import (
    label_components,
    build_shared_value_edges,
    with_component_totals,
)
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.medians import compute_lower_medians
from tallyhouse.tables import MONEY_TYPE

# The reciprocal of the rank error of the price quantiles.
_QUANTILE_ACCURACY = 1_000


def build_product_catalog(facts: DataFrame) -> DataFrame:
    """List each SKU with its latest name, distinct name count, and first and last sale dates."""
    name_stats = (
        _filter_nonempty_sku(facts)
        .groupBy("sku", "sku_name")
        .agg(
            F.max("sold_at").alias("last_sold"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            count("*").alias("transactions"),
        )
    )
    return name_stats.groupBy("sku").agg(
        expr("min(struct(-unix_micros(last_sold), sku_name)).sku_name AS current_name"),
        count("*").alias("name_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("transactions").alias("transactions"),
    )


def group_sku_aliases(facts: DataFrame) -> DataFrame:
    """Group SKUs that share names into connected components and sum the revenue per group."""
    name_revenue = materialize(
        _filter_nonempty_sku(facts)
        .groupBy("sku", "sku_name")
        .agg(revenue().alias("revenue"))
    )
    sku_revenue = name_revenue.groupBy("sku").agg(F.sum("revenue").alias("revenue"))
    edges = build_shared_value_edges(
        name_revenue.filter("sku_name != ''"), "sku", "sku_name"
    )
    grouped = with_component_totals(
        label_components(sku_revenue, "sku", edges),
        count("*").alias("group_size"),
        F.sum("revenue").cast(MONEY_TYPE).alias("group_revenue"),
    )
    return grouped.selectExpr(
        "sku", "component AS group_sku", "group_size", "group_revenue"
    )


def find_price_outliers(facts: DataFrame, factor: int = 3) -> DataFrame:
    """Find the sales priced more than `factor` times above or below their SKU's exact median."""
    sales = _filter_nonempty_sku(facts).select(
        "transaction_id", "store_id", "sku", "price"
    )
    medians = compute_lower_medians(sales, "sku", "price", "median_price")
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "HIGH").when(
        price * factor < median, "LOW"
    )
    return (
        join_lookup(sales, medians, ["sku"])
        .select(*sales.columns, median, direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )


def estimate_price_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate each SKU's 5th, 50th and 95th price percentile from a mergeable sketch."""
    quantiles = percentile_approx("price", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        _filter_nonempty_sku(facts)
        .groupBy("sku")
        .agg(count("*").alias("transactions"), quantiles.alias("q"))
        .selectExpr("sku", "transactions", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )


def estimate_price_elasticities(facts: DataFrame, min_sales: int = 30) -> DataFrame:
    """Regress log quantity on log price (OLS) for each SKU sold at more than one price."""
    regressions = (
        _filter_nonempty_sku(facts)
        .filter("price > 0 AND quantity > 0")
        .selectExpr("sku", "ln(price) AS x", "ln(quantity) AS y")
        .groupBy("sku")
        .agg(
            expr("count(*) AS transactions"),
            expr("min(x) < max(x) AS price_varies"),
            expr("IF(min(y) = max(y), min(y), NULL) AS constant_y"),
            expr("regr_slope(y, x) AS slope"),
            expr("regr_intercept(y, x) AS intercept"),
        )
    )
    return regressions.filter(
        col("price_varies") & (col("transactions") >= min_sales)
    ).selectExpr(
        "sku",
        "transactions",
        "IF(constant_y IS NULL, slope, 0D) AS elasticity",
        "coalesce(constant_y, intercept) AS intercept",
    )


def _filter_nonempty_sku(facts: DataFrame) -> DataFrame:
    return facts.filter("sku != ''")
