"""Load latency and completeness reports for sales data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    lead,
    percentile_approx,
    when,
)

from tallyhouse.functions.dates import (
    date_to_day_number,
    file_date,
    day_number_to_date,
    utc_date,
)
from tallyhouse.functions.measures import revenue
from tallyhouse.operators.ledger import SUCCESS

# The reciprocal of the rank error of the delay quantiles.
_QUANTILE_ACCURACY = 2_000


def compute_arrival_curves(facts: DataFrame) -> DataFrame:
    """Compute the cumulative share of each business day's transactions by load lag in days."""
    lag = datediff(utc_date("processed_at"), "business_date").alias("lag_days")
    day_window = Window.partitionBy("business_date")
    running_total = F.sum("transactions").over(day_window.orderBy("lag_days"))
    return (
        facts.groupBy("business_date", lag)
        .agg(count("*").alias("transactions"), revenue().alias("revenue"))
        .withColumn(
            "cumulative_share", running_total / F.sum("transactions").over(day_window)
        )
    )


def estimate_load_latency(facts: DataFrame) -> DataFrame:
    """Estimate sale-to-load latency percentiles per store in whole seconds. The max is exact."""
    quantiles = percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        facts.selectExpr(
            "store_id", "unix_micros(processed_at) - unix_micros(sold_at) AS micros"
        )
        .selectExpr("store_id", "(micros - pmod(micros, 1000000)) DIV 1000000 AS delay")
        .groupBy("store_id")
        .agg(
            count("*").alias("transactions"),
            quantiles.alias("q"),
            F.max("delay").alias("most"),
        )
        .selectExpr(
            "store_id",
            "transactions",
            "q[0] AS p50_delay",
            "q[1] AS p90_delay",
            "q[2] AS p99_delay",
            "most AS max_delay",
        )
    )


def find_sales_gaps(facts: DataFrame) -> DataFrame:
    """Find date ranges without sales, from each store's first sale to the latest date overall.

    `is_open` flags gaps that reach that date. `facts` needs only `store_id` and `business_date`.
    """
    store_days = facts.select("store_id", "business_date").distinct()
    next_day = lead("business_date").over(
        Window.partitionBy("store_id").orderBy("business_date")
    )
    latest_day = facts.select(F.max("business_date")).scalar()
    return (
        store_days.withColumn("next_day", next_day)
        .withColumn("gap_end", coalesce(col("next_day") - 1, latest_day))
        .filter("gap_end > business_date")
        .selectExpr(
            "store_id",
            "business_date + 1 AS gap_start",
            "gap_end",
            "datediff(gap_end, business_date) AS gap_days",
            "next_day IS NULL AS is_open",
        )
    )


def build_file_calendar(
    ledger: DataFrame, landed_files: DataFrame, facts: DataFrame
) -> DataFrame:
    """Report each day's file state: `LOADED`, `UNFINISHED`, `LANDED` or `MISSING`.

    Also reports the day's fact row count and how many of those rows came from another file.
    """
    business_date = file_date("file_name").alias("business_date")
    ledger_dates = ledger.select(
        business_date, (col("status") == SUCCESS).alias("is_loaded")
    )
    landed_dates = landed_files.select("file_name").distinct().select(business_date)
    file_states = (
        ledger_dates.unionByName(landed_dates, allowMissingColumns=True)
        .groupBy("business_date")
        .agg(bool_or("is_loaded").alias("is_loaded"))
        .selectExpr(
            "business_date",
            "CASE is_loaded WHEN true THEN 'LOADED' WHEN false THEN 'UNFINISHED' ELSE 'LANDED' END"
            " AS state",
        )
    )
    calendar = (
        file_states.select(date_to_day_number(F.max("business_date")).alias("last"))
        .filter("last >= 1")
        .selectExpr("explode(sequence(1, last)) AS number")
        .select(day_number_to_date(col("number")).alias("business_date"))
    )
    is_from_other_file = ~file_date("source_file").eqNullSafe(col("business_date"))
    fact_counts = (
        facts.groupBy("business_date", "source_file")
        .count()
        .groupBy("business_date")
        .agg(
            F.sum("count").alias("fact_rows"),
            F.sum(when(is_from_other_file, col("count"))).alias("other_file_rows"),
        )
    )
    return (
        calendar.join(file_states, "business_date", "left")
        .join(fact_counts, "business_date", "left")
        .fillna({"state": "MISSING", "fact_rows": 0, "other_file_rows": 0})
    )
