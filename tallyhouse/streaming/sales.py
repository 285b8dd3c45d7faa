"""Streaming jobs that maintain the latest version of each sale and the derived aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.execution import materialize, run_concurrently
from tallyhouse.operators.merge import (
    MERGE_KEY,
    VERSION_COLUMNS,
    build_change_images,
    get_latest_sales,
    precedence,
)
from tallyhouse.operators.summary import compute_store_day_deltas
from tallyhouse.operators.validation import parse_valid_sales
from tallyhouse.plans.writes import restate_summary, find_merge_candidates
from tallyhouse.sources.warehouse import Transaction, Warehouse, list_data_files
from tallyhouse.streaming.sink import build_warehouse_writer
from tallyhouse.tables import SALE_COLUMNS, Table

# Unlike the fact table, this stores `line_no`, so tie-breaking does not depend on arrival order.
LIVE_SALES = Table(
    "live_sales",
    {
        **SALE_COLUMNS,
        "source_file": "string",
        "line_no": "bigint",
        "line_count": "bigint",
    },
    cluster_by=("business_date",),
)


def track_latest_sales(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest record and valid line count for each transaction ID into `LIVE_SALES`."""

    def upsert_batch(change: Transaction, sales_df: DataFrame) -> None:
        change.upsert(LIVE_SALES, _compute_live_sales_changes(change, sales_df))

    return build_warehouse_writer(
        parse_valid_sales(lines), warehouse, "latest_sales", upsert_batch
    )


def track_store_days(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert sales as `track_latest_sales` does, and also maintain the daily store summary.

    A correction retracts the sale's previous values from its previous store and date.
    """

    def upsert_and_update_summary(change: Transaction, sales_df: DataFrame) -> None:
        changes_df = _compute_live_sales_changes(change, sales_df)
        run_concurrently(
            change.spark,
            lambda: change.upsert(LIVE_SALES, changes_df),
            lambda: restate_summary(
                change, compute_store_day_deltas(build_change_images(changes_df))
            ),
        )

    return build_warehouse_writer(
        parse_valid_sales(lines), warehouse, "store_days", upsert_and_update_summary
    )


def _compute_live_sales_changes(change: Transaction, sales_df: DataFrame) -> DataFrame:
    """Return the row to upsert for each ID in a batch, with the row it replaces as `stored`."""
    sales_df = materialize(sales_df)
    # Join on the merge key first, so that full rows are read only from files with a match.
    matched_files = list_data_files(
        find_merge_candidates(change, LIVE_SALES, sales_df).join(
            sales_df.select(MERGE_KEY).distinct(), MERGE_KEY
        )
    )
    existing_df = find_merge_candidates(
        change, LIVE_SALES, sales_df, matched_files
    ).selectExpr(MERGE_KEY, "struct(*) AS stored")
    joined_df = (
        get_latest_sales(sales_df, [MERGE_KEY], count("*").alias("line_count"))
        .join(existing_df, MERGE_KEY, "left")
        .withColumn(
            "stands",
            expr("stored IS NOT NULL") & (precedence("stored.") < precedence()),
        )
    )
    return materialize(
        joined_df.selectExpr(
            MERGE_KEY,
            *(
                f"IF(stands, stored.{c}, {c}) AS {c}"
                for c in (*VERSION_COLUMNS, "line_no")
            ),
            "line_count + coalesce(stored.line_count, 0) AS line_count",
            "stored",
        )
    )
