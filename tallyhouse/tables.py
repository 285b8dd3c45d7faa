"""Warehouse table definitions. Schemas are declared here and never inferred."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

PRICE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(31,2)"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and clustering columns.

    Rows are co-located by the first `cluster_by` column and sorted by all of them, so that a
    filter on the first column skips most Parquet row groups and an update touches few files.
    """

    name: str
    columns: dict[str, str]
    cluster_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select this table's columns in order, cast to the declared types, then `extra_exprs`."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ),
            *extra_exprs,
        )


SALE_COLUMNS = {
    "transaction_id": "string",
    "sold_at": "timestamp",
    "business_date": "date",
    "store_id": "string",
    "sku": "string",
    "sku_name": "string",
    "quantity": "int",
    "price": PRICE_TYPE,
}

FILE_COUNT_COLUMNS = {
    "raw_count": "bigint",
    "valid_count": "bigint",
    "error_count": "bigint",
    "duplicate_count": "bigint",
    "late_record_count": "bigint",
}

REGISTRY = Table(
    "file_schema_master",
    {
        "name_pattern": "string",
        "expected_cols": "string",
        "description": "string",
        "priority": "int",
    },
    cluster_by=("priority",),
)

LEDGER = Table(
    "file_ingestion_log",
    {
        "file_name": "string",
        "file_path": "string",
        "file_size": "bigint",
        "row_count": "bigint",
        "status": "string",
        "error_message": "string",
        "started_at": "timestamp",
        "ingested_at": "timestamp",
    },
)

STAGING = Table(
    "stg_raw_lines",
    {"source_file": "string", "line_no": "bigint", "raw_line": "string"},
    cluster_by=("source_file", "line_no"),
)

FACTS = Table(
    "fact_sales",
    {**SALE_COLUMNS, "processed_at": "timestamp", "source_file": "string"},
    cluster_by=("business_date",),
)

QUARANTINE = Table(
    "error_quarantine",
    {
        "id": "bigint",
        "source_file": "string",
        "line_no": "bigint",
        "raw_data": "string",
        "error_reason": "string",
        "quarantined_at": "timestamp",
    },
    cluster_by=("source_file", "line_no"),
)

RUN_LOG = Table(
    "load_run_log",
    {
        "run_id": "bigint",
        "source_file": "string",
        **FILE_COUNT_COLUMNS,
        "run_at": "timestamp",
    },
    cluster_by=("source_file",),
)

CORE_TABLES = (REGISTRY, LEDGER, STAGING, FACTS, QUARANTINE, RUN_LOG)

DAILY_SUMMARY = Table(
    "store_daily_summary",
    {
        "store_id": "string",
        "business_date": "date",
        "total_revenue": MONEY_TYPE,
        "total_transactions": "bigint",
        "total_units": "bigint",
    },
    cluster_by=("business_date", "store_id"),
)

# External input tables.

LANDING_ARCHIVE = Table(
    "landing_lines",
    {"file_name": "string", "line_pos": "bigint", "line_text": "string"},
)

STATUS_EVENTS = Table(
    "file_status_events",
    {
        "event_id": "bigint",
        "file_name": "string",
        "file_path": "string",
        "file_size": "bigint",
        "status": "string",
        "row_count": "bigint",
        "error_message": "string",
        "event_at": "timestamp",
    },
    cluster_by=("file_name", "event_id"),
)

RULE_REQUESTS = Table(
    "feed_rule_requests",
    {
        "request_id": "bigint",
        "name_pattern": "string",
        "expected_cols": "string",
        "description": "string",
    },
)

FREE_FORM_LINES = Table(
    "stg_free_form_lines", {**STAGING.columns, "date_order": "string"}
)
