"""Fault injection at production volumes: export a faulty feed, load it and count the faults."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, when

from tallyhouse.analytics.reconciliation import (
    count_quarantine_reasons,
    warehouse_totals,
)
from tallyhouse.execution import materialize
from tallyhouse.functions.dates import utc_date
from tallyhouse.operators.faults import backdate_rows, corrupt_fields, plant_duplicates
from tallyhouse.plans.export import export_daily_files
from tallyhouse.plans.setup import full_run
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import FACTS, QUARANTINE, RUN_LOG


def export_faulty_feed(facts: DataFrame, folder: str) -> DataFrame:
    """Write facts as daily files with injected late rows, duplicates and invalid fields.

    Return the number of injected lines (`planted`) for each `finding` a load should report. Facts
    priced at zero are excluded, because a load would reject them even without an injected fault.
    """
    faulty = materialize(
        corrupt_fields(plant_duplicates(backdate_rows(facts.filter("price > 0"))))
    )
    export_daily_files(faulty, folder, price="price_text")

    fault = col("fault")
    findings = array(
        when(fault == "data_type_mismatch", "INVALID_PRICE")
        .when(fault == "schema_violation", "SKU_TOO_LONG")
        .when(col("transaction_id") == "", "NULL_TRANSACTION_ID")
        .when(fault == "null_required_field", "NULL_SKU_NAME")
        .when(col("is_duplicate"), "DUPLICATE"),
        when((fault == "none") & (utc_date("sold_at") != col("business_date")), "LATE"),
    )
    injected = faulty.select(explode(findings).alias("finding")).dropna()
    return injected.groupBy("finding").agg(count("*").alias("planted"))


def run_fault_injection(
    facts: DataFrame, folder: str, warehouse: Warehouse
) -> DataFrame:
    """Load a faulty feed into an empty warehouse; `planted` should equal `found` for each finding."""
    injected_counts = export_faulty_feed(facts, folder)
    full_run(warehouse, folder)
    snapshot = warehouse.version()
    totals = warehouse_totals(snapshot.read(RUN_LOG), snapshot.read(FACTS))
    detected_counts = (
        count_quarantine_reasons(snapshot.read(QUARANTINE))
        .union(
            totals.selectExpr(
                "stack(2, 'DUPLICATE', duplicates_removed, 'LATE', late_total)"
            )
        )
        .toDF("finding", "found")
    )
    return injected_counts.join(detected_counts, "finding", "full").fillna(0)
