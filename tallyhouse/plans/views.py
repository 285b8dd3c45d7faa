"""The standard reports as named SQL views."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.analytics.reconciliation import attempt_counts, warehouse_totals
from tallyhouse.analytics.sales import store_day_report
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import CORE_TABLES, FACTS, RUN_LOG, Table


@dataclass(frozen=True)
class View:
    name: str
    report: Callable[..., DataFrame]
    tables: tuple[Table, ...]

    def define(self, read_table: Callable[[Table], DataFrame]) -> DataFrame:
        """Create or replace the temp view over tables from `read_table`, and return its DataFrame."""
        report_df = self.report(*map(read_table, self.tables))
        report_df.createOrReplaceTempView(self.name)
        return report_df


RECONCILIATION = View("vw_reconciliation", warehouse_totals, (RUN_LOG, FACTS))
FILE_RECONCILIATION = View("vw_file_reconciliation", attempt_counts, (RUN_LOG,))
STORE_DAILY_SUMMARY = View("vw_store_daily_summary", store_day_report, (FACTS,))


def serve_views(warehouse: Warehouse) -> None:
    """Register the tables and reports as temp views, refreshed whenever `warehouse` commits.

    Call it again to pick up commits made by another application.
    """
    warehouse.on_publish.add(_define_views)
    _define_views(warehouse)


def _define_views(warehouse: Warehouse) -> None:
    version = warehouse.version()
    for table in CORE_TABLES:
        version.read(table).createOrReplaceTempView(table.name)
    for view in (RECONCILIATION, FILE_RECONCILIATION, STORE_DAILY_SUMMARY):
        view.define(lambda table: warehouse.spark.table(table.name))
