"""Read-only snapshots: folders that store each table as `<table name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.execution import new_scratch_path
from tallyhouse.sources.archive import restore_folder
from tallyhouse.sources.folder import literal_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import LANDING_ARCHIVE, Table


def read_table(spark: SparkSession, snapshot: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(
        literal_path(_table_path(snapshot, table))
    )


def read_tables(spark: SparkSession, snapshot: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, snapshot, table) for table in tables]


def shallow_clone_snapshot(warehouse: Warehouse, snapshot: str, *tables: Table) -> None:
    """Initialize empty warehouse tables from a snapshot without copying its data."""
    with warehouse.change() as txn:
        for table in tables:
            if txn.files_of(table):
                raise ValueError(f"{table.name} already has data")
            txn.adopt(table, _table_path(snapshot, table))


def create_temp_warehouse(
    spark: SparkSession, snapshot: str, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse seeded with the given snapshot tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if tables:
        shallow_clone_snapshot(warehouse, snapshot, *tables)
    return warehouse


def create_temp_landing_folder(spark: SparkSession, snapshot: str) -> str:
    """Restore a snapshot's landing files to a temporary folder and return its path."""
    landing_path = new_scratch_path(spark, "landing")
    restore_folder(read_table(spark, snapshot, LANDING_ARCHIVE), landing_path)
    return landing_path


def _table_path(snapshot: str, table: Table) -> str:
    return f"{snapshot}/{table.name}.parquet"
