"""Warehouse maintenance: compacting small files and finding unreferenced ones."""

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.sources.folder import literal_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import Table


def compact(warehouse: Warehouse, *tables: Table) -> None:
    """Rewrite tables in their clustered order, merging the small files that each load adds."""
    with warehouse.change() as txn:
        for table in tables:
            txn.overwrite(table, txn.read(table))


def find_unreferenced_files(warehouse: Warehouse, keep_versions: int = 10) -> DataFrame:
    """List `path` and `length` of data files not referenced by the last `keep_versions` versions.

    They come from replaced rows and from aborted or still-running jobs. The library never deletes
    warehouse data; use this list for external cleanup, and only when no job is writing.
    """
    spark = warehouse.spark
    latest_version = warehouse.version().number
    referenced_paths = {
        path
        for version_number in range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        for paths in warehouse.version(version_number).files.values()
        for path in paths
    }
    all_files = spark.read.load(
        literal_path(warehouse.root.path),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
    )
    referenced_files = spark.createDataFrame(
        pa.table({"path": pa.array(referenced_paths, pa.string())})
    )
    return all_files.select("path", "length").join(
        referenced_files, "path", "left_anti"
    )
