"""Filter staged lines by transaction id before the expensive parsing step."""

from pyspark.sql import DataFrame

from tallyhouse.functions.text import first_field
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.merge import MERGE_KEY


def filter_lines_by_ids(lines: DataFrame, ids: Lookup) -> DataFrame:
    """Return the lines whose transaction id is in `ids`."""
    return ids.join(
        lines.withColumn(MERGE_KEY, first_field("raw_line")), [MERGE_KEY], "left_semi"
    ).drop(MERGE_KEY)


def find_lines_with_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Return the lines whose transaction id occurs more than once, regardless of validity."""
    id_counts = lines.groupBy(first_field("raw_line").alias(MERGE_KEY)).count()
    return filter_lines_by_ids(
        lines, Lookup(id_counts.filter("count > 1").select(MERGE_KEY))
    )
