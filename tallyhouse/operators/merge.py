"""The merge rule that determines which version of a transaction is kept.

The latest `sold_at` wins. Ties go to the stored fact, then the smallest file name, then the lowest
line number. This is a total order, so merging files in one batch is equivalent to merging them
sequentially in name order. Deduplication uses an aggregation rather than a window, so partial
aggregation reduces a placeholder id on millions of lines to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from tallyhouse.execution import materialize
from tallyhouse.operators.lookup import Lookup, join_lookup
from tallyhouse.tables import SALE_COLUMNS

MERGE_KEY = "transaction_id"
VERSION_COLUMNS = (*(name for name in SALE_COLUMNS if name != MERGE_KEY), "source_file")


def precedence(prefix: str = "") -> Column:
    """Build the sort key for a transaction's lines; lowest wins. `prefix` qualifies the columns."""
    age = f"-unix_micros({prefix}sold_at)"
    return expr(f"struct({age} AS age, {prefix}source_file, {prefix}line_no)")


def get_latest_sales(
    sales: DataFrame, keys: Sequence[str] = (MERGE_KEY,), *extra_aggs: Column
) -> DataFrame:
    """Return the latest full row per key, plus any `extra_aggs` computed over the key's rows."""
    value_cols = [name for name in sales.columns if name not in keys]
    latest = min_by(expr(f"struct({', '.join(value_cols)})"), precedence()).alias(
        "winner"
    )
    grouped = sales.groupBy(*keys).agg(latest, *extra_aggs)
    return grouped.selectExpr(*keys, "winner.*", *grouped.columns[len(keys) + 1 :])


def deduplicate_per_file(sales: DataFrame) -> DataFrame:
    """Deduplicate within each file; `dropped_lines` counts the duplicates removed."""
    return get_latest_sales(
        sales, ["source_file", MERGE_KEY], expr("count(*) - 1 AS dropped_lines")
    )


def compute_fact_changes(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the sales to upsert: new ids and strictly later versions of stored facts.

    The `stored` struct holds the non-key columns of the replaced fact, and is null for a new id.
    Pass only the required fact columns, because they are shuffled.
    """
    value_cols = [name for name in facts.columns if name != MERGE_KEY]
    stored = facts.selectExpr(MERGE_KEY, f"struct({', '.join(value_cols)}) AS stored")
    return (
        get_latest_sales(sales)
        .join(stored, MERGE_KEY, "left")
        .filter("stored IS NULL OR sold_at > stored.sold_at")
    )


def build_change_images(changes: DataFrame) -> DataFrame:
    """Expand fact changes into `INSERT` rows and `UPDATE_BEFORE` / `UPDATE_AFTER` pairs."""
    change_types = (
        "IF(stored IS NULL, array('INSERT'), array('UPDATE_BEFORE', 'UPDATE_AFTER'))"
    )
    return changes.selectExpr(
        "*", f"explode({change_types}) AS change_type"
    ).selectExpr(
        "change_type",
        MERGE_KEY,
        *(
            f"IF(change_type = 'UPDATE_BEFORE', stored.{c}, {c}) AS {c}"
            for c in VERSION_COLUMNS
        ),
    )


def union_versions(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Union stored facts and incoming sales, adding `arrival` as a tiebreaker (lowest wins)."""
    arrival_template = "struct({} AS is_line, source_file, {} AS line_no) AS arrival"
    stored = facts.selectExpr(
        MERGE_KEY, *VERSION_COLUMNS, arrival_template.format("false", "0L")
    )
    incoming = sales.selectExpr(
        MERGE_KEY, *VERSION_COLUMNS, arrival_template.format("true", "line_no")
    )
    return stored.unionByName(incoming)


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Apply the merge rule to the output of `union_versions`, keeping one row per transaction."""
    latest = f"min_by(struct({', '.join(VERSION_COLUMNS)}), struct(-unix_micros(sold_at), arrival))"
    return (
        versions.groupBy(MERGE_KEY)
        .agg(expr(f"{latest} AS winner"))
        .select(MERGE_KEY, "winner.*")
    )


def compare_redelivered_sales(
    facts: DataFrame, sales: DataFrame, files: Lookup
) -> DataFrame:
    """Compare the sales in redelivered files with the facts from before the reload.

    For each file, count the ids that are new, later than the stored sale, or neither, and the
    stored facts from that file whose id it no longer contains.
    """
    file_and_id = ["source_file", MERGE_KEY]
    redelivered = materialize(
        sales.groupBy(*file_and_id).agg(F.max("sold_at").alias("sold_at"))
    )
    stored = facts.selectExpr(MERGE_KEY, "sold_at AS stored_at").join(
        redelivered.select(MERGE_KEY).distinct(), MERGE_KEY, "left_semi"
    )
    classified = join_lookup(redelivered, stored, [MERGE_KEY], "left").selectExpr(
        "source_file",
        "CASE WHEN stored_at IS NULL THEN 'new_ids' WHEN sold_at > stored_at THEN 'newer_ids'"
        " ELSE 'ignored_ids' END AS effect",
    )
    orphans = (
        files.join(facts.select(*file_and_id), ["source_file"], "left_semi")
        .join(redelivered, file_and_id, "left_anti")
        .selectExpr("source_file", "'orphan_facts' AS effect")
    )
    effects = ("new_ids", "newer_ids", "ignored_ids", "orphan_facts")
    return (
        classified.unionByName(orphans)
        .groupBy("source_file")
        .agg(*(expr(f"count_if(effect = '{name}') AS {name}") for name in effects))
    )
