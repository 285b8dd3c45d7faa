"""Inspect, repair and track the resolution of quarantined lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit, nullif, row_number, when

from tallyhouse.functions.hashing import salted_hash
from tallyhouse.functions.text import first_field
from tallyhouse.operators.lookup import Lookup, join_lookup
from tallyhouse.operators.merge import MERGE_KEY
from tallyhouse.operators.staging import filter_lines_by_ids
from tallyhouse.operators.validation import (
    apply_rules,
    parse_valid_sales,
    cast_fields,
    split_well_formed_lines,
)


def get_unquarantined_lines(lines: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the well-formed staged lines whose file and line number are not in quarantine."""
    join_keys = ["source_file", "line_no"]
    well_formed = split_well_formed_lines(lines).select(*lines.columns)
    return well_formed.join(
        quarantine.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def classify_resolution_state(
    quarantine: DataFrame, facts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Assign each rejected line a `state` based on whether a valid version of its sale exists.

    The state is `LOADED` if its id is in the facts, `STAGED` if the id is on a valid staged line,
    `NO_ID` if the id is missing, and `OPEN` otherwise.
    """
    rejected = quarantine.select(
        "id",
        "source_file",
        "error_reason",
        nullif(first_field("raw_data"), lit("")).alias(MERGE_KEY),
    )
    rejected_ids = Lookup(rejected.select(MERGE_KEY).distinct())
    stored = rejected_ids.join_unique(facts.select(MERGE_KEY), [MERGE_KEY], "left_semi")
    staged = parse_valid_sales(filter_lines_by_ids(lines, rejected_ids))
    resolved_ids = (
        stored.selectExpr(MERGE_KEY, "true AS is_stored")
        .unionByName(staged.selectExpr(MERGE_KEY, "false AS is_stored"))
        .groupBy(MERGE_KEY)
        .agg(expr("bool_or(is_stored) AS is_stored"))
    )
    state = (
        when(col(MERGE_KEY).isNull(), "NO_ID")
        .when(col("is_stored"), "LOADED")
        .when(~col("is_stored"), "STAGED")
        .otherwise("OPEN")
    )
    return join_lookup(rejected, resolved_ids, [MERGE_KEY], "left").select(
        *rejected.columns, state.alias("state")
    )


def backfill_missing_names(quarantine: DataFrame, catalog: DataFrame) -> DataFrame:
    """Backfill lines rejected for an empty name with their SKU's `current_name`, then revalidate.

    `error_reason` holds any remaining error; lines where it is null can be released.
    """
    missing_names = quarantine.filter("error_reason = 'NULL_SKU_NAME'").drop(
        "error_reason"
    )
    fields = split_well_formed_lines(missing_names, "raw_data").drop(
        "fields", "raw_data"
    )
    enriched = join_lookup(
        fields, catalog.select("sku", "current_name"), ["sku"], "left"
    )
    return apply_rules(
        cast_fields(enriched.withColumn("sku_name", expr("nvl(current_name, '')")))
    )


def sample_per_reason(quarantine: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample up to `sample_size` rows per reason, with its total in `reason_rows`.

    Spark applies the rank limit in each task before the shuffle, so a common reason costs no more
    to shuffle than a rare one.
    """
    window = Window.partitionBy("error_reason").orderBy(
        salted_hash("quarantine sample", "id"), "id"
    )
    sample = quarantine.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= sample_size
    )
    totals = quarantine.groupBy("error_reason").agg(count("*").alias("reason_rows"))
    return sample.join(totals, "error_reason").select(
        "id", "error_reason", "source_file", "line_no", "raw_data", "reason_rows"
    )
