"""Consistency checks across the warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, when

from tallyhouse.execution import materialize
from tallyhouse.operators.attempts import get_latest_attempts
from tallyhouse.operators.ledger import SUCCESS, get_loaded_files
from tallyhouse.operators.lookup import Lookup, join_lookup
from tallyhouse.operators.merge import MERGE_KEY
from tallyhouse.operators.validation import parse_valid_sales
from tallyhouse.tables import SALE_COLUMNS


def audit_file_consistency(
    ledger: DataFrame, run_log: DataFrame, quarantine: DataFrame, facts: DataFrame
) -> DataFrame:
    """Report the first failed consistency check, or `OK`, for every file found in any table."""
    per_file_dfs = [
        ledger.selectExpr("file_name AS source_file", "status", "row_count"),
        get_latest_attempts(run_log),
        quarantine.groupBy("source_file").agg(count("*").alias("quarantine_rows")),
        facts.groupBy("source_file").agg(count("*").alias("fact_rows")),
    ]
    count_cols = ["attempts", "quarantine_rows", "fact_rows"]
    finding = (
        when(expr("status IS NULL"), "NO_LEDGER")
        .when(col("status") != SUCCESS, "UNFINISHED")
        .when(expr("attempts = 0"), "NO_LOG")
        .when(expr("row_count != raw_count"), "ROW_COUNT")
        .when(expr("quarantine_rows != error_count"), "ERROR_COUNT")
        .when(expr("fact_rows > valid_count - duplicate_count"), "EXTRA_FACTS")
        .otherwise("OK")
    )
    files = reduce(
        lambda left, right: left.join(right, "source_file", "full"), per_file_dfs
    )
    return files.fillna(0, count_cols).select(
        col("source_file").alias("file_name"),
        "status",
        *count_cols,
        finding.alias("finding")
    )


def audit_lineage(facts: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Check lineage from facts to their staged source lines, and from loaded lines to facts.

    `NO_LINE`: the source file has no valid line with the fact's id. `DIFFERS`: such lines exist,
    but none matches the fact. `LOST`: a loaded file has a valid line whose id is not in `facts`.
    """
    staged_files = lines.select("source_file").distinct()
    loaded_files = get_loaded_files(ledger).selectExpr(
        "file_name AS source_file", "true AS is_loaded"
    )
    fact_source_files = facts.selectExpr("source_file", "false AS is_loaded")
    audited_files = Lookup(
        loaded_files.unionByName(fact_source_files)
        .groupBy("source_file")
        .agg(bool_or("is_loaded").alias("is_loaded"))
        .join(staged_files, "source_file")
    )

    sale_cols = ["source_file", *SALE_COLUMNS]
    audited_facts = audited_files.join(facts, ["source_file"], "left_semi")
    staged_sales = parse_valid_sales(
        audited_files.join(lines, ["source_file"], "left_semi")
    )
    unmatched = materialize(
        audited_facts.selectExpr(*sale_cols, "true AS is_fact")
        .unionByName(staged_sales.selectExpr(*sale_cols, "false AS is_fact"))
        .groupBy(*sale_cols)
        .agg(expr("any(is_fact) AS in_facts"), expr("any(NOT is_fact) AS in_lines"))
        .groupBy("source_file", MERGE_KEY)
        .agg(
            expr("any(in_facts) AS has_fact"),
            expr("any(in_lines) AS has_line"),
            expr("any(in_facts AND in_lines) AS matches"),
        )
        .filter("NOT matches")
    )
    unmatched_facts = unmatched.filter("has_fact").selectExpr(
        "source_file", MERGE_KEY, "IF(has_line, 'DIFFERS', 'NO_LINE') AS finding"
    )
    unmatched_lines = audited_files.join(
        unmatched.filter("NOT has_fact"), ["source_file"]
    ).filter("is_loaded")
    lost_ids = (
        unmatched_lines.select(MERGE_KEY).distinct().join(facts, MERGE_KEY, "left_anti")
    )
    lost_lines = join_lookup(unmatched_lines, lost_ids, [MERGE_KEY], "left_semi")
    return unmatched_facts.unionByName(
        lost_lines.selectExpr("source_file", MERGE_KEY, "'LOST' AS finding")
    )
