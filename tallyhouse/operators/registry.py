"""The file rule registry: accepted file name patterns and their expected headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from tallyhouse.execution import materialize_as_table
from tallyhouse.feed import DAILY_FILE_PATTERN, HEADER
from tallyhouse.operators.running import running_row_number, with_window_columns

_RULES_PER_PASS = 500


def route_files(
    files: DataFrame, registry: DataFrame, name: str = "file_name"
) -> DataFrame:
    """Add `name_pattern`, `expected_cols` and `column_count` from each file's rule, or nulls.

    Of the rules matching the start of the name, the lowest priority value wins, then the smallest
    pattern. Rules become a CASE expression whose patterns compile once per task, avoiding a cross
    join of files and rules. A large registry is applied in multiple passes.
    """
    sort_key = struct("priority", "name_pattern")
    routed = files.withColumn("rule", lit(None).cast("array<string>"))
    remaining_rules = registry
    while rules := remaining_rules.orderBy(sort_key).take(_RULES_PER_PASS):
        matched_rule = when(col("rule").isNotNull(), col("rule"))
        for rule in rules:
            matches = col(name).rlike(rf"\A(?:{rule.name_pattern})")
            matched_rule = matched_rule.when(
                matches, lit([rule.name_pattern, rule.expected_cols])
            )
        routed = routed.withColumn("rule", matched_rule)
        if len(rules) < _RULES_PER_PASS:
            break
        routed = materialize_as_table(routed)
        remaining_rules = registry.filter(
            sort_key > struct(lit(rule.priority), lit(rule.name_pattern))
        )
    return routed.selectExpr(
        "* EXCEPT (rule)",
        "rule[0] AS name_pattern",
        "rule[1] AS expected_cols",
        "array_size(split(rule[1], ',', -1)) AS column_count",
    )


def get_new_rules(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rules that `requests` would add to the registry.

    Incomplete requests and already registered patterns are ignored, and the first request for a
    pattern wins. New rules rank after all existing rules, so they never override an existing match.
    """
    first_requests = (
        requests.dropna(subset=["name_pattern", "expected_cols"])
        .groupBy("name_pattern")
        .agg(expr("min(struct(request_id, expected_cols, description)) AS request"))
        .join(registry, "name_pattern", "left_anti")
        .select("name_pattern", "request.*")
    )
    max_priority = registry.selectExpr("coalesce(max(priority), 0)").scalar()
    return with_window_columns(
        first_requests, [], ["request_id"], rank=running_row_number()
    ).select(
        "name_pattern",
        "expected_cols",
        "description",
        (max_priority + col("rank")).cast("int").alias("priority"),
    )


def build_rule_request(
    spark: SparkSession, pattern: str, header: str, description: str | None = None
) -> DataFrame:
    """Build a single request for `get_new_rules`."""
    return spark.range(1, numPartitions=1).select(
        col("id").alias("request_id"),
        lit(pattern).alias("name_pattern"),
        lit(header).alias("expected_cols"),
        lit(description).cast("string").alias("description"),
    )


def build_daily_rule_request(spark: SparkSession) -> DataFrame:
    return build_rule_request(
        spark, DAILY_FILE_PATTERN, HEADER, "Sales of the whole chain on one day"
    )


def count_files_per_rule(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Add `landed_files`, the number of `files` routed to each rule."""
    file_counts = route_files(files, registry).groupBy("name_pattern").count()
    return registry.join(file_counts, "name_pattern", "left").selectExpr(
        *registry.columns, "coalesce(count, 0) AS landed_files"
    )
