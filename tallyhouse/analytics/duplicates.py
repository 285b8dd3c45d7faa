"""Reports on the sources and impact of duplicate transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, min_by, struct, when

from tallyhouse.execution import materialize
from tallyhouse.functions.hashing import set_fingerprint
from tallyhouse.operators.components import (
    label_components,
    build_shared_value_edges,
    with_component_totals,
)
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.merge import MERGE_KEY, precedence
from tallyhouse.operators.staging import find_lines_with_duplicate_ids
from tallyhouse.operators.validation import parse_valid_sales
from tallyhouse.tables import MONEY_TYPE

FILES_PER_TILE = 256


def classify_duplicates(lines: DataFrame) -> DataFrame:
    """Classify each id with multiple valid lines and report the revenue dropped by deduplication.

    An id is a `REPEAT` if all its lines match, a `CONFLICT` if lines at its latest timestamp
    differ, so that the result depends on the tie-breaker, and otherwise a `CORRECTION`.
    """
    sales = parse_valid_sales(find_lines_with_duplicate_ids(lines)).selectExpr(
        "*",
        "struct(store_id, sku, sku_name, quantity, price) AS sale",
        "price * quantity amount",
    )
    # All lines match if their min equals their max, which avoids pairwise comparisons.
    id_stats = sales.groupBy(MERGE_KEY).agg(
        expr("count(*) AS line_count"),
        expr("count(DISTINCT source_file) AS file_count"),
        expr("min(struct(sold_at, sale)) AS least"),
        expr("max(struct(sold_at, sale)) AS greatest"),
        expr("min(struct(-unix_micros(sold_at), sale)) AS least_of_latest"),
        (F.sum("amount") - min_by("amount", precedence()))
        .cast(MONEY_TYPE)
        .alias("dropped_revenue"),
    )
    kind = (
        when(expr("least = greatest"), "REPEAT")
        .when(expr("least_of_latest.sale != greatest.sale"), "CONFLICT")
        .otherwise("CORRECTION")
    )
    return id_stats.filter("line_count > 1").select(
        MERGE_KEY, "line_count", "file_count", kind.alias("kind"), "dropped_revenue"
    )


def build_replay_groups(lines: DataFrame) -> DataFrame:
    """Group files that share valid ids into independently replayable connected components."""
    file_id_pairs = (
        parse_valid_sales(find_lines_with_duplicate_ids(lines))
        .select("source_file", MERGE_KEY)
        .distinct()
    )
    edges = build_shared_value_edges(
        materialize(file_id_pairs), "source_file", MERGE_KEY
    )
    components = label_components(
        lines.select("source_file").distinct(), "source_file", edges
    )
    return with_component_totals(components, count("*").alias("group_size")).selectExpr(
        "source_file", "component AS group_file", "group_size"
    )


def find_overlapping_files(
    sales: DataFrame, files_per_tile: int = FILES_PER_TILE
) -> DataFrame:
    """Compute the shared id count and containment (fraction of the smaller file) per file pair.

    To avoid a self-join on id, ids that occur in exactly the same files are first collapsed into
    one weighted file set. A million ids in a hundred copies of a file then cost the same as one id.
    """
    file_id_pairs = materialize(sales.select("source_file", MERGE_KEY).distinct())
    id_counts = file_id_pairs.groupBy("source_file").agg(count("*").alias("ids"))
    set_members = join_lookup(
        _build_weighted_file_sets(file_id_pairs), id_counts, ["source_file"]
    )
    return (
        _generate_file_pairs(
            set_members.withColumn("file", struct("source_file", "ids")), files_per_tile
        )
        .groupBy("file_a", "file_b", "ids_a", "ids_b")
        .agg(F.sum("weight").alias("shared_ids"))
        .select("file_a", "file_b", "shared_ids", "ids_a", "ids_b")
        .withColumn("containment", expr("shared_ids / least(ids_a, ids_b)"))
    )


def _build_weighted_file_sets(file_id_pairs: DataFrame) -> DataFrame:
    """Keep one representative id per distinct multi-file set, with its id count as `weight`."""
    representatives = (
        file_id_pairs.groupBy(MERGE_KEY)
        .agg(
            count("*").alias("files"),
            set_fingerprint("source_file").alias("fingerprint"),
        )
        .filter("files > 1")
        .groupBy("files", "fingerprint")
        .agg(F.min(MERGE_KEY).alias(MERGE_KEY), count("*").alias("weight"))
    )
    return join_lookup(file_id_pairs, representatives.drop("fingerprint"), [MERGE_KEY])


def _generate_file_pairs(set_members: DataFrame, files_per_tile: int) -> DataFrame:
    """Generate all file pairs within each set. Every pair appears in the final result.

    To limit skew, a large set, such as that of a placeholder id, is hashed into bands of files.
    Each pair of bands forms a separate tile, so no task holds more than two bands at a time.
    """
    banded = set_members.selectExpr(
        "*", f"int(ceil(files / {files_per_tile})) AS bands"
    ).selectExpr(
        "*",
        "int(pmod(xxhash64(source_file), bands)) AS band",
        "explode(sequence(0, bands - 1)) AS other",
    )
    tile_keys = [MERGE_KEY, "weight", least("band", "other"), greatest("band", "other")]
    tiles = banded.groupBy(*tile_keys).agg(
        expr("collect_list(file) FILTER (WHERE band <= other) AS these"),
        expr("collect_list(file) FILTER (WHERE band >= other) AS those"),
        expr("any(band = other) AS one_band"),
    )
    return (
        tiles.selectExpr("weight", "one_band", "those", "explode(these) AS this")
        .selectExpr("weight", "one_band", "this", "explode(those) AS that")
        .filter("this < that OR NOT one_band")
        .selectExpr("least(this, that) AS a", "greatest(this, that) AS b", "weight")
        .select("a.*", "b.*", "weight")
        .toDF("file_a", "ids_a", "file_b", "ids_b", "weight")
    )
