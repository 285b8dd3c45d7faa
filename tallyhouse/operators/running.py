"""Skew-tolerant window functions for groups of any size.

A Spark window sends each group to one task, which fails when one file or one placeholder id holds
a third of the rows. This module range-partitions oversized groups into blocks at sampled
boundaries. Each block is windowed independently, then combined with one-row summaries of the other
blocks. The boundaries affect only load balancing, never the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from tallyhouse.execution import materialize

BLOCK_ROWS_SETTING = "spark.tallyhouse.blockRows"

_DEFAULT_BLOCK_ROWS = 250_000
# Blocks grow beyond the configured size to stay within this count. This bounds the sample (about a
# million keys) and the two broadcasts (one entry per block) for any input.
_MAX_BLOCKS = 65_536
_SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed so that it can be computed block by block."""

    within_block: Callable[[WindowSpec], Column]
    block_summary: Column
    across_blocks: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_row_number() -> BlockWindowFunction:
    """Return the 1-based row number within the group."""
    return BlockWindowFunction(
        lambda w: row_number().over(w).cast("bigint"),
        count("*"),
        _sum_before,
        _add_block_offset,
    )


def running_sum(column: str) -> BlockWindowFunction:
    """Return the cumulative sum up to and including the current row."""

    def cumulative_sum(window: WindowSpec) -> Column:
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    return BlockWindowFunction(
        cumulative_sum, F.sum(column), _sum_before, _add_block_offset
    )


def group_sum(column: str) -> BlockWindowFunction:
    """Return the sum over the whole group."""

    def sum_over(name: str, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(unbounded_window)

    def combine(own: Column, carried: Column) -> Column:
        return coalesce(carried, own)

    return BlockWindowFunction(
        lambda window: sum_over(column, window), F.sum(column), sum_over, combine
    )


def max_before(column: str) -> BlockWindowFunction:
    """Return the maximum over the preceding rows, or null for the first row."""
    return _build_max_function(column, last_row=-1)


def group_max(column: str) -> BlockWindowFunction:
    """Return the maximum over the whole group."""
    return _build_max_function(column, last_row=Window.unboundedFollowing)


def previous_value(column: str) -> BlockWindowFunction:
    """Return the previous row's value (lag). The column must not contain nulls."""
    return _build_offset_function(column, lag, max_by)


def next_value(column: str) -> BlockWindowFunction:
    """Return the next row's value (lead). The column must not contain nulls."""
    return _build_offset_function(column, lead, min_by)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_rows: float = math.inf,
    **columns: BlockWindowFunction,
) -> DataFrame:
    """Add window columns, partitioned by `keys` and sorted by `order` ascending.

    Without keys, all rows form one group. The input is read several times, so it is materialized
    unless `max_rows`, a known upper bound on its row count, shows that it fits in one block.
    """
    if not keys:
        single_group = rows.withColumn("_all", lit(0))
        return with_window_columns(
            single_group, ["_all"], order, max_rows, **columns
        ).drop("_all")

    block_rows = int(
        rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS))
    )
    max_boundaries = None
    if max_rows > block_rows:
        rows = materialize(rows)
        if (row_count := rows.count()) > block_rows:
            boundaries = _compute_block_boundaries(
                rows, keys, order, max(block_rows, row_count // _MAX_BLOCKS)
            )
            max_boundaries = boundaries.selectExpr("max(size(_cuts))").first()[0]
    if not max_boundaries:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: c.within_block(window) for name, c in columns.items()}
        )

    with_blocks = _assign_blocks(
        rows.withColumn("_order", struct(*order)), keys, boundaries, max_boundaries
    )
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy("_block")
    carried = (
        with_blocks.filter("_is_cut")
        .groupBy(*block_keys)
        .agg(*(c.block_summary.alias(name) for name, c in columns.items()))
        .select(
            *block_keys,
            *(
                c.across_blocks(n, group_window).alias(f"_{n}")
                for n, c in columns.items()
            ),
        )
    )
    return (
        with_blocks.withColumns(
            {name: c.within_block(block_window) for name, c in columns.items()}
        )
        .join(broadcast(materialize(carried)), block_keys, "left")
        .select(
            *rows.columns,
            *(c.combine(col(n), col(f"_{n}")).alias(n) for n, c in columns.items()),
        )
    )


def _compute_block_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], block_rows: int
) -> DataFrame:
    """Return the sampled `order` values that form the block upper bounds of each oversized group."""
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows)
    sample = rows.select(*keys, struct(*order).alias("_order")).sample(
        fraction=samples_per_block / block_rows, seed=0
    )
    rank = row_number().over(Window.partitionBy(*keys).orderBy("_order"))
    boundaries = sample.withColumn("_rank", rank).filter(
        col("_rank") % samples_per_block == 0
    )
    return materialize(
        boundaries.groupBy(*keys).agg(expr("sort_array(collect_list(_order)) AS _cuts"))
    )


def _assign_blocks(
    rows: DataFrame, keys: Sequence[str], boundaries: DataFrame, max_boundaries: int
) -> DataFrame:
    """Assign each row a block index by a binary search of the boundaries, unrolled into projections."""
    rows = rows.join(broadcast(boundaries), list(keys), "left").withColumn(
        "_block", lit(0)
    )
    for power in reversed(range(max_boundaries.bit_length())):
        step = f"IF(get(_cuts, _block + {2**power - 1}) < _order, {2**power}, 0)"
        rows = rows.withColumn("_block", expr(f"_block + {step}"))
    return rows.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")


def _sum_before(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _add_block_offset(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def _build_max_function(column: str, last_row: int) -> BlockWindowFunction:
    def max_over(name: str, window: WindowSpec) -> Column:
        return F.max(name).over(window.rowsBetween(Window.unboundedPreceding, last_row))

    return BlockWindowFunction(
        lambda window: max_over(column, window), F.max(column), max_over, greatest
    )


def _build_offset_function(
    column: str, offset_fn: Callable, edge_agg_fn: Callable
) -> BlockWindowFunction:
    def offset_over(name: str, window: WindowSpec) -> Column:
        return offset_fn(name).over(window)

    edge_value = edge_agg_fn(column, "_order")
    return BlockWindowFunction(
        lambda window: offset_over(column, window), edge_value, offset_over, coalesce
    )
