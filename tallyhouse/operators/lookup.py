"""Skew-tolerant joins that select a join strategy from the measured table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tallyhouse.execution import materialize, materialize_as_table
from tallyhouse.operators.key_filter import MAX_KEYS_PER_WORD, KeyBloomFilter, key_hash

BROADCAST_LIMIT_SETTING = "spark.tallyhouse.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 << 20
_FIELD_BYTES = 16
_BUCKETS_PER_PARTITION = 4
_SAMPLES_PER_BUCKET = 32
_MAX_PUSHDOWN_KEYS = 500


class Lookup:
    """A materialized lookup table with a measured size and few rows per key.

    A small table is broadcast, which avoids shuffling the other side. Otherwise the other side is
    also materialized, then sampled to detect hot keys. Only those keys are salted, each across a
    number of tasks proportional to its row count.
    """

    def __init__(self, table: DataFrame, is_materialized: bool = False):
        self.table = table if is_materialized else materialize(table)
        self._size = _measure_table_size(self.table)

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table; `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        if self._size.fits_broadcast:
            return df.join(broadcast(self.table), list(keys), how)
        df = materialize_as_table(df)
        hot_keys = broadcast(_find_hot_keys(df, keys))

        def with_salt_counts(side: DataFrame) -> DataFrame:
            hashed = side.withColumn("_key", key_hash(keys)).join(
                hot_keys, "_key", "left"
            )
            return hashed.withColumn("_salts", coalesce("_salts", lit(1))).drop("_key")

        # Salt by row position in the scratch table, which is stable across task retries.
        position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        salted = with_salt_counts(df.withColumn("_salt", position_hash))
        salted = salted.withColumn("_salt", pmod("_salt", "_salts")).drop("_salts")
        replicated = with_salt_counts(self.table).selectExpr(
            "* EXCEPT (_salts)", "explode(sequence(0, _salts - 1)) AS _salt"
        )
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

    def join_unique(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join a DataFrame with no hot keys, skipping salting even if the lookup table is large."""
        table = broadcast(self.table) if self._size.fits_broadcast else self.table
        return df.join(table, list(keys), how)

    def join_wide(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like `join_unique` (`inner` or `left` only), for rows cheaper to rescan than to shuffle.

        If the table is too large to broadcast but a Bloom filter of its keys fits, only rows that
        pass the filter are shuffled. A left join then rescans `df` for the remaining rows.
        """
        if self._size.fits_broadcast or not self._size.filter_words:
            return self.join_unique(df, keys, how)
        candidates, unmatched = KeyBloomFilter(
            self.table.select(*keys), self._size.filter_words
        ).divide(df)
        joined = candidates.join(self.table, list(keys), how)
        return (
            joined
            if how == "inner"
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a single-use `Lookup`."""
    return Lookup(lookup).join(df, keys, how)


def prune_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prune rows not matching `keys` with a broadcast semi join or a Bloom filter, if either fits.

    The semi join is exact, while the Bloom filter may keep false positives. Pruning before a join
    prevents a batch from shuffling an entire stored table. `keys` is read twice, so it should come
    from a materialized DataFrame.
    """
    size = _measure_table_size(keys)
    if size.fits_broadcast:
        return df.join(broadcast(keys), keys.columns, "left_semi")
    if size.filter_words:
        df, _ = KeyBloomFilter(keys, size.filter_words).divide(df)
    return df


def push_down_key_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to the values in single-column `keys`, if there are few enough to push down.

    The values become a literal IN predicate, which is pushed down to the scan and skips row groups
    when the table is clustered by that column.
    """
    values = [row[0] for row in keys.distinct().take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(values) <= _MAX_PUSHDOWN_KEYS:
        return df.filter(col(keys.columns[0]).isin(values))
    return df


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that fills more than one bucket of a sample.

    Buckets are equal in size, so there are fewer hot keys than buckets. Sampling affects only how
    a join is balanced, never its result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_partitions * _BUCKETS_PER_PARTITION * _SAMPLES_PER_BUCKET
    fraction = min(1.0, sample_size / max(df.count(), 1))
    sample = df.select(key_hash(keys).alias("_key")).sample(fraction, seed=0)
    salt_counts = sample.groupBy("_key").agg(
        ceil(count("*") / _SAMPLES_PER_BUCKET).alias("_salts")
    )
    return materialize(salt_counts.filter("_salts > 1"))


@dataclass(frozen=True)
class _TableSize:
    """A table's row count and estimated size in bytes, with the broadcast limit in bytes."""

    rows: int
    bytes: int
    limit: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= self.limit

    @property
    def filter_words(self) -> int:
        """The word count of a `KeyBloomFilter` within the limit, or 0 if it would be saturated."""
        max_words = self.limit // (2 * _FIELD_BYTES)
        return (
            min(max_words, self.rows)
            if self.rows <= max_words * MAX_KEYS_PER_WORD
            else 0
        )


def _measure_table_size(table: DataFrame) -> _TableSize:
    size_exprs = [str(_FIELD_BYTES * len(table.columns))]
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType | StructType):
            size_exprs.append(f"coalesce(2 * octet_length(to_json({field.name})), 0)")
    row_count, size_bytes = table.selectExpr(
        "count(*)", f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).first()
    limit = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return _TableSize(row_count, size_bytes, int(limit))
