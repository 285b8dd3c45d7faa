"""A DataFrame-backed Bloom filter that avoids shuffling rows that cannot match in a join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.execution import materialize

# The false positive rate is about 1 in 6 at this many keys per word, and 1 in 30 at half as many.
MAX_KEYS_PER_WORD = 16

_BITS_PER_KEY = 4


class KeyBloomFilter:
    """A blocked Bloom filter stored in at most `words` 64-bit rows, regardless of key length.

    Each key sets a few bits in one word, so a membership test is a single broadcast lookup.
    """

    def __init__(self, keys: DataFrame, words: int):
        hash_value = key_hash(keys.columns)
        self._slot = pmod(shiftrightunsigned(hash_value, 6 * _BITS_PER_KEY), words)
        self._bits = reduce(
            Column.bitwiseOR, (_bit_mask(hash_value, n) for n in range(_BITS_PER_KEY))
        )
        by_slot = keys.groupBy(self._slot.alias("_slot"))
        self._words = materialize(by_slot.agg(bit_or(self._bits).alias("_word")))

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        slot = self._words["_slot"]
        word = self._words["_word"]
        joined = df.join(broadcast(self._words), self._slot == slot, "left")
        might_match = coalesce(word, lit(0)).bitwiseAND(self._bits) == self._bits
        return joined.filter(might_match).drop(slot, word), joined.filter(
            ~might_match
        ).drop(slot, word)


def key_hash(key_cols: Sequence[str]) -> Column:
    """Hash key columns as strings, so that equal int and bigint values get the same hash."""
    return xxhash64(*(col(key).cast("string") for key in key_cols))


def _bit_mask(hash_value: Column, hash_index: int) -> Column:
    bit_position = shiftright(hash_value, 6 * hash_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
