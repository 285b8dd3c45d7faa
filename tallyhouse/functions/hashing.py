"""Deterministic pseudorandom values and fingerprints, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import array, bit_xor, lit, pmod, xxhash64

_FINGERPRINT_WORDS = 3


def salted_hash(salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a 64-bit integer. Different salts produce independent hashes."""
    return xxhash64(lit(salt), *keys)


def hash_to_range(salt: str, key: Column | str, low: int, high: Column | int) -> Column:
    """Hash a key to an integer between `low` and `high`, inclusive."""
    return pmod(salted_hash(salt, key), high - low + 1) + low


def set_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group of distinct rows into an order-independent 192-bit fingerprint.

    The aggregation buffer is fixed-size and combines map-side, so groups can be arbitrarily large.
    """
    words = (
        bit_xor(salted_hash(f"fingerprint {i}", *columns))
        for i in range(_FINGERPRINT_WORDS)
    )
    return array(*words)
