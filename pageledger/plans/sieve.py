"""Exclude non-matching rows from a shuffle join using a Bloom filter of the other side's join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageledger.plans.lookups import Lookup, broadcast_limit
from pageledger.plans.scratch import materialize

# These values give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_BROADCAST_BYTES_PER_WORD = 32


def split_by_bloom_filter(
    df: DataFrame, lookup: Lookup, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup`` and rows whose key definitely isn't.

    Neither output is shuffled. Key columns must have the same types on both sides. The filter is capped at the
    broadcast limit: if the keys exceed its capacity, the first output contains more false positives.
    """
    return split_by_sized_bloom_filter(df, lookup.rows, lookup.count, key_cols)


def split_by_sized_bloom_filter(
    df: DataFrame, build_side: DataFrame, num_keys: int, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like ``split_by_bloom_filter``, for a ``build_side`` with about ``num_keys`` distinct keys. It is read once."""
    num_words = min(
        num_keys // _KEYS_PER_WORD + 1,
        broadcast_limit(df.sparkSession) // _BROADCAST_BYTES_PER_WORD,
    )
    if num_words < 1:
        return df, df.limit(0)
    key_hash = F.xxhash64(*key_cols)
    one = F.lit(1).cast("bigint")
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_positions = [
        F.shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )

    bloom_filter = materialize(
        build_side.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_taken")
        )
    )
    joined = df.withColumns({"_word": word_index, "_bits": bitmask}).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_taken").bitwiseAND(F.col("_bits")).eqNullSafe(F.col("_bits"))
    return tuple(
        joined.filter(condition).drop("_word", "_bits", "_taken")
        for condition in (might_match, ~might_match)
    )
