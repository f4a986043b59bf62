"""Selective joins between a corpus and a lookup table that avoid shuffling the non-matching rows.

A lookup too large to broadcast is summarised by a blocked Bloom filter (Putze, Sanders and Singler, 2007): each
key sets a few bits in one 64-bit word. The filter is a table of at most `SIEVE_WORDS` rows regardless of the
lookup's size, so it can always be broadcast, and it is built and probed with built-in functions only. It has no
false negatives, and the exact join that follows eliminates the few false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from ledgerlens.operators.joins import salted_join
from ledgerlens.workspace import checkpoint, fits_broadcast

SIEVE_WORDS = 1 << 19
BITS_PER_KEY = 4

# Above this many keys per word, the false positive rate exceeds 50%.
MAX_KEYS_PER_WORD = 30


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: bool = False,
) -> DataFrame:
    """Join on a non-null `key` that has the same type on both sides. `how` is inner, semi or left.

    The lookup is materialised once and its size determines the strategy. A small lookup is broadcast, a larger
    one is joined only to the rows that pass its Bloom filter, and one that would saturate the filter is joined
    to all rows. The result is the same in each case. With `hot_keys`, the shuffle join is salted to spread
    skewed keys across tasks.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)

    def shuffle_join(df: DataFrame) -> DataFrame:
        return (
            salted_join(df, lookup, [key], how)
            if hot_keys
            else df.join(lookup.hint("merge"), key, how)
        )

    if lookup.count() > SIEVE_WORDS * MAX_KEYS_PER_WORD:
        return shuffle_join(rows)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, key)
    joined = shuffle_join(candidates)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose `key` may be in `lookup` and those whose key definitely is not. Neither is shuffled."""
    key_hash = xxhash64(key)
    word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % SIEVE_WORDS
    bitmask = _bits(key_hash)
    bloom_filter = checkpoint(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def _bits(key_hash: Column) -> Column:
    """Return a 64-bit mask with one bit set for each of the hash's lowest `BITS_PER_KEY` six-bit groups."""
    positions = (
        shiftright(key_hash, 6 * group).bitwiseAND(63).cast("int")
        for group in range(BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
