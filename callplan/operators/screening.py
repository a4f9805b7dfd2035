"""Pre-filter a join with a size-bounded broadcast Bloom filter to avoid shuffling rows that cannot match."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

# The filter has at most 2**WORD_BITS 64-bit words, giving a false positive rate of about 5% at ten million keys.
WORD_BITS, BITS_PER_KEY = 20, 3


def screen(
    probe_df: DataFrame,
    build_df: DataFrame,
    join_key: str,
    word_col: str = "_word",
    bits_col: str = "_bits",
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose key may be in ``build_df`` and rows whose key definitely is not.

    ``join_key`` must have the same type in both. ``word_col`` and ``bits_col`` must not be columns of ``probe_df``.
    """
    key_hash = xxhash64(join_key)
    one = lit(1).cast("long")
    word_index = shiftrightunsigned(key_hash, 64 - WORD_BITS)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    bloom_filter = build_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    joined = probe_df.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    might_match = zeroifnull(bits_col).bitwiseAND(mask) == mask
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)
