"""Joins optimised for skewed keys and highly selective lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, and the number of bits each key sets within one word.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_BITS_PER_KEY = 3


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `lookup` table with few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions. It only splits them if the join shares no shuffle with an upstream or downstream
    aggregation, which joining on a single struct key guarantees. The join is null-safe.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.join(keyed_lookup, join_key == F.col("_key"), how).drop("_key")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` on all columns of `keys_df`, using null-safe equality.

    A plain join would shuffle every row to keep only a few. A broadcast Bloom filter of bounded
    size drops most unmatched rows before the shuffle, and an exact join removes false positives.
    """
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys_df.columns]
    )
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    mask = F.lit(0)
    for i in range(1, _BLOOM_BITS_PER_KEY + 1):
        bit_index = (F.shiftrightunsigned(key_hash, 64 - 6 * i) % 64).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    candidates = df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    return lookup_join(candidates, keys_df.distinct(), keys_df.columns, "left_semi")
