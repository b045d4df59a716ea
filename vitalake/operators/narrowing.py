"""Bloom filters for prefiltering a large table by key before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 1 << 20
"""Maximum number of rows (two longs each) in the broadcast filter, regardless of the number of keys."""


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], others: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose keys are in ``keys_df``, plus false positives; ``others`` inverts the filter.

    The result is approximate, so an exact join must follow. The false positive rate is about 1% at three million
    keys, and increases beyond that.
    """
    types = dict(df.dtypes)
    word_index, bitmask, might_contain = _bloom_filter_exprs(
        [f"try_cast(`{key}` AS {types[key]})" for key in keys]
    )
    bloom_filter = keys_df.groupBy(F.expr(word_index).alias("_word")).agg(
        F.bit_or(F.expr(bitmask)).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(might_contain),
        "left_anti" if others else "left_semi",
    )


def bloom_filter_sql(
    relation: str, keys_relation: str, keys: Sequence[str], others: bool = False
) -> str:
    """Build the SQL equivalent of ``apply_bloom_filter`` for a view. Both relations must have the same key types."""
    word_index, bitmask, might_contain = _bloom_filter_exprs(
        [f"`{key}`" for key in keys]
    )
    filter_query = f"SELECT {word_index} _word, bit_or({bitmask}) _bits FROM {keys_relation} GROUP BY {word_index}"
    how = "ANTI" if others else "SEMI"
    return f"SELECT /*+ BROADCAST(marked) */ * FROM {relation} {how} JOIN ({filter_query}) marked ON {might_contain}"


def _bloom_filter_exprs(keys: Sequence[str]) -> tuple[str, str, str]:
    """Return SQL expressions for a row's word index, its bitmask within that word, and the membership test."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"(shiftright({key_hash}, 12) & {BLOOM_FILTER_WORDS - 1})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    return (
        word_index,
        bitmask,
        f"{word_index} = _word AND ({bitmask} & _bits) = {bitmask}",
    )
