"""Deterministic, hash-based sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.keyed import top_per_key


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` keys per stratum, or all keys of a smaller stratum, and add sampling weights.

    The keys with the lowest seeded hashes are selected, so the result is independent of row order and partitioning.
    """
    keys_df = df.select(stratum_col, key)
    sampled = top_per_key(
        keys_df,
        [stratum_col],
        [F.xxhash64(F.lit(seed), key), key],
        sample_size,
        "_luck",
    )
    stratum_sizes = keys_df.groupBy(stratum_col).agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, stratum_col).select(
        stratum_col,
        F.row_number()
        .over(Window.partitionBy(stratum_col).orderBy(key))
        .alias("draw_no"),
        key,
        "stratum_size",
        F.expr(f"stratum_size / least(stratum_size, {sample_size}) AS sample_weight"),
    )


def deterministic_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most ``sample_size`` of about ``total_rows`` rows, selected and ordered by a hash of the unique ``key``.

    Prefilters to about twice the sample size before sorting, which would otherwise fetch ``sample_size`` rows per task.
    """
    key_hash = F.xxhash64(key)
    return (
        df.where(F.pmod(key_hash, F.lit(max(total_rows, 1))) < 2 * sample_size)
        .orderBy(key_hash, key)
        .limit(sample_size)
    )
