"""Sample-based detection of hot keys, which have too many rows for a single task.

Operators use this only to choose an execution strategy for each key, so sampling never affects results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.session import get_shuffle_partitions

PROBED_SHARE = 0.01

SLICES_PER_TASK = 8
"""Hot keys are split into slices this many times smaller than an average task, since hash partitioning is uneven."""


def get_hot_key_slice_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each ``key_hash`` value that needs more than one slice to its slice count.

    There are fewer hot keys than slices, so the result size is bounded by the task count, not the data volume.
    """
    slice_count = SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sample_counts_df = (
        df.select(key_hash.alias("value"))
        .sample(PROBED_SHARE, seed=0)
        .groupBy("value")
        .count()
    )
    slice_size = sample_counts_df.agg(
        F.greatest(F.sum("count") / slice_count, F.lit(1))
    ).scalar()
    slice_counts_df = sample_counts_df.select(
        "value", F.ceil(F.col("count") / slice_size).alias("slices")
    )
    return dict(slice_counts_df.where("slices > 1").collect())


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the rows of all hot keys, or ``None`` if there are no hot keys."""
    hot_hashes = get_hot_key_slice_counts(df, F.xxhash64(*keys))
    return (
        F.expr(
            f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        )
        if hot_hashes
        else None
    )
