"""Change detection between two copies of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.operators.frames import union_all
from vitalake.operators.keyed import join_null_safe
from vitalake.operators.narrowing import apply_bloom_filter

IS_NEW, IS_UPDATED = "_is_new", "_is_updated"


def row_hash(df: DataFrame, like: DataFrame) -> Column:
    """Return a 64-bit row hash over the schema of ``like``, treating columns missing from ``df`` as null."""
    exprs = [
        f"CAST({f'`{name}`' if name in df.columns else 'NULL'} AS {dtype})"
        for name, dtype in like.dtypes
    ]
    # xxhash64 skips nulls, so add null flags to distinguish (1, null) from (null, 1).
    return F.expr(f"xxhash64({', '.join(f'isnull({expr}), {expr}' for expr in exprs)})")


def find_changed_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    version_col: str | None = None,
) -> DataFrame:
    """Return the ``source_df`` rows that would change ``target_df``, flagged with ``IS_NEW`` and ``IS_UPDATED``.

    Values are compared exactly, and only target rows whose key is in the source are shuffled. Both tables must have
    unique keys. ``version_col`` exists in both and is excluded from the comparison: a row never overwrites one with
    a higher version, and a row with a null version inherits the target's. A row with neither flag only increases
    the version or populates a column missing from ``target_df``.
    """
    existing_df = apply_bloom_filter(target_df, source_df, keys).select(
        *keys, F.struct("*").alias("_held")
    )
    source_cols = {name: f"`{name}`" for name in source_df.columns}
    is_unchanged = " AND ".join(
        f"_held.`{name}` <=> {source_cols.get(name, 'NULL')}"
        for name in target_df.columns
        if name != version_col
    )
    flags = {
        IS_NEW: F.isnull("_held"),
        IS_UPDATED: F.expr(f"_held IS NOT NULL AND NOT ({is_unchanged})"),
    }
    change_conditions = [
        *flags,
        *(
            f"`{name}` IS NOT NULL"
            for name in source_df.columns
            if name not in target_df.columns
        ),
    ]
    flagged_df = join_null_safe(source_df, existing_df, keys, "left").withColumns(flags)
    if version_col:
        flagged_df = flagged_df.where(
            f"({version_col} < _held.{version_col}) IS NOT true"
        )
        flagged_df = flagged_df.withColumn(
            version_col, F.coalesce(version_col, f"_held.{version_col}")
        )
        change_conditions.append(f"{version_col} IS DISTINCT FROM _held.{version_col}")
    return flagged_df.where(" OR ".join(change_conditions)).drop("_held")


def find_mismatched_keys(
    original_df: DataFrame, copy_df: DataFrame, key: str
) -> DataFrame:
    """Return the keys whose rows differ between two tables, with ``in_original`` and ``in_copy`` flags.

    Both tables must have unique keys, and only the columns of ``original_df`` are compared. Each table is scanned
    once, and only keys and hashes are shuffled. Hashes of identical rows XOR to zero, so a hash collision
    (probability 1 in 2^64) would hide an update.
    """
    return (
        union_all(
            df.select(
                key,
                row_hash(df, like=original_df).alias("_hash"),
                F.lit(sign).alias("_sign"),
            )
            for df, sign in ((original_df, 1), (copy_df, -1))
        )
        .groupBy(key)
        .agg(F.sum("_sign").alias("_surplus"), F.bit_xor("_hash").alias("_checksum"))
        .where("_surplus != 0 OR _checksum != 0")
        .selectExpr(key, "_surplus >= 0 AS in_original", "_surplus <= 0 AS in_copy")
    )
