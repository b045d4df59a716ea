"""Detection of frequent and duplicate values without counting every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.frames import union_all
from vitalake.operators.narrowing import apply_bloom_filter

NUM_BUCKETS = 4096


def find_frequent_values(
    df: DataFrame, group_col: str, value_col: str, min_percent: int
) -> DataFrame:
    """Return the values that account for at least ``min_percent`` of their group's non-null values.

    The returned ``count`` and ``total`` are exact. The first pass counts hash buckets, shuffling at most
    ``NUM_BUCKETS`` counters per group and task. A frequent value's bucket is also frequent, and a group has at most
    100 / ``min_percent`` such buckets, so they can be broadcast as long as there are few groups. The second pass
    counts only the values in those buckets (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    is_frequent = f"count * 100 >= total * {min_percent}"
    bucketed_df = df.where(F.isnotnull(value_col)).withColumn(
        "bucket", F.pmod(F.xxhash64(value_col), F.lit(NUM_BUCKETS))
    )
    frequent_buckets_df = (
        bucketed_df.groupBy(group_col, "bucket")
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy(group_col)))
        .where(is_frequent)
        .drop("count")
    )
    candidates_df = bucketed_df.join(
        F.broadcast(frequent_buckets_df), [group_col, "bucket"]
    )
    return (
        candidates_df.groupBy(group_col, value_col, "total").count().where(is_frequent)
    )


def have_duplicates(dfs: Sequence[DataFrame]) -> list[bool]:
    """Return whether each single-column integer DataFrame has duplicate non-null values. The result is exact.

    Each range of 64 consecutive integers shares a bitmap, and contains a duplicate if it has more rows than set bits.
    Sequential IDs are clustered in their files, so this shuffles up to 64 times fewer rows than counting each ID.
    """
    if not dfs:
        return []
    values_df = union_all(
        df.toDF("number").selectExpr(f"{index} AS origin", "bigint(number) AS number")
        for index, df in enumerate(dfs)
    )
    bitmaps_df = (
        values_df.dropna()
        .groupBy("origin", F.shiftright("number", 6))
        .agg(
            F.expr(
                "count(*) > bit_count(bit_or(shiftleft(1L, int(number & 63)))) AS hides_repeat"
            )
        )
    )
    indices_with_duplicates = {
        index
        for (index,) in bitmaps_df.where("hides_repeat")
        .select("origin")
        .distinct()
        .collect()
    }
    return [index in indices_with_duplicates for index in range(len(dfs))]


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows like ``df.distinct()``, optimized for tables whose integer ``key`` is mostly unique.

    Duplicate rows share a key, so only rows whose bitmap indicates a duplicate are shuffled; see ``have_duplicates``.
    """
    duplicate_ranges_df = _build_key_bitmaps(df, key).where(
        "size > coalesce(bit_count(bits), 1)"
    )
    if duplicate_ranges_df.isEmpty():
        return df
    bucketed_df = df.withColumn("_bitmap", F.shiftright(F.col(key).cast("bigint"), 6))
    candidates_df, unique_df = (
        apply_bloom_filter(bucketed_df, duplicate_ranges_df, ["_bitmap"], invert).drop(
            "_bitmap"
        )
        for invert in (False, True)
    )
    return unique_df.union(candidates_df.distinct())


def count_matches(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> tuple[int, int]:
    """Return the total and matched row counts of a left join on ``join_keys``.

    A single integer key that is unique in both tables is matched using bitmaps; see ``have_duplicates``.
    """
    if len(join_keys) == 1 and all(
        dict(df.dtypes).get(join_keys[0]) in ("int", "bigint")
        for df in (left_df, right_df)
    ):
        right_bitmaps_df = _build_key_bitmaps(right_df, join_keys[0]).toDF(
            "_bitmap", "other_size", "other_bits"
        )
        joined_df = _build_key_bitmaps(left_df, join_keys[0]).join(
            right_bitmaps_df, "_bitmap", "left"
        )
        row_count, matched_count, duplicate_range_count = joined_df.selectExpr(
            "zeroifnull(sum(size))",
            "zeroifnull(sum(bit_count(bits & other_bits)))",
            "count_if(size > bit_count(bits) OR other_size > bit_count(other_bits))",
        ).first()
        if not duplicate_range_count:
            return row_count, matched_count
    right_keys_df = right_df.select(*join_keys, F.lit(True).alias("_matched"))
    return tuple(
        left_df.join(right_keys_df, list(join_keys), "left")
        .agg(F.count("*"), F.count("_matched"))
        .first()
    )


def _build_key_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Return the row count (``size``) and bitmap (``bits``) per range of 64 keys; null keys have a null bitmap."""
    key_expr = f"bigint(`{key}`)"
    bits = F.expr(f"bit_or(shiftleft(1L, int({key_expr} & 63))) AS bits")
    return df.groupBy(F.expr(f"shiftright({key_expr}, 6) AS _bitmap")).agg(
        F.count("*").alias("size"), bits
    )
