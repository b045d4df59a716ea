"""Key-based ranking, deduplication, joins and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.frames import union_all


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark applies the limit
    in every input partition before the shuffle, so even a huge group sends only a few rows to its task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(f"{rank_col} <= {n}")


def latest_per_key(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``version_cols``. Nulls sort as oldest."""
    return top_per_key(
        df, keys, [F.desc(column) for column in version_cols], 1, "_rank"
    ).drop("_rank")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted: matching rows are replaced in full and new keys are inserted.

    If a key has several changes, the one with the greatest ``version_cols`` is applied. Without version columns,
    ``changes`` must be unique by key. Columns present on only one side are kept, and are null in the other side's rows.
    """
    unchanged = join_null_safe(target, changes.select(*keys), keys, "left_anti")
    return union_all(
        [
            unchanged,
            latest_per_key(changes, keys, *version_cols) if version_cols else changes,
        ]
    )
