"""Running and trailing totals, forward fills and as-of joins over groups of any size.

A window function sends a whole group to one task. These operators first range-partition the rows by key and
sort order into blocks of roughly equal size, so a large group spans many blocks. Each block is scanned
independently, starting from an aggregate of the preceding blocks for the same key. Only the first key in a
block can have preceding blocks, which limits those aggregates to one row per block.

The ordering columns must uniquely identify the rows within a key wherever their order matters.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitalake.operators.frames import materialize, alias_columns, union_all
from vitalake.operators.hot_keys import hot_key_condition
from vitalake.operators.keyed import join_null_safe
from vitalake.session import get_shuffle_partitions


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column | str],
) -> DataFrame:
    """Add a cumulative sum per key, including the current row, for each named integer expression in ``totals``."""
    blocks, block_window = _split_into_blocks(df, keys, order_by)
    with_offsets = _with_preceding_block_aggregates(
        blocks, keys, {name: F.sum(value) for name, value in totals.items()}, F.sum
    )
    window = block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        name: F.sum(value).over(window) + F.zeroifnull(f"_earlier_{name}")
        for name, value in totals.items()
    }
    return with_offsets.select(*df.columns, *alias_columns(sums))


def trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    days: int,
    totals: Mapping[str, str],
) -> DataFrame:
    """Return each row's keys, time and id, with ``totals`` summed per key over a trailing window of ``days``.

    Each total sums a non-null integer SQL expression. The window includes all rows with the same ``time_col``,
    which must not be null, and excludes rows exactly ``days`` older. Only hot keys incur the cost of being split
    into blocks, and in both cases the cost is independent of the number of rows in a window.
    """
    amounts = [f"bigint({amount}) AS {name}" for name, amount in totals.items()]
    timeline = materialize(df.selectExpr(*keys, time_col, id_col, *amounts))
    interval = f"INTERVAL {days} DAYS"

    def sum_over_window(subset: DataFrame) -> DataFrame:
        window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {time_col} RANGE BETWEEN UNBOUNDED PRECEDING AND"
        current = f"({window_prefix} CURRENT ROW)"
        expired = f"({window_prefix} {interval} PRECEDING)"
        sums = [
            f"sum({name}) OVER {current} - coalesce(sum({name}) OVER {expired}, 0) AS {name}"
            for name in totals
        ]
        return subset.selectExpr(*keys, time_col, id_col, *sums)

    def sum_in_blocks(subset: DataFrame) -> DataFrame:
        # Add each row at its timestamp and subtract it one interval later. Reads sort after updates at the same timestamp.
        add_event = [time_col, "false", *totals]
        expire_event = [
            f"{time_col} + {interval}",
            "false",
            *(f"-{name}" for name in totals),
        ]
        read_event = [time_col, "true", *("0L" for _ in totals)]
        events = f"stack(3, {', '.join(add_event + expire_event + read_event)}) AS ({time_col}, _reads, {', '.join(totals)})"
        sums = {f"_sum_{name}": name for name in totals}
        summed = running_totals(
            subset.selectExpr(*keys, id_col, events),
            keys,
            [time_col, "_reads", id_col],
            sums,
        )
        return (
            summed.where("_reads")
            .select(*keys, time_col, id_col, *sums)
            .withColumnsRenamed(sums)
        )

    is_hot = hot_key_condition(timeline, keys)
    if is_hot is None:
        return sum_over_window(timeline)
    return union_all(
        [
            sum_over_window(timeline.where(~is_hot)),
            sum_in_blocks(timeline.where(is_hot)),
        ]
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``output_col`` containing the last non-null ``value`` from the preceding rows with the same key."""
    blocks, block_window = _split_into_blocks(
        df, keys, [F.desc(c) if descending else c for c in order_by]
    )
    sort_key = F.when(F.isnotnull(value), F.struct(*order_by))
    last_in_block = (F.min_by if descending else F.max_by)(value, sort_key)
    with_preceding = _with_preceding_block_aggregates(
        blocks, keys, {output_col: last_in_block}, _last_non_null
    )
    window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.coalesce(_last_non_null(value).over(window), f"_earlier_{output_col}")
    return with_preceding.select(*df.columns, previous.alias(output_col))


def as_of_join(
    df: DataFrame,
    is_left: Column,
    is_right: Column,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    forward: bool = False,
) -> DataFrame:
    """Return the ``is_left`` rows, each with its as-of match among the ``is_right`` rows in the struct ``match``.

    Only rows with the same key match. By default, the match is the latest row at or before ``time_col``, with
    ties going to the highest ``id_col``. With ``forward``, it is the earliest row strictly after it, with ties
    going to the lowest. Null timestamps never match. To join two tables, union them first.
    """
    sides = F.array(
        F.when(is_left, True), F.when(is_right & F.isnotnull(time_col), False)
    )
    payload = F.struct(*(column for column in df.columns if column not in keys))
    timeline = (
        df.withColumn("_asks", F.explode(sides))
        .where("_asks IS NOT NULL")
        .withColumn("_offer", F.when(~F.col("_asks"), payload))
    )
    filled = with_previous_value(
        timeline,
        keys,
        [time_col, "_asks", id_col],
        "_offer",
        "match",
        descending=forward,
    )
    match = F.when(F.isnotnull(time_col), F.col("match"))
    return filled.where("_asks").select(*df.columns, match.alias("match"))


def _last_non_null(value: str) -> Column:
    return F.last(value, ignorenulls=True)


def _split_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, WindowSpec]:
    # Range boundaries are sampled, so materialize the result to ensure both passes see the same blocks.
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    return blocks, Window.partitionBy(*keys, "_block").orderBy(*order_by)


def _with_preceding_block_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add ``_earlier_<name>`` for each aggregate, combined over the key's preceding blocks."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combined = {f"_earlier_{name}": combine(name).over(window) for name in aggregates}
    prefix_aggregates = (
        blocks.groupBy(*keys, "_block")
        .agg(*alias_columns(aggregates))
        .select(*keys, "_block", *alias_columns(combined))
        .dropna(how="all", subset=list(combined))
    )
    # Use one task per block: hash partitioning would send several blocks to one task and leave others idle.
    partitioned = blocks.repartitionById(
        get_shuffle_partitions(blocks.sparkSession), "_block"
    )
    return join_null_safe(
        partitioned, F.broadcast(prefix_aggregates), [*keys, "_block"], "left"
    )
