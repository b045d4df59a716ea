"""Optional per-table settings that filter, sort or limit an extract."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.frames import union_all
from vitalake.sources.database import Database
from vitalake.tables import (
    CHECKUPS,
    CUSTOMERS,
    READING_TABLES,
    SOURCE_TABLES,
    SourceTable,
    Tables,
)


@dataclass(frozen=True)
class SortOrder:
    """A sort on ``column`` (default: the table's cursor). Nulls sort last and ties are broken by ascending key."""

    column: str | None = None
    descending: bool = False


@dataclass(frozen=True)
class Selection:
    """The SQL predicate (``where``), sort orders (``order``) and row ``limit`` to apply to an extract."""

    where: str | None = None
    order: SortOrder | Sequence[SortOrder] = ()
    limit: int | None = None

    def descending(self, table: SourceTable) -> dict[str, bool]:
        """Map each sort column to whether it is descending, with the key as the final tiebreaker."""
        orders = (
            [self.order]
            if isinstance(self.order, SortOrder)
            else self.order or [SortOrder()]
        )
        directions = {
            order.column or table.cursor: order.descending for order in orders
        }
        directions.setdefault(table.key, False)
        return directions

    def apply(
        self, table: SourceTable, df: DataFrame, source: object = None
    ) -> DataFrame:
        """Filter, sort and limit ``df``, pushing the limit down if its ``source`` is a database."""
        if self.where:
            df = df.where(self.where)
        if self.limit and isinstance(source, Database):
            df = source.first_rows(table.name, df, self.descending(table), self.limit)
        if self.order or self.limit is not None:
            directions = self.descending(table).items()
            df = df.orderBy(
                *(
                    (F.desc_nulls_last if is_desc else F.asc_nulls_last)(name)
                    for name, is_desc in directions
                )
            )
        return df if self.limit is None else df.limit(self.limit)


_FROM_2020 = "checkup_date >= '2020-01-01'"
_NEWEST_FIRST = SortOrder(descending=True)

# Preset selections by table name.
RECENT_CHECKUPS = {CHECKUPS.name: Selection(where=_FROM_2020)}
SORTED_SELECTIONS = {
    CUSTOMERS.name: Selection(order=SortOrder()),
    CHECKUPS.name: Selection(order=_NEWEST_FIRST),
    **{table.name: Selection(order=_NEWEST_FIRST) for table in READING_TABLES},
}
NEWEST_ROWS = {
    CHECKUPS.name: Selection(_FROM_2020, _NEWEST_FIRST, limit=5_000),
    **{
        table.name: Selection(order=_NEWEST_FIRST, limit=10_000)
        for table in READING_TABLES
    },
}


def parse_selections(config: Mapping[str, Mapping]) -> dict[str, Selection]:
    """Parse selections from a config such as ``{"customers": {"order": {"descending": True}, "limit": 10}}``."""
    if unknown_tables := config.keys() - SOURCE_TABLES.keys():
        raise ValueError(
            f"These are not source tables: {', '.join(sorted(unknown_tables))}."
        )

    def parse_orders(spec: Mapping | Sequence[Mapping]) -> list[SortOrder]:
        return [
            SortOrder(**fields)
            for fields in ([spec] if isinstance(spec, Mapping) else spec)
        ]

    return {
        name: Selection(**{**options, "order": parse_orders(options.get("order", []))})
        for name, options in config.items()
    }


def apply_selection(
    table: SourceTable,
    df: DataFrame,
    selections: Mapping[str, Selection] | None,
    source: object = None,
) -> DataFrame:
    """Apply the table's entry in ``selections``, if it has one."""
    return (selections or {}).get(table.name, Selection()).apply(table, df, source)


def get_row_positions(tables: Tables) -> DataFrame:
    """Return the key, cursor and position of every row when each table's Parquet files are read sequentially.

    A row's position is its index within its file plus the row counts of the preceding files, which avoids
    re-sorting an already sorted table. Each table must be a plain scan of files written by a single job.
    """
    rows_df = union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{SOURCE_TABLES[name].key} AS row_id",
            f"{SOURCE_TABLES[name].cursor} AS sort_time",
            "_metadata.file_name",
            "_metadata.row_index",
        )
        for name, df in tables.items()
    )
    file_window = Window.partitionBy("table_name").orderBy(
        F.length("file_name"), "file_name"
    )
    file_counts_df = rows_df.groupBy("table_name", "file_name").count()
    offsets_df = file_counts_df.withColumn(
        "first_position", F.sum("count").over(file_window) - F.col("count") + 1
    )
    return rows_df.join(offsets_df, ["table_name", "file_name"]).selectExpr(
        "table_name",
        "row_id",
        "sort_time",
        "first_position + row_index AS row_position",
    )
