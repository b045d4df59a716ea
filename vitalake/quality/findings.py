"""Row-level reports of check failures, so that the rows can be corrected at the source."""

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from vitalake.operators.frames import union_all
from vitalake.operators.lookup import lookup_join
from vitalake.plans.staging import IS_USABLE_CHECKUP
from vitalake.quality.checks import AcceptedValues, Between, Check, NotNull, RowCheck
from vitalake.tables import CHECKUPS, CHILD_TABLES, CUSTOMERS, Tables


def find_missing_values(tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """Return one row per violation of a ``NotNull`` check in ``checks``."""
    return _find_failing_cells(tables, checks, NotNull, lambda check: [])


def find_unaccepted_values(tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """Return one row per violation of an ``AcceptedValues`` check in ``checks``, with its ``found_value``."""
    return _find_failing_cells(
        tables,
        checks,
        AcceptedValues,
        lambda check: [f"string({check.column}) AS found_value"],
    )


def find_out_of_range_values(tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """Return one row per violation of a ``Between`` check in ``checks``, with its ``found_value`` and ``side``."""

    def build_detail_exprs(check: Between) -> list[str]:
        return [
            f"CAST({check.column} AS decimal(12,2)) AS found_value",
            f"if({check.column} < {check.low}, 'below', 'above') AS side",
        ]

    return _find_failing_cells(tables, checks, Between, build_detail_exprs)


def _find_failing_cells(
    tables: Tables,
    checks: Iterable[Check],
    check_type: type[RowCheck],
    build_detail_exprs: Callable[..., list[str]],
) -> DataFrame:
    """Find all ``check_type`` violations in one scan per table, using the table's first column as the row ID."""
    checks_by_table = defaultdict(list)
    for check in checks:
        if isinstance(check, check_type):
            checks_by_table[check.table].append(check)

    def build_violation_expr(check: RowCheck) -> str:
        fields = ", ".join(
            [f"'{check.column}' AS column_name", *build_detail_exprs(check)]
        )
        return f"if({check.violation}, struct({fields}), NULL)"

    def scan_table(name: str, df: DataFrame, table_checks: list[RowCheck]) -> DataFrame:
        failing_df = df.where(" OR ".join(check.violation for check in table_checks))
        violations_expr = (
            f"inline(array({', '.join(map(build_violation_expr, table_checks))}))"
        )
        return failing_df.selectExpr(
            f"'{name}' AS table_name", f"{df.columns[0]} AS row_id", violations_expr
        )

    violations = union_all(
        scan_table(name, tables[name], table_checks)
        for name, table_checks in checks_by_table.items()
    )
    return violations.where("column_name IS NOT NULL")


def find_orphans(raw: Tables) -> DataFrame:
    """Return checkups and readings whose parent row is missing or is dropped by staging."""
    joined_dfs = []
    for parent, is_staged in (
        (CUSTOMERS, "true"),
        (CHECKUPS, f"coalesce({IS_USABLE_CHECKUP}, false)"),
    ):
        parents = raw[parent.name].selectExpr(
            f"{parent.key} AS parent_id", f"{is_staged} AS is_staged"
        )
        children = union_all(
            raw[table.name].selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.key} AS row_id",
                f"{parent.key} AS parent_id",
            )
            for table in CHILD_TABLES
            if table.parent is parent
        )
        joined_dfs.append(
            lookup_join(
                children.where("parent_id IS NOT NULL"), parents, ["parent_id"], "left"
            )
        )
    return (
        union_all(joined_dfs)
        .where("is_staged IS NOT true")
        .selectExpr(
            "table_name",
            "row_id",
            "parent_id",
            "if(is_staged IS NULL, 'parent_missing', 'parent_dropped') AS reason",
        )
    )
