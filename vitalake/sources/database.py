"""JDBC source and sink for relational databases.

Executors read and write rows directly. The driver only handles key ranges, counts and the SQL statements
of a merge.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from vitalake.operators.frames import MaterializationScope, materialize
from vitalake.session import make_temp_path
from vitalake.sources.folders import HadoopPath
from vitalake.tables import SOURCE_TABLES

_DEFAULT_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "batchsize": "10000",
}
_KEY_STATS_SQL = "MIN(k) AS first_key, MAX(k) AS last_key, COUNT(k) AS n"
_HISTOGRAM_BUCKETS = 1024
_MAX_WRITE_ATTEMPTS = 3

# JDBC uses the hybrid Julian-Gregorian calendar, which skips ten days of October 1582 and has no years before 1.
_UNSUPPORTED_DATE_PREDICATE = (
    "(date({0}) BETWEEN '1582-10-05' AND '1582-10-14' OR year({0}) < 1)"
)


class UnsupportedValueError(ValueError):
    """Raised before anything is written if a value would not survive a round trip through the database."""


class Database:
    """A JDBC connection. ``options`` are Spark's JDBC options, such as ``user`` and ``password``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        schema: str | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self._options = {**_DEFAULT_OPTIONS, **(options or {})}
        self._prefix = f"{schema}." if schema else ""
        self._max_connections = max_connections
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._quote = self._dialect.quoteIdentifier
        self._jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def exists(self, name: str) -> bool:
        with self._transaction() as statement:
            return self._jdbc.JdbcUtils.tableExists(
                statement.getConnection(), self._spark_options(name)
            )

    def row_count(self, name: str) -> int:
        [(count,)] = self._whole_numbers(
            f"SELECT COUNT(*) AS n FROM {self._prefix}{name}"
        )
        return count

    def read(self, name: str, key: str | None = None) -> DataFrame:
        """Read a full table in parallel, range-partitioned on its integer key, using the database's column types.

        Partitions have roughly equal row counts regardless of key distribution, and together cover every
        possible key, including null. Filters on the result are pushed down to the database.
        """
        return self._read_in_ranges(
            self._prefix + name, self._quote(key or SOURCE_TABLES[name].key)
        )

    def first_rows(
        self, name: str, df: DataFrame, descending: Mapping[str, bool], limit: int
    ) -> DataFrame:
        """Push down a top-N query over ``df``, a filtered ``read``, sorting by the ``descending`` keys, nulls last.

        Strings sort by the database's collation. If the filter cannot be pushed down, ``df`` is returned unchanged.
        """
        condition = self._condition_of(df)
        if condition is None:
            return df

        def build_sort_expr(column: str) -> str:
            is_clob = self._type_of(df.schema[column]) == "CLOB"
            expr = (
                f"CAST({self._quote(column)} AS VARCHAR(32672))"
                if is_clob
                else self._quote(column)
            )
            return f"{expr} {'DESC' if descending[column] else 'ASC'} NULLS LAST"

        order_by = ", ".join(map(build_sort_expr, descending))
        query = f"SELECT * FROM {self._prefix}{name} WHERE {condition} ORDER BY {order_by} FETCH FIRST {limit} ROWS ONLY"
        return materialize(
            self.spark.read.jdbc(
                self.url, f"({query}) first_rows", properties=self._options
            )
        )

    def rows_with_keys(
        self, name: str, keys_df: DataFrame, key: str, scope: MaterializationScope
    ) -> DataFrame:
        """Read and materialize only the rows whose key is in ``keys_df``, which must have unique keys."""
        quoted_key = self._quote(key)
        with self._side_table(keys_df.select(key), key) as keys_table:
            query = f"SELECT t.* FROM {keys_table} k JOIN {self._prefix}{name} t ON t.{quoted_key} = k.{quoted_key}"
            return scope.save(
                self._read_in_ranges(f"({query}) matching", quoted_key, keys_table)
            )

    def replace(self, name: str, df: DataFrame, key: str) -> None:
        """Overwrite the table with ``df``, which must have unique keys, and index the key column.

        The old table is swapped out only once the new one is fully written, so a failed load loses no data.
        """
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        table_exists = self.exists(name)
        with self._side_table(
            df, key
        ) as staging_table, self._transaction() as statement:
            if table_exists:
                statement.execute(f"DROP TABLE {self._prefix}{name}")
            statement.execute(rename_sql.format(staging_table, name))

    def upsert(self, name: str, df: DataFrame, key: str) -> None:
        """Upsert ``df``, which must have unique keys, into the table in a single transaction.

        New columns are added to the table schema.
        """
        table = self._prefix + name
        columns = ", ".join(map(self._quote, df.columns))
        quoted_key = self._quote(key)
        existing_columns = self.spark.read.jdbc(
            self.url, table, properties=self._options
        ).columns
        with self._side_table(
            df, key
        ) as staging_table, self._transaction() as statement:
            for field in df.drop(*existing_columns).schema:
                statement.execute(
                    f"ALTER TABLE {table} ADD {self._quote(field.name)} {self._type_of(field)}"
                )
            statement.execute(
                f"DELETE FROM {table} WHERE {quoted_key} IN (SELECT {quoted_key} FROM {staging_table})"
            )
            statement.execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )

    def _read_in_ranges(
        self, table: str, key: str, keys_table: str | None = None
    ) -> DataFrame:
        boundaries = self._even_cuts(keys_table or table, key)
        if not boundaries:
            return self.spark.read.jdbc(self.url, table, properties=self._options)
        predicates = [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *(
                f"{key} >= {lower} AND {key} < {upper}"
                for lower, upper in zip(boundaries, boundaries[1:])
            ),
            f"{key} >= {boundaries[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )

    @contextmanager
    def _side_table(self, df: DataFrame, key: str) -> Iterator[str]:
        """Write ``df`` to a new, indexed staging table and yield its name. It is dropped on exit unless renamed."""
        name = f"incoming_{uuid.uuid4().hex[:16]}"
        try:
            self._write_exactly_once(name, df)
            with self._transaction() as statement:
                statement.execute(
                    f"CREATE UNIQUE INDEX {name}_key ON {self._prefix}{name} ({self._quote(key)})"
                )
            yield self._prefix + name
        finally:
            if self.exists(name):
                with self._transaction() as statement:
                    statement.execute(f"DROP TABLE {self._prefix}{name}")

    def _condition_of(self, df: DataFrame) -> str | None:
        """Compile a scan's filter to the database's SQL dialect, or return ``None`` if Spark cannot push it down."""
        plan = df._jdf.queryExecution().optimizedPlan()
        if plan.nodeName() != "Filter":
            return "1 = 1" if plan.nodeName() == "LogicalRelation" else None
        v2_expr = (
            self.spark._jvm.org.apache.spark.sql.catalyst.util.V2ExpressionBuilder(
                plan.condition(), True
            ).build()
        )
        compiled = (
            self._dialect.compileExpression(v2_expr.get())
            if v2_expr.isDefined()
            else v2_expr
        )
        return compiled.get() if compiled.isDefined() else None

    def _type_of(self, field: StructField) -> str:
        """Return the database column type that Spark maps ``field`` to."""
        data_type = self.spark._jvm.org.apache.spark.sql.types.DataType.fromJson(
            field.dataType.json()
        )
        return self._jdbc.JdbcUtils.getJdbcType(
            data_type, self._dialect
        ).databaseTypeDefinition()

    def _write_exactly_once(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to a new table, retrying the whole write if the row count does not match.

        Rows are duplicated when an executor is lost after its task commits but before it reports success to Spark.
        """
        options = {**self._options, "numPartitions": str(self._max_connections)}
        date_columns = [
            f"`{column}`"
            for column, dtype in df.dtypes
            if dtype.startswith(("date", "timestamp"))
        ]
        has_unsupported_date = F.expr(
            " OR ".join(
                ["false", *map(_UNSUPPORTED_DATE_PREDICATE.format, date_columns)]
            )
        )
        expected_count, unsupported_count = df.agg(
            F.count("*"), F.count_if(has_unsupported_date)
        ).first()
        if unsupported_count:
            raise UnsupportedValueError(
                f"{unsupported_count} rows have a date before the year 1 or from 5 to 14 October 1582."
            )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            df.write.jdbc(
                self.url, self._prefix + name, mode="overwrite", properties=options
            )
            if self.row_count(name) == expected_count:
                return
        raise RuntimeError(
            f"{name} does not hold the {expected_count} rows that were written to it."
        )

    def _even_cuts(self, table: str, key: str) -> list[int]:
        """Compute key boundaries that split the table into at most ``max_connections`` similarly sized partitions."""
        keys_sql = f"SELECT {key} AS k FROM {table}"
        [(min_key, max_key, total_rows)] = self._whole_numbers(
            f"SELECT {_KEY_STATS_SQL} FROM ({keys_sql}) all_keys"
        )
        rows_per_partition = total_rows / self._max_connections
        boundaries, cumulative_rows = [], 0
        for bucket_min, count in self._histogram(
            keys_sql, min_key, max_key, rows_per_partition / 4
        ):
            if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(bucket_min)
            cumulative_rows += count
        return boundaries

    def _histogram(
        self, keys_sql: str, min_key: int, max_key: int, max_rows: float
    ) -> Iterator[tuple[int, int]]:
        """Yield each bucket's minimum key and database row count in order, recursively splitting oversized buckets."""
        width = (max_key - min_key) // _HISTOGRAM_BUCKETS + 1
        bucket_sql = f"SELECT k, k - MOD(k, {width}) AS bucket FROM ({keys_sql}) all_keys WHERE k BETWEEN {min_key} AND {max_key}"
        buckets = self._whole_numbers(
            f"SELECT {_KEY_STATS_SQL} FROM ({bucket_sql}) bucketed GROUP BY bucket"
        )
        for bucket_min, bucket_max, count in sorted(buckets):
            if count > max_rows and bucket_min < bucket_max:
                yield from self._histogram(keys_sql, bucket_min, bucket_max, max_rows)
            else:
                yield bucket_min, count

    def _whole_numbers(self, query: str) -> list[tuple[int, ...]]:
        result_df = (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=query, **self._options)
            .load()
        )
        return [tuple(int(value or 0) for value in row) for row in result_df.collect()]

    def _spark_options(self, name: str):
        options = {**self._options, "url": self.url, "dbtable": self._prefix + name}
        return self._jdbc.JdbcOptionsInWrite(
            self.spark._jvm.PythonUtils.toScalaMap(options)
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement using Spark's connection factory; commit on success and roll back on error."""
        connection = self._dialect.createConnectionFactory(
            self._spark_options("any")
        ).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an empty embedded Derby database for trying out database loads without a server.

    It runs inside the driver process, so only a ``local`` session can use it.
    """
    database_dir = HadoopPath(spark, make_temp_path(spark, "database"))
    (database_dir / "derby.log").create()
    path = urlparse(database_dir.path).path
    java_system = spark._jvm.java.lang.System
    if java_system.getProperty("derby.stream.error.file") is None:
        java_system.setProperty("derby.stream.error.file", f"{path}/derby.log")
    return Database(spark, f"jdbc:derby:{path}/data;create=true")
