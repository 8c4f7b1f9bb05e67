"""JDBC sink for storing the trip table in a relational database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.schemas import TRIP_SCHEMA, schema
from stopflow.sinks.table import TRIP_ORIGIN_SCHEMA, LoadId, conform_to_schema
from stopflow.workspace import materialize

_TRIP_COLUMNS_SQL = ", ".join(TRIP_SCHEMA.names)
_TRIP_DDL = "trip_id BIGINT, route_id BIGINT, vehicle_id BIGINT, service_key VARCHAR(64), direction VARCHAR(64)"
_ORIGIN_DDL = "origin VARCHAR(64)"
_LOADS_DDL = "writer VARCHAR(200) NOT NULL, load_no BIGINT NOT NULL, PRIMARY KEY (writer, load_no)"


@dataclass(frozen=True)
class DatabaseTripTable:
    """A five-column trip table accessed over JDBC, with the same atomic, idempotent loads as a file table.

    Spark's JDBC writer commits each partition separately, so executors write to a staging table and a single
    transaction then moves its rows to the target. That transaction also records the load in `<table>_loads`,
    and each row's source batch in `<table>_origins` so that a later load can replace it.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "trip"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def create_missing_tables(self) -> None:
        tables = {
            self.table: (_TRIP_DDL, ["trip_id"]),
            f"{self.table}_loads": (_LOADS_DDL, []),
            f"{self.table}_origins": (
                f"{_TRIP_DDL}, {_ORIGIN_DDL}",
                ["trip_id", "origin"],
            ),
        }
        with self._transaction() as connection:
            for name, (ddl, index_columns) in tables.items():
                if not _table_exists(connection, name):
                    for sql in (
                        f"CREATE TABLE {name} ({ddl})",
                        *[_create_index_sql(name, column) for column in index_columns],
                    ):
                        _execute_update(connection, sql)

    def has(self, load: LoadId) -> bool:
        query = f"SELECT 1 FROM {self.table}_loads WHERE writer = ? AND load_no = ?"
        with self._transaction() as connection, _prepare_statement(
            connection, query, load
        ) as statement:
            return statement.executeQuery().next()

    def append(
        self, rows: DataFrame, load: LoadId, replaces: DataFrame | None = None
    ) -> int:
        """Commit `rows` unless `load` is already committed, and return the number of rows inserted."""
        rows = conform_to_schema(
            rows, schema(TRIP_SCHEMA, TRIP_ORIGIN_SCHEMA), TRIP_ORIGIN_SCHEMA.names
        )
        if self.has(load):
            return 0
        origin_hash = F.sha2(
            F.to_json(F.struct(F.lit(load.writer), *TRIP_ORIGIN_SCHEMA.names)), 256
        ).alias("origin")
        numbered_rows = materialize(rows).select(
            F.monotonically_increasing_id().alias("row_no"),
            *TRIP_SCHEMA.names,
            origin_hash,
        )
        with ExitStack() as cleanup_stack:
            staging_table = self._scratch_table(
                cleanup_stack,
                f"row_no BIGINT, {_TRIP_DDL}, {_ORIGIN_DDL}",
                numbered_rows,
            )
            statements = []
            if replaces is not None:
                statements = self._withdrawal(
                    cleanup_stack,
                    conform_to_schema(
                        replaces, TRIP_ORIGIN_SCHEMA, TRIP_ORIGIN_SCHEMA.names
                    ).select(origin_hash),
                )
            # A retried task stages its rows twice; `row_no` distinguishes these from duplicates in the source data.
            deduplicated_subquery = f"(SELECT DISTINCT row_no, {_TRIP_COLUMNS_SQL}, origin FROM {staging_table}) staged"
            statements.append(
                f"INSERT INTO {self.table}_origins SELECT {_TRIP_COLUMNS_SQL}, origin FROM {deduplicated_subquery}"
            )
            with self._transaction() as connection:
                _execute_update(
                    connection,
                    f"INSERT INTO {self.table}_loads (writer, load_no) VALUES (?, ?)",
                    load,
                )
                for sql in statements:
                    _execute_update(connection, sql)
                return _execute_update(
                    connection,
                    f"INSERT INTO {self.table} ({_TRIP_COLUMNS_SQL}) SELECT {_TRIP_COLUMNS_SQL} FROM {deduplicated_subquery}",
                )

    def merge_loads(self, min_loads: int | None = None) -> None:
        """No-op: the database manages its own storage, so there is nothing to compact."""

    def read(self) -> DataFrame:
        """Read the five trip columns over parallel connections, partitioned by trip ID range."""
        query = f"SELECT MIN(trip_id), MAX(trip_id) FROM {self.table} WHERE trip_id > 0"
        with self._transaction() as connection, _prepare_statement(
            connection, query, None
        ) as statement:
            (bounds := statement.executeQuery()).next()
            lower_bound = bounds.getLong(1)
            upper_bound = bounds.getLong(2)
        rows = self.spark.read.jdbc(
            self.url,
            self.table,
            "trip_id",
            lower_bound,
            upper_bound,
            self.max_connections,
            properties=dict(self.properties),
        )
        return rows.select(
            [
                F.col(column.name).cast(column.dataType).alias(column.name)
                for column in TRIP_SCHEMA
            ]
        )

    def _withdrawal(self, cleanup_stack: ExitStack, origins: DataFrame) -> list[str]:
        """Stage `origins` and return the SQL statements that delete their rows.

        SQL can't delete only some of a set of identical rows, and other batches may have stored the same trip. All
        matching rows are therefore backed up and deleted, then the copies not being replaced are reinserted.
        """
        origin_filter = f"origin IN (SELECT origin FROM {self._scratch_table(cleanup_stack, _ORIGIN_DDL, origins)})"
        backup_table = self._scratch_table(cleanup_stack, f"row_no BIGINT, {_TRIP_DDL}")
        self._execute(_create_index_sql(backup_table, "trip_id"))

        def build_replaced_rows_clause(table_alias: str) -> str:
            return f"FROM {self.table}_origins gone WHERE {origin_filter} AND {_trip_match_condition('gone', table_alias)}"

        affected_rows_clause = f"FROM {self.table} WHERE EXISTS (SELECT 1 {build_replaced_rows_clause(self.table)})"
        duplicate_rank_query = f"SELECT COUNT(*) FROM {backup_table} twin WHERE twin.row_no <= kept.row_no AND {_trip_match_condition('twin', 'kept')}"
        retained_rows_clause = f"FROM {backup_table} kept WHERE ({duplicate_rank_query}) > (SELECT COUNT(*) {build_replaced_rows_clause('kept')})"
        return [
            f"INSERT INTO {backup_table} SELECT ROW_NUMBER() OVER (), {_TRIP_COLUMNS_SQL} {affected_rows_clause}",
            f"DELETE {affected_rows_clause}",
            f"INSERT INTO {self.table} ({_TRIP_COLUMNS_SQL}) SELECT {_TRIP_COLUMNS_SQL} {retained_rows_clause}",
            f"DELETE FROM {self.table}_origins WHERE {origin_filter}",
        ]

    def _scratch_table(
        self, cleanup_stack: ExitStack, ddl: str, rows: DataFrame | None = None
    ) -> str:
        """Create a staging table with any `rows` and return its name. It is dropped when `cleanup_stack` closes."""
        name = f"{self.table}_stage_{uuid.uuid4().hex[:16]}"
        self._execute(f"CREATE TABLE {name} ({ddl})")
        cleanup_stack.callback(self._execute, f"DROP TABLE {name}")
        if rows is not None:
            rows.coalesce(self.max_connections).write.jdbc(
                self.url, name, "append", dict(self.properties)
            )
        return name

    def _execute(self, sql: str) -> None:
        with self._transaction() as connection:
            _execute_update(connection, sql)

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark._jvm
        jdbc_properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _create_index_sql(table: str, column: str) -> str:
    return f"CREATE INDEX {table.rpartition('.')[2]}_by_{column} ON {table} ({column})"


def _trip_match_condition(left_alias: str, right_alias: str) -> str:
    return " AND ".join(
        f"{left_alias}.{name} = {right_alias}.{name}" for name in TRIP_SCHEMA.names
    )


@contextmanager
def _prepare_statement(connection, sql: str, load: LoadId | None) -> Iterator:
    with closing(connection.prepareStatement(sql)) as statement:
        if load is not None:
            statement.setString(1, load.writer)
            statement.setLong(2, load.number)
        yield statement


def _execute_update(connection, sql: str, load: LoadId | None = None) -> int:
    with _prepare_statement(connection, sql, load) as statement:
        return statement.executeUpdate()


def _table_exists(connection, name: str) -> bool:
    metadata = connection.getMetaData()
    normalized_name = (
        name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
    )
    schema_name, _, table = normalized_name.rpartition(".")
    with closing(
        metadata.getTables(None, schema_name or connection.getSchema(), table, None)
    ) as result_set:
        return result_set.next()
