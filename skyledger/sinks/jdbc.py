"""Typed tables in PostgreSQL or another JDBC-compatible SQL database."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType, VarcharType

from skyledger.operators.live_map import VIEW_NAME, latest_positions_sql
from skyledger.schemas import FLIGHT_EVENTS, TypedTable, build_schema
from skyledger.sinks.folders import validate_label

_STORED_BATCHES = TypedTable(
    "stored_batches", build_schema(batch_label=VarcharType(200)), key=("batch_label",)
)
_LABELLED_EVENTS = TypedTable(
    FLIGHT_EVENTS.name,
    StructType([*FLIGHT_EVENTS.columns, *_STORED_BATCHES.columns]),
    key=("id", "batch_label"),
)


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL settings. The defaults target PostgreSQL."""

    instant_type: str = "TIMESTAMP WITH TIME ZONE"
    has_window_functions: bool = True


@dataclass(frozen=True)
class JdbcDatabase:
    """Writes to a staging table in parallel, then copies the rows to the target table in one transaction.

    The copy deduplicates rows, because a task that is retried after committing stages its rows
    twice. The staging tables assume one writer per table.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str]
    dialect: Dialect = Dialect()
    max_connections: int = 32
    stores_nul: bool = False

    def ensure_history(self) -> None:
        """Create the history table if missing, and define the live-map view if the dialect supports it."""
        self._create(_STORED_BATCHES)
        self._create(_LABELLED_EVENTS)
        if self.dialect.has_window_functions:
            with self._transaction() as execute:
                execute(
                    f"CREATE OR REPLACE VIEW {VIEW_NAME} AS {latest_positions_sql(FLIGHT_EVENTS.name)}"
                )

    def ensure_snapshot(self, table: TypedTable) -> None:
        self._create(table)

    def append_history(self, df: DataFrame, label: str) -> None:
        """Append a batch and record its label in the same transaction.

        Each row keeps its message id. A new checkpoint can redeliver that message, so the table uses
        a composite primary key of id and batch label.
        """
        batch_exists_sql = f"SELECT 1 FROM {_STORED_BATCHES.name} WHERE batch_label = '{validate_label(label)}'"
        with self._connection() as connection:
            if connection.createStatement().executeQuery(batch_exists_sql).next():
                return
        insert_sql = self._stage(
            _LABELLED_EVENTS, df.withColumn("batch_label", F.lit(label))
        )
        with self._transaction() as execute:
            execute(f"INSERT INTO {_STORED_BATCHES.name} VALUES ('{label}')")
            execute(insert_sql)

    def replace(self, table: TypedTable, df: DataFrame, label: str) -> None:
        insert_sql = self._stage(table, df)
        with self._transaction() as execute:
            execute(f"DELETE FROM {table.name}")
            execute(insert_sql)

    def read(
        self, table: TypedTable, without: str | None = None, only: str | None = None
    ) -> DataFrame:
        """Read a table and cast its columns to their declared types.

        The history table is read in parallel over multiple connections. Its batches can be included
        (``only``) or excluded (``without``) by label prefix.
        """
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=10_000, **self.properties
        )
        if table == FLIGHT_EVENTS:
            bounds_sql = (
                f"(SELECT min(id) AS low, max(id) AS high FROM {table.name}) AS ids"
            )
            min_id, max_id = reader.option("dbtable", bounds_sql).load().first()
            reader.options(
                partitionColumn="id", lowerBound=min_id or 0, upperBound=max_id or 0
            )
        df = reader.options(
            dbtable=table.name, numPartitions=self.max_connections
        ).load()
        df = df.filter(~df["batch_label"].startswith(without)) if without else df
        df = df.filter(df["batch_label"].startswith(only)) if only else df
        return df.select(
            *(
                df[field.name].cast(field.dataType).alias(field.name)
                for field in table.schema
            )
        )

    def _stage(self, table: TypedTable, df: DataFrame) -> str:
        """Write ``df`` to the staging table and return the INSERT statement that copies it to the target table."""
        staging_table = f"{table.name}_staging"
        writer = df.select(*table.schema.names).write.options(
            numPartitions=self.max_connections, batchsize=10_000
        )
        writer.jdbc(
            self.url, staging_table, mode="overwrite", properties=dict(self.properties)
        )
        cast_exprs = ", ".join(
            f'CAST("{f.name}" AS {self._sql_type(f.dataType)}) AS {f.name}'
            for f in table.columns
        )
        column_names = ", ".join(table.schema.names)
        select_sql = f"SELECT DISTINCT {cast_exprs} FROM {staging_table}"
        return f"INSERT INTO {table.name} ({column_names}) SELECT {column_names} FROM ({select_sql}) AS staged"

    def _create(self, table: TypedTable) -> None:
        definitions = [f"{f.name} {self._sql_type(f.dataType)}" for f in table.columns]
        if table.key:
            definitions.append(f"PRIMARY KEY ({', '.join(table.key)})")
        if not self._exists(table):
            with self._transaction() as execute:
                execute(f"CREATE TABLE {table.name} ({', '.join(definitions)})")

    def _exists(self, table: TypedTable) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def _sql_type(self, data_type: DataType) -> str:
        return (
            self.dialect.instant_type
            if isinstance(data_type, TimestampType)
            else data_type.simpleString()
        )

    @contextmanager
    def _transaction(self) -> Iterator[Callable[[str], int]]:
        """Open a transaction and yield a function that executes a statement and returns the affected row count."""
        with self._connection() as connection:
            yield connection.createStatement().executeUpdate
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a connection through Spark's connection factory, so JARs passed to spark-submit are found."""
        spark_sql = self.spark._jvm.org.apache.spark.sql
        scala_properties = self.spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = spark_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, FLIGHT_EVENTS.name, scala_properties
        )
        connection = (
            spark_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()
