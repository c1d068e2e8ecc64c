"""JDBC access to relational databases, with partitioned reads and transactional overwrites."""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from numbers import Number
from pathlib import Path

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StringType, StructType

from kitline.sources.folder import Location
from kitline.sources.schemas import normalize_column_names

# Names of the planning tables in the ERP database.
ERP_TABLE_NAMES = {
    "job_head": "erp.JobHead",
    "job_mtl": "erp.JobMtl",
    "part_qty": "erp.PartQty",
    "po_detail": "erp.PODetail",
    "po_rel": "erp.PORel",
}

# Partition column for parallel JDBC reads of each ERP table.
ERP_SPLIT_COLUMNS = {
    "job_head": "create_date",
    "job_mtl": "req_date",
    "part_qty": "on_hand_qty",
    "po_detail": "po_num",
    "po_rel": "po_num",
}

# SQL templates that create an empty table with the same columns, types and collations as another.
_EMPTY_COPY_SQL = "CREATE TABLE {copy} AS SELECT {columns} FROM {table} WHERE 1 = 0"
_EMPTY_COPY_SQL_BY_VENDOR = {
    "sqlserver": "SELECT {columns} INTO {copy} FROM {table} WHERE 1 = 0",
    "derby": f"{_EMPTY_COPY_SQL} WITH NO DATA",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, supplied by the caller and never printed, logged or persisted.

    Attributes:
        url: The JDBC URL.
        properties: Connection properties such as ``user`` and ``password``.
        table_names: Mapping from logical to physical table names. Unmapped names are used as is.
        split_by: The numeric or date partition column for parallel reads of each large table.
        connections: The maximum number of connections per read or write.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=ERP_TABLE_NAMES.copy)
    split_by: Mapping[str, str] = field(default_factory=ERP_SPLIT_COLUMNS.copy)
    connections: int = 16

    @classmethod
    def from_file(cls, path: Location) -> "Database":
        """Load the settings from a local JSON file whose keys match the class attributes."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    @property
    def vendor(self) -> str:
        """The database vendor, parsed from the JDBC URL."""
        return self.url.split(":")[1]

    def read(
        self,
        spark: SparkSession,
        name: str,
        columns: Sequence[str] = (),
        having: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a table, normalizing its column names to match ``columns``.

        Numeric and date filters are pushed down. String columns are wrapped in a no-op expression to block predicate
        pushdown, because the database collation may ignore case and trailing spaces. ``having`` maps columns to
        string values to push down anyway as a prefilter, which may also return inexact matches.
        """
        table = self.table_names.get(name, name)
        reader = self._reader(spark).option("dbtable", table)
        if name in self.split_by:
            column = self._quoted_column(spark, table, self.split_by[name])
            min_max = self._first_row(
                spark,
                f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}",
            )
            if min_max[0] is not None:
                lower_bound, upper_bound = (
                    math.floor(bound) if isinstance(bound, Number) else bound
                    for bound in min_max
                )
                bounds = {"lowerBound": lower_bound, "upperBound": upper_bound}
                reader = reader.options(
                    partitionColumn=column, numPartitions=self.connections, **bounds
                )
        df = reader.load()
        df = df.toDF(*normalize_column_names(df.columns, columns))
        # Use BETWEEN: with an equality, the optimizer would drop a later exact filter on the same value as redundant.
        for column, value in (having or {}).items():
            df = df.where(col(column).between(value, value))
        return df.withColumns(
            {
                string_column: concat(string_column, lit(""))
                for string_column in _get_string_columns(df)
            }
        )

    def totals(
        self, spark: SparkSession, name: str, column: str
    ) -> tuple[int, Number, int]:
        """Query the database for the row count, the sum of ``column`` to five decimal places, and its null count."""
        table = self.table_names.get(name, name)
        quoted = self._quoted_column(spark, table, column)
        aggregates = f"COUNT(*) AS all_rows, SUM(CAST({quoted} AS DECIMAL(28, 5))) AS total, COUNT({quoted}) AS filled"
        row_count, total, non_null_count = self._first_row(
            spark, f"SELECT {aggregates} FROM {table}"
        )
        return row_count, total or 0, row_count - non_null_count

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name using this database's JDBC dialect."""
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on any error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _quoted_column(self, spark: SparkSession, table: str, column: str) -> str:
        (resolved_name,) = normalize_column_names(
            [column], self._reader(spark).option("dbtable", table).load().columns
        )
        return self.quoted(spark, resolved_name)

    def _first_row(self, spark: SparkSession, query: str) -> tuple:
        return self._reader(spark).option("query", query).load().first()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": 10_000,
            "preferTimestampNTZ": True,
            **self.properties,
        }
        return spark.read.format("jdbc").options(**options)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table used as an output target; the JDBC counterpart of ``StoredTable``.

    Attributes:
        columns: The column names to normalize to on read.
        text_length: The length of string columns, used only when creating the table.
    """

    spark: SparkSession
    database: Database
    name: str
    columns: Sequence[str] = ()
    text_length: int | None = None

    def exists(self) -> bool:
        """Return whether the table can be queried. Connection failures raise instead of returning ``False``."""
        return self._can_query(self.name)

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.database.read(self.spark, self.name, self.columns)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table's rows, creating the table if it does not exist.

        Spark commits JDBC writes per task, so the executors write to a staging table and a single
        transaction then copies its rows to the target. The target table keeps its grants and indexes.
        """
        with self.staged(rows) as insert, self.database.transaction(
            self.spark
        ) as statement:
            statement.executeUpdate(f"DELETE FROM {self.name}")
            insert(statement)

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[Callable[[JavaObject], None]]:
        """Stage ``rows`` using this table's column types and yield a callback that inserts them into this table."""
        if not self.exists():
            self._create(rows.limit(0))
        rows = rows.toDF(
            *normalize_column_names(
                rows.columns, self.database.read(self.spark, self.name).columns
            )
        )
        columns = ", ".join(
            self.database.quoted(self.spark, name) for name in rows.columns
        )
        staging = f"{self.name}_staging_{uuid.uuid4().hex[:12]}"
        expected_count = rows.count()

        def insert(statement: JavaObject) -> None:
            inserted = statement.executeLargeUpdate(
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}"
            )
            # A task retried after committing writes duplicate rows to the staging table.
            if inserted != expected_count:
                raise RuntimeError(
                    f"Staged {inserted} rows instead of {expected_count}; {self.name} is unchanged."
                )

        ddl_template = _EMPTY_COPY_SQL_BY_VENDOR.get(
            self.database.vendor, _EMPTY_COPY_SQL
        )
        self._execute(
            ddl_template.format(copy=staging, columns=columns, table=self.name)
        )
        try:
            self._fill(staging, rows)
            yield insert
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _fill(self, name: str, rows: DataFrame, **options: str) -> None:
        writer = rows.write.options(
            numPartitions=self.database.connections, batchsize=10_000, **options
        )
        writer.jdbc(
            self.database.url,
            name,
            mode="append",
            properties=dict(self.database.properties),
        )

    def _create(self, empty_df: DataFrame) -> None:
        string_columns = _get_string_columns(empty_df) if self.text_length else []
        column_types = ", ".join(
            f"{column} VARCHAR({self.text_length})" for column in string_columns
        )
        self._fill(
            self.name,
            empty_df,
            **({"createTableColumnTypes": column_types} if string_columns else {}),
        )
        # createTableColumnTypes rejects NVARCHAR, and SQL Server's VARCHAR replaces characters outside its code page.
        for column in string_columns if self.database.vendor == "sqlserver" else []:
            quoted = self.database.quoted(self.spark, column)
            self._execute(
                f"ALTER TABLE {self.name} ALTER COLUMN {quoted} NVARCHAR({self.text_length})"
            )

    def _execute(self, sql: str) -> None:
        with self.database.transaction(self.spark) as statement:
            statement.executeUpdate(sql)

    def _can_query(self, name: str) -> bool:
        with self.database.transaction(self.spark) as statement:
            try:
                statement.executeQuery(f"SELECT 1 FROM {name} WHERE 1 = 0").close()
            except Py4JJavaError:
                return False
        return True


@dataclass(frozen=True)
class DatabaseTables:
    """Database tables with atomic multi-table appends; the JDBC counterpart of ``StoredTables``."""

    spark: SparkSession
    database: Database

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._table(name).exists()

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table and cast it to ``schema``. Each action on the result queries the database again."""
        df = self.database.read(self.spark, name, schema.names)
        return df.select([col(column.name).cast(column.dataType) for column in schema])

    def append(self, rows_by_table: Mapping[str, DataFrame]) -> None:
        """Append to all given tables in one transaction. Missing tables are created first and stay empty on failure."""
        with ExitStack() as stack:
            inserts = [
                stack.enter_context(self._table(name).staged(df))
                for name, df in rows_by_table.items()
            ]
            with self.database.transaction(self.spark) as statement:
                for insert in inserts:
                    insert(statement)

    def _table(self, name: str) -> DatabaseTable:
        return DatabaseTable(
            self.spark, self.database, self.database.table_names.get(name, name)
        )


def _get_string_columns(rows: DataFrame) -> list[str]:
    return [
        column.name for column in rows.schema if isinstance(column.dataType, StringType)
    ]
