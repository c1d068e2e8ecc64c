"""A common interface for reading input tables from any supported source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from kitline.sources.database import Database
from kitline.sources.folder import (
    Location,
    get_first_and_last_file,
    read_parquet_column_names,
)
from kitline.sources.schemas import MANUFACTURING, SCHEMAS, require_columns


class Tables:
    """The input tables of a source, exposed as attributes: ``Tables(spark, "s3a://plant/erp").job_head``.

    The source is a directory containing ``<table>.parquet``, a :class:`Database`, a mapping from table name to
    DataFrame, or another ``Tables``. Keyword arguments override individual tables, so a job can be run
    on a what-if version of its input.
    """

    job_head: DataFrame
    job_mtl: DataFrame
    part_qty: DataFrame
    po_detail: DataFrame
    po_rel: DataFrame
    po_receipts: DataFrame
    supplier_master: DataFrame
    job_changes: DataFrame
    test_runs: DataFrame
    test_requests: DataFrame
    test_csv_lines: DataFrame
    part_master: DataFrame
    sales_orders: DataFrame

    def __init__(
        self, spark: SparkSession, source: Source, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self._source = source
        self._replacements = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"There is no input table named {name}.")
        return self.read(name)

    @property
    def manufacturing_jobs(self) -> DataFrame:
        """The manufacturing jobs in ``job_head``. The filter is pushed down to database sources."""
        return self.read("job_head", having={"job_type": MANUFACTURING})

    def read(
        self,
        name: str,
        types: Mapping[str, DataType | str] | None = None,
        having: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a table with its declared schema, applying any column type overrides in ``types``.

        ``having`` specifies exact-match filters on string columns. Raises an error listing any missing columns.
        """
        schema, having = SCHEMAS[name], having or {}
        if name in self._replacements:
            df = self._replacements[name]
        elif isinstance(self._source, Tables):
            return self._source.read(name, types, having)
        elif isinstance(self._source, Database):
            df = self._source.read(self.spark, name, schema.names, having)
        elif isinstance(self._source, Mapping):
            df = self._source[name]
        else:
            df = self._read_parquet(name, as_declared=not types)

        if types or df.schema != schema:
            column_types = {field.name: field.dataType for field in schema} | dict(
                types or {}
            )
            require_columns(df.columns, column_types, name)
            df = df.select(
                [
                    col(column).cast(data_type)
                    for column, data_type in column_types.items()
                ]
            )
        for column, value in having.items():
            df = df.where(col(column) == value)
        return df

    def create_views(self, *names: str) -> None:
        """Register the named tables as temporary views for ad hoc ``spark.sql`` queries."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def _read_parquet(self, name: str, as_declared: bool) -> DataFrame:
        """Read a Parquet table, validating that its first and last files contain every declared column.

        Spark silently fills missing columns with nulls. When files are named by date or sequence number, an added or
        dropped column is missing from one of the two. Setting ``as_declared`` skips the schema inference job.
        """
        schema = SCHEMAS[name]
        reader = self.spark.read.schema(schema) if as_declared else self.spark.read
        df = reader.parquet(f"{self._source}/{name}.parquet")
        for file in get_first_and_last_file(df):
            partition_columns = {
                column for column in schema.names if f"/{column}=" in file
            }
            require_columns(
                read_parquet_column_names(self.spark, file) | partition_columns,
                schema.names,
                f"{file} of {name}",
            )
        return df


Source = Location | Database | Mapping[str, DataFrame] | Tables
