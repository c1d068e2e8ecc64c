"""Read and write CSV files with headers, using options that round-trip values losslessly."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if
from pyspark.sql.types import StructType

from kitline.functions.text import has_unclosed_quote
from kitline.session import map_concurrently
from kitline.sources.folder import Location
from kitline.sources.schemas import (
    TEXT,
    require_columns,
    normalize_column_names,
    build_schema,
)
from kitline.sources.versions import VersionLog

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless nullValue is
# overridden, so it is set to Unicode noncharacters, which are reserved for internal use and not expected in data.
_READ_OPTIONS = {**_DIALECT, "nullValue": "\ufdd0\ufdd1", "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: Location,
    schema: StructType,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` by header name from a CSV file, a directory or a published output.

    Name matching ignores case and underscores, and extra columns are dropped. Missing columns, type
    mismatches and inconsistent headers across files raise an error.

    Large files are split across tasks unless a value contains a line break. Published outputs record this in
    their manifest; other files are first scanned for it in parallel. ``multi_line=True`` skips the scan and uses
    one task per file. With ``multi_line=False``, a multiline record raises an error.
    """
    version_log = VersionLog(spark, path)
    manifest = version_log.latest()
    data_path = version_log.locate(manifest["parts"][0]) if manifest else str(path)

    is_multiline = multi_line or manifest.get("multi_line")
    if is_multiline is None:
        is_multiline = (
            spark.read.text(data_path).where(has_unclosed_quote("value")).count() > 0
        )
    if is_multiline and multi_line is False:
        raise ValueError(f"A record in {path} spans lines, or a quote is never closed.")

    options = {**_READ_OPTIONS, "multiLine": is_multiline}
    header = (
        manifest.get("header") or spark.read.options(**options).csv(data_path).columns
    )
    column_names = normalize_column_names(header, schema.names)
    require_columns(column_names, schema.names, str(path))
    column_types = [
        schema[name].dataType if name in schema.names else TEXT for name in column_names
    ]
    reader = spark.read.schema(build_schema(**dict(zip(header, column_types))))
    return (
        reader.options(**options, enforceSchema=False)
        .csv(data_path)
        .toDF(*column_names)
        .select(schema.names)
    )


def publish_csv(df: DataFrame, folder: Location) -> None:
    """Publish ``df`` as CSV, replacing the previous output in ``folder``. An empty DataFrame still writes a header."""
    version_log = VersionLog(df.sparkSession, folder)
    previous_manifest = version_log.latest()
    part = version_log.new_part(previous_manifest)
    observation = Observation()
    row_text = concat_ws(
        "",
        *[col(f"`{name}`") for name, data_type in df.dtypes if data_type == "string"],
    )
    observed = df.observe(
        observation,
        count_if(row_text.contains("\n") | row_text.contains("\r")).alias("broken"),
    )
    observed.write.options(**_WRITE_OPTIONS).csv(version_log.locate(part))
    version_log.publish(
        previous_manifest,
        [part],
        header=df.columns,
        multi_line=bool(observation.get.get("broken")),
    )


def publish_csvs(folder: Location, **outputs: DataFrame) -> None:
    """Publish multiple outputs concurrently, each to a subdirectory named after its keyword."""
    spark = next(iter(outputs.values())).sparkSession
    map_concurrently(
        spark, lambda name: publish_csv(outputs[name], f"{folder}/{name}"), outputs
    )


def is_published(spark: SparkSession, folder: Location) -> bool:
    """Return whether ``folder`` contains a committed output."""
    return bool(VersionLog(spark, folder).latest())
