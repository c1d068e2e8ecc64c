"""Ingest an external lab's CSV exports, where headers vary between files and any line may be malformed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    size,
    url_decode,
    when,
    xxhash64,
)

from kitline.functions.dates import parse_tester_time
from kitline.functions.text import split_csv_line
from kitline.operators.frames import materialize, materialize_with_stats, union_all
from kitline.operators.joins import skew_safe_join, semi_join
from kitline.operators.running import with_row_index
from kitline.plans.quality.runs import EXPORT_COLUMNS, TIME_COLUMNS
from kitline.session import map_concurrently, new_scratch_path
from kitline.sources.folder import Location
from kitline.sources.stored import StoredTable
from kitline.sources.tables import Source, Tables

LINE_KEY = ["file_name", "line_no"]

_MAX_REPORTED_FILES = 20


class ChangedFileError(ValueError):
    """Raised when the content of a previously ingested file has changed."""


def ingest_csv_lines(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Ingest the raw export lines in the source's ``test_csv_lines`` table; see :func:`ingest`."""
    return ingest(
        Tables(spark, source).test_csv_lines,
        output or new_scratch_path(spark, "lab_runs"),
    )


def ingest_csv_files(
    spark: SparkSession,
    source: Location,
    output: Location,
    reload_changed: bool = False,
) -> DataFrame:
    """Recursively ingest the exports under the folder or glob ``source``; see :func:`ingest`."""
    return ingest(read_export_lines(spark, source), output, reload_changed)


def read_export_lines(spark: SparkSession, *paths: Location) -> DataFrame:
    """Read and number the lines of all files under ``paths`` in parallel. ``file_name`` is the full path."""
    lines = spark.read.text(list(map(str, paths)), recursiveFileLookup=True).select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("value").alias("line_text"),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
    )
    indexed_lines = with_row_index(
        lines, ["file_name"], ["file_block_start", "read_order"], "position"
    )
    return indexed_lines.select(
        "file_name", (col("position") + 1).alias("line_no"), "line_text"
    )


def ingest(
    lines: DataFrame, output: Location, reload_changed: bool = False
) -> DataFrame:
    """Validate raw lines, write three tables under ``output``, and return every data line with its status.

    ``runs`` holds the typed valid records, ``quarantine`` the invalid lines with their raw text, and ``files`` a
    manifest of each file and its missing header columns. Previously ingested files are skipped. If one has changed,
    an error is raised and nothing is loaded, unless ``reload_changed`` is set, in which case its rows are replaced.
    """
    spark = lines.sparkSession
    classified_lines = materialize(classify_lines(lines))
    records = classified_lines.where("line_no != 1")
    checksum = F.sum(xxhash64("line_no", "line_text").cast("decimal(20,0)")).alias(
        "checksum"
    )
    files = classified_lines.groupBy("file_name", "missing_columns").agg(
        count("*").alias("line_count"), checksum
    )
    manifest = StoredTable(spark, f"{output}/files")
    pending_files = materialize_with_stats(
        _find_pending_files(files, manifest.read(), reload_changed)
        if manifest.exists()
        else files
    )
    outputs = {
        "runs": records.where("status = 'ok'").select(
            *LINE_KEY, *EXPORT_COLUMNS.values()
        ),
        "quarantine": records.where("status != 'ok'").select(
            *LINE_KEY, "line_text", "status"
        ),
    }

    def upsert_pending_files(table_name: str) -> None:
        updates = union_all(
            [
                semi_join(outputs[table_name], pending_files, ["file_name"]),
                pending_files.rows.select("file_name"),
            ]
        )
        StoredTable(spark, f"{output}/{table_name}").upsert(
            updates, ["file_name"], delete_if=isnull("line_no")
        )

    # Update the manifest last, so that retrying an interrupted load replaces the same files' rows again.
    if pending_files.count or not manifest.exists():
        map_concurrently(spark, upsert_pending_files, outputs)
        manifest.upsert(pending_files.rows, ["file_name"])
    return records.select(*LINE_KEY, "status", *EXPORT_COLUMNS.values())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line using its file's header, adding a ``status`` and, for valid lines, the typed values."""
    headers = (
        lines.where("line_no = 1")
        .groupBy("file_name")
        .agg(F.min("line_text").alias("header_text"))
    )
    required_columns = lit(list(EXPORT_COLUMNS))
    parsed_headers = headers.withColumn(
        "header", split_csv_line("header_text")
    ).withColumn("missing_columns", array_except(required_columns, "header"))
    tokenized_df = skew_safe_join(lines, parsed_headers, ["file_name"]).withColumns(
        {
            "missing_columns": coalesce("missing_columns", required_columns),
            "fields": split_csv_line("line_text"),
        }
    )
    extracted_df = tokenized_df.withColumns(
        {
            f"raw_{column}": _get_field_by_header(name)
            for name, column in EXPORT_COLUMNS.items()
        }
    )
    typed_df = extracted_df.withColumns(
        {
            column: (
                parse_tester_time(f"raw_{column}")
                if column in TIME_COLUMNS
                else col(f"raw_{column}")
            )
            for column in EXPORT_COLUMNS.values()
        }
    )
    value_columns = [
        when(col("status") == "ok", col(column)).alias(column)
        for column in EXPORT_COLUMNS.values()
    ]
    return typed_df.withColumn("status", _line_status()).select(
        *LINE_KEY, "line_text", "missing_columns", "status", *value_columns
    )


def _find_pending_files(
    files: DataFrame, loaded_files: DataFrame, reload_changed: bool
) -> DataFrame:
    pending_files = files.join(
        loaded_files, ["file_name", "checksum"], "left_anti"
    ).select(files.columns)
    changed_files = pending_files.join(loaded_files, "file_name", "left_semi").orderBy(
        "file_name"
    )
    if not reload_changed and (
        names := [row.file_name for row in changed_files.head(_MAX_REPORTED_FILES)]
    ):
        raise ChangedFileError(
            f"Files have changed since they were loaded, among them: {', '.join(names)}"
        )
    return pending_files


def _get_field_by_header(header_name: str) -> Column:
    index = (array_position("header", header_name) - 1).cast("int")
    return nullif(get("fields", index), lit(""))


def _line_status() -> Column:
    is_invalid_start, is_invalid_end = (
        isnotnull(f"raw_{column}") & isnull(column) for column in TIME_COLUMNS
    )
    return (
        when(size("missing_columns") > 0, "missing_columns")
        .when(col("line_text") == "", "blank")
        .when(col("line_text") == col("header_text"), "header")
        .when(isnull("fields") | (size("fields") != size("header")), "bad_fields")
        .when(is_invalid_start | is_invalid_end, "bad_time")
        .otherwise("ok")
    )
