"""WARC archives: writing pages, making whole-file gzip archives seekable, and reading them in parallel.

An archive compressed as one gzip stream is not splittable, so one task must read it sequentially.
:func:`normalise_archives` does that once. Afterwards every record is a gzip member listed in a sidecar index, so many
tasks can read the same file and fetching a record costs one seek. Tasks open archives through pyarrow filesystems.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    format_string,
    isnotnull,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitline.llm.frames import let, sparse_join, with_struct_fields
from kitline.llm.warc_records import INDEX_SUFFIX, normalise, open_file, read_member
from kitline.operators.frames import materialize, materialize_with_stats
from kitline.session import get_shuffle_partitions
from kitline.sources.folder import Folder, Location

_RECORD_ID_FORMAT = "<urn:kitline:page:%s>"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
_RECORD_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, url string, date string, "
    "refers_to string, payload_bytes long, payload_digest string"
)
# Size of the archive split read by a single task, and the target size of a decompressed output batch.
_SPLIT_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    output_dir: Location,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``output_dir``.

    Each task writes one whole-file gzip stream, committed by Spark. The payload is the UTF-8 html, or empty if null.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes a response
    record and the others become revisit records. Duplicates of that row are also responses; null ids sort last.
    A null url is written as ``about:blank``, and line breaks in a url are percent-encoded.
    """
    html = coalesce(col("html").cast("string"), lit(""))
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), html.alias("html")
    )
    # Deduplicate on SHA-256, because the SHA-1 used for WARC digests has known collisions.
    pages = with_struct_fields(pages, struct(unhex(sha2("html", 256)).alias("content")))
    by_content = pages.where(octet_length("html") >= min_revisit_bytes).groupBy(
        "content"
    )
    canonical_ids = by_content.agg(
        F.min("page_id").alias("first_id"), count("*").alias("pages")
    )
    pages = sparse_join(
        pages,
        materialize_with_stats(canonical_ids.where("pages > 1").drop("pages")),
        "content",
        "left",
    )

    options = {
        "lineSep": "\r\n\r\n",
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    }
    pages.select(_format_record(fetched_at)).write.options(**options).format(
        "text"
    ).save(str(output_dir))


def normalise_archives(
    spark: SparkSession, source: Location, target: Location, level: int = 4
) -> DataFrame:
    """Rewrite each gzip archive under ``source`` into ``target``, with one member per record and a sidecar index.

    Inputs may have one or many gzip members; records are preserved byte for byte. ``<name>.warc.gz.idx`` holds one
    JSON line per record of ``<name>.warc.gz``. Output names derive from the source path and writes are atomic, so
    task retries and reruns are idempotent. ``level`` is the gzip compression level. A corrupt archive fails the job
    with an error naming the file. Returns ``source``, ``archive``, ``n_records`` and ``n_bytes`` for each file.
    """
    Folder(spark, target).make()
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(source))
    )
    stem = regexp_extract("path", r"([^/.]*)[^/]*$", 1)
    target_uri = quote(Folder(spark, target).qualified_path, safe="/:@")
    archive = format_string(
        "%s/%s-%s.warc.gz", lit(target_uri), stem, substring(sha2("path", 256), 1, 16)
    )
    manifest = materialize_with_stats(
        files.select(
            col("_metadata.file_path").alias("source"), archive.alias("archive")
        )
    )

    def rewrite_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                n_records, n_bytes = normalise(file["source"], file["archive"], level)
                yield pa.RecordBatch.from_pylist(
                    [{**file, "n_records": n_records, "n_bytes": n_bytes}]
                )

    partitioned = manifest.rows.repartitionByRange(max(manifest.count, 1), "source")
    return materialize(
        partitioned.mapInArrow(
            rewrite_archives,
            "source string, archive string, n_records long, n_bytes long",
        )
    )


def read_index(spark: SparkSession, archive_dir: Location) -> DataFrame:
    """List the records of normalised archives: ``archive``, ``offset``, ``length``, type, id and ``url``."""
    entries = spark.read.json(
        str(archive_dir),
        _INDEX_SCHEMA,
        mode="FAILFAST",
        pathGlobFilter=f"*{INDEX_SUFFIX}",
    )
    archive = regexp_replace("_metadata.file_path", rf"\{INDEX_SUFFIX}$", "")
    return entries.select(archive.alias("archive"), "*")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Fetch the records referenced by :func:`read_index` rows. Filter the index first to read a subset.

    Returns ``archive``, ``offset``, ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``,
    ``payload_bytes`` and the base32 SHA-1 ``payload_digest``, plus ``payload`` if ``payloads`` is true.
    Size and digest are computed from the bytes read; a revisit record reports those of the original payload.
    """
    schema = StructType.fromDDL(
        _RECORD_SCHEMA + (", payload binary" if payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for uri, members in groupby(entries, key=lambda entry: entry["archive"]):
            with open_file(uri) as archive:
                for member in members:
                    records.append(
                        member
                        | read_member(archive, member["offset"], member["length"])
                    )
                    batch_bytes += member["length"] + len(records[-1]["payload"] or b"")
                    if batch_bytes >= _SPLIT_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    split_id = floor(col("offset") / _SPLIT_BYTES)
    byte_ranges = index.select("archive", "offset", "length")
    byte_ranges = byte_ranges.repartition(
        get_shuffle_partitions(index.sparkSession), "archive", split_id
    )
    return byte_ranges.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch_records, schema
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`; null for any other id."""
    return regexp_extract(record_id, _RECORD_ID_FORMAT % r"(-?\d+)", 1).try_cast("long")


def _format_record(fetched_at: datetime) -> Column:
    """Format a page as a WARC record, excluding the trailing record separator."""
    html = col("html")
    is_revisit = isnotnull("first_id") & ~col("first_id").eqNullSafe(col("page_id"))
    url = regexp_replace(
        regexp_replace(coalesce("url", lit("about:blank")), "\r", "%0D"), "\n", "%0A"
    )
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = concat(
        lit(http_header),
        octet_length(html),
        lit("\r\n\r\n"),
        when(is_revisit, "").otherwise(html),
    )

    def add_warc_header(block: Column) -> Column:
        fields = {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": format_string(_RECORD_ID_FORMAT, "page_id"),
            "WARC-Date": lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": concat(
                lit("sha1:"), let(sha1(html), _hex_to_base32)
            ),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE_URI),
            "WARC-Refers-To": when(
                is_revisit, format_string(_RECORD_ID_FORMAT, "first_id")
            ),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(block),
        }
        lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
        return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), block)

    return let(block, add_warc_header)


def _hex_to_base32(digest: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, mapping every ten hex digits to eight characters."""
    groups = [
        lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
