"""Parquet tables with atomic overwrite, append and upsert operations."""

from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from kitline.operators.frames import MaterializedFrame, estimated_size
from kitline.operators.joins import (
    skew_safe_join,
    semi_join,
    bloom_filter_predicate,
    prefilter_by_keys,
    key_pushdown_predicate,
)
from kitline.session import broadcast_limit
from kitline.sources.folder import Location
from kitline.sources.versions import Manifest, VersionLog

# Pending upserts are merged on read until this many accumulate and trigger compaction.
MAX_PENDING_UPSERTS = 16

# Tiered compaction factor: this many appends are merged into one part, and likewise at each higher tier.
APPENDS_PER_MERGE = 16


class Target(Protocol):
    """A table that a result can be published to."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self) -> DataFrame:
        """Read the table's rows."""

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``."""


class StoredTable:
    """A versioned, merge-on-read Parquet table.

    Appends and upserts write only the incoming rows, so their cost scales with batch size rather than table
    size. Rows are sorted by key, so lookups skip most files using Parquet statistics, and compaction
    rewrites only the files that contain upserted keys.

    Writes may include a monotonically increasing ``batch`` ID. The table records the last committed ID and
    skips batches that are already committed, making replays and restarts idempotent.
    """

    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self.spark = spark
        self.versions = VersionLog(spark, folder)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions.latest())

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self.versions.current()["version"]

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, if any."""
        return self.versions.latest().get("batch")

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        return self._read()

    def read_matching(self, lookup: MaterializedFrame, key: Sequence[str]) -> DataFrame:
        """Read the rows that match ``lookup`` on ``key``, which must be all or part of the upsert key.

        Predicate pushdown limits the scan to the relevant key ranges. A small lookup avoids shuffling the table;
        otherwise a prefilter drops most non-matching rows before the shuffle.
        """
        key_predicate = key_pushdown_predicate(lookup, key)
        return self._read(
            lambda rows: semi_join(
                prefilter_by_keys(rows.where(key_predicate), lookup, key), lookup, key
            )
        )

    def replace(
        self, rows: DataFrame, batch: int | None = None, key: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``rows``. Pass ``key`` to cluster them for later lookups or upserts."""
        manifest = self.versions.latest()
        if not _is_batch_committed(manifest, batch):
            self._publish(
                manifest,
                [self._write(manifest, _range_partition_by_key(rows, key))],
                rows.schema,
                batch,
            )

    def append(
        self, rows: DataFrame, batch: int | None = None, key: Sequence[str] = ()
    ) -> None:
        """Append ``rows``, creating the table if needed. Pass ``key`` to cluster them for later lookups."""
        if _is_batch_committed(self.versions.latest(), batch):
            return
        self.compact()
        manifest = self.versions.latest()
        schema = _schema_from_manifest(manifest) if manifest else rows.schema
        parts = [
            *manifest.get("parts", []),
            self._write(
                manifest,
                _range_partition_by_key(_conform_to_schema(rows, manifest), key),
            ),
        ]

        appends = tier_appends = manifest.get("appends", 0) + 1
        while tier_appends % APPENDS_PER_MERGE == 0:
            merged_df = _range_partition_by_key(
                self._scan(schema, parts[-APPENDS_PER_MERGE:]), key
            )
            parts[-APPENDS_PER_MERGE:] = [self._write(manifest, merged_df)]
            tier_appends //= APPENDS_PER_MERGE
        self._publish(manifest, parts, schema, batch, appends=appends)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        delete_if: Column | None = None,
        batch: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with a matching ``key`` and creating the table if needed.

        Rows that satisfy ``delete_if`` are tombstones: they delete the existing rows for their key and are not inserted.
        Key matching is null-safe.
        """
        manifest = self.versions.latest()
        if _is_batch_committed(manifest, batch):
            return
        is_deleted = (
            lit(False) if delete_if is None else coalesce(delete_if, lit(False))
        )
        if not manifest:
            self.replace(rows.where(~is_deleted), batch, key)
            return
        if manifest["upserts"] and manifest["key"] != list(key):
            raise ValueError(
                f"The table is keyed by {manifest['key']}, not by {list(key)}."
            )

        metadata_columns = {
            "_deleted": is_deleted,
            "_after": lit(manifest["version"]).cast("long"),
        }
        part = self._write(
            manifest,
            _conform_to_schema(rows, manifest)
            .withColumns(metadata_columns)
            .sortWithinPartitions(*key),
        )
        num_pending = manifest["upserts"] + 1
        self._publish(
            manifest,
            [*manifest["parts"], part],
            _schema_from_manifest(manifest),
            batch,
            key,
            num_pending,
        )
        if num_pending >= MAX_PENDING_UPSERTS:
            self.compact()

    def compact(self) -> None:
        """Merge pending upserts into the base data, rewriting only the files that contain upserted keys."""
        manifest = self.versions.latest()
        if not manifest.get("upserts"):
            return
        key, (base_df, upserts) = manifest["key"], self._layers(manifest)
        file_keys_df = base_df.select(
            *key, substring_index("_metadata.file_path", "/", -2).alias("_file")
        )
        affected_files = (
            skew_safe_join(file_keys_df, upserts.select(key), key, "left_semi")
            .agg(collect_set("_file"))
            .first()[0]
        )
        unchanged_files = sorted(
            {"/".join(path.split("/")[-2:]) for path in base_df.inputFiles()}
            - set(affected_files)
        )
        merged_df = _apply_upserts(
            self._scan(_schema_from_manifest(manifest), affected_files),
            upserts,
            key,
            manifest["upserts"],
        )
        self._publish(
            manifest,
            [
                *unchanged_files,
                self._write(manifest, _range_partition_by_key(merged_df, key)),
            ],
            _schema_from_manifest(manifest),
            None,
        )

    def add_totals(
        self,
        deltas: MaterializedFrame,
        key: Sequence[str],
        count_column: str,
        batch: int,
    ) -> None:
        """Add signed ``deltas`` to the stored totals for each key, deleting keys whose ``count_column`` reaches 0."""
        sum_exprs = [
            F.sum(name).alias(name) for name in deltas.rows.columns if name not in key
        ]
        totals_df = (
            self.read_matching(deltas, key)
            .unionByName(deltas.rows)
            .groupBy(*key)
            .agg(*sum_exprs)
        )
        self.upsert(totals_df, key, col(count_column) == 0, batch)

    def _read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Merge the pending upserts with the base rows, first applying ``key_filter`` to both if given."""
        manifest = self.versions.current()
        if not manifest["upserts"]:
            df = self._scan(_schema_from_manifest(manifest), manifest["parts"])
            return key_filter(df) if key_filter else df
        key, num_pending, (base_df, upserts) = (
            manifest["key"],
            manifest["upserts"],
            self._layers(manifest),
        )
        if key_filter:
            return _apply_upserts(
                key_filter(base_df), key_filter(upserts), key, num_pending
            )
        if estimated_size(upserts.select(key)) <= broadcast_limit(self.spark):
            return _apply_upserts(base_df, upserts, key, num_pending)
        # The upserted keys are too large to broadcast, so use a Bloom filter to let definite non-matches bypass the join.
        might_match = bloom_filter_predicate(upserts, upserts.count(), key)
        return base_df.where(~might_match).union(
            _apply_upserts(base_df.where(might_match), upserts, key, num_pending)
        )

    def _layers(self, manifest: Manifest) -> tuple[DataFrame, DataFrame]:
        """Return the base rows and the pending upserts, including the upserts' metadata columns."""
        parts = manifest["parts"]
        num_pending = manifest["upserts"]
        upsert_schema = (
            _schema_from_manifest(manifest)
            .add("_deleted", "boolean")
            .add("_after", "long")
        )
        return self._scan(
            _schema_from_manifest(manifest), parts[:-num_pending]
        ), self._scan(upsert_schema, parts[-num_pending:])

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.versions.locate, parts))

    def _write(self, previous_manifest: Manifest, rows: DataFrame) -> str:
        part = self.versions.new_part(previous_manifest)
        rows.write.parquet(self.versions.locate(part))
        return part

    def _publish(
        self,
        previous_manifest: Manifest,
        parts: list[str],
        schema: StructType,
        batch: int | None,
        key: Sequence[str] = (),
        upserts: int = 0,
        appends: int = 0,
    ) -> None:
        """Publish ``parts`` (directories or files). The last ``upserts`` parts override earlier ones by ``key``."""
        last_batch = previous_manifest.get("batch") if batch is None else batch
        layout = {"key": list(key), "upserts": upserts, "appends": appends}
        self.versions.publish(
            previous_manifest,
            parts,
            schema=schema.jsonValue(),
            batch=last_batch,
            **layout,
        )


class StoredTables:
    """A group of Parquet tables in one directory that supports atomic multi-table appends."""

    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self.spark = spark
        self.versions = VersionLog(spark, folder)

    def exists(self, name: str) -> bool:
        """Return whether the named table exists."""
        return bool(self._folders(name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table's current rows."""
        return self.spark.read.schema(schema).parquet(*self._folders(name))

    def append(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Append rows to each named table, creating it if needed."""
        manifest = self.versions.latest()
        part = self.versions.new_part(manifest)
        for name, df in dfs_by_table.items():
            df.write.parquet(self.versions.locate(f"{part}/{name}"))
        self.versions.publish(
            manifest,
            [*manifest.get("parts", []), *(f"{part}/{name}" for name in dfs_by_table)],
        )

    def _folders(self, name: str) -> list[str]:
        parts = self.versions.latest().get("parts", [])
        return [
            self.versions.locate(part) for part in parts if part.endswith(f"/{name}")
        ]


def as_target(spark: SparkSession, target: Target | Location) -> Target:
    """Wrap a path in a :class:`StoredTable`, or return an existing target unchanged."""
    return StoredTable(spark, target) if isinstance(target, Location) else target


def overwrite_target(rows: DataFrame, target: Target | Location) -> DataFrame:
    """Overwrite ``target`` with ``rows`` and read back the result."""
    table = as_target(rows.sparkSession, target)
    table.replace(rows)
    return table.read()


def _apply_upserts(
    base_df: DataFrame, upserts: DataFrame, key: Sequence[str], num_pending: int
) -> DataFrame:
    """Replace each key's rows with those of its latest upsert. Avoids window functions because keys may be skewed."""
    latest_versions_df = upserts.groupBy(*key).agg(F.max("_after").alias("_after"))
    updates_df = upserts.where("NOT _deleted")
    if num_pending > 1:
        updates_df = skew_safe_join(
            updates_df, latest_versions_df, [*key, "_after"], "left_semi"
        )
    return skew_safe_join(
        base_df, latest_versions_df.drop("_after"), key, "left_anti"
    ).union(updates_df.select(base_df.columns))


def _range_partition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``key``, if given. The row hash lets a skewed key span multiple files."""
    return rows.orderBy(*key, xxhash64(*rows.columns)) if key else rows


def _is_batch_committed(manifest: Manifest, batch: int | None) -> bool:
    return (
        batch is not None
        and manifest.get("batch") is not None
        and batch <= manifest["batch"]
    )


def _schema_from_manifest(manifest: Manifest) -> StructType:
    return StructType.fromJson(manifest["schema"]).toNullable()


def _conform_to_schema(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Cast ``rows`` to the table's schema, failing on missing columns or incompatible values."""
    return rows.to(_schema_from_manifest(manifest)) if manifest else rows
