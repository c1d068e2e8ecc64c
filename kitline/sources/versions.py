"""Atomic file commits using versioned manifests.

Data is always written to a new subdirectory. It becomes visible when a small numbered manifest that references it
is committed under ``_versions``, so a job that fails mid-write leaves readers on the previous version. Files are
never overwritten or deleted, so in-flight queries can also keep reading older versions.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from kitline.sources.folder import Folder, Location

Manifest = dict[str, Any]


class NotPublishedError(FileNotFoundError):
    """Raised when a directory has no published version."""


class VersionLog:
    """The commit log of one output. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: Location) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> Manifest:
        """Return the latest manifest, or an empty one if nothing is published."""
        # Version numbers are contiguous, so an exponential search finds the latest in O(log n) existence checks.
        version, step = 0, 1
        while step:
            if self._folder.exists(_manifest_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return json.loads(self._folder.read(_manifest_name(version))) if version else {}

    def current(self) -> Manifest:
        """Return the latest manifest, or raise :class:`NotPublishedError` if there is none."""
        manifest = self.latest()
        if not manifest:
            raise NotPublishedError(f"Nothing is published in {self._folder.path}.")
        return manifest

    def locate(self, part: str) -> str:
        """Return the full path of a data subdirectory."""
        return self._folder.locate(part)

    @staticmethod
    def new_part(previous_manifest: Manifest) -> str:
        """Generate a unique data subdirectory name for the next version."""
        return f"v{previous_manifest.get('version', 0) + 1:09d}-{uuid.uuid4().hex[:12]}"

    def publish(
        self, previous_manifest: Manifest, parts: list[str], **metadata: Any
    ) -> None:
        """Commit ``parts`` as the version after ``previous_manifest``, failing if another writer committed it first."""
        version = previous_manifest.get("version", 0) + 1
        staging_name = f"_versions/{uuid.uuid4().hex}.draft"
        self._folder.create(
            staging_name,
            json.dumps({"version": version, "parts": parts, **metadata}).encode(),
        )
        self._folder.reveal(staging_name, _manifest_name(version))

    def superseded(self) -> list[str]:
        """List older data directories that the current version does not reference, for retention cleanup."""
        manifest = self.current()
        older_dirs = [
            name
            for name in self._folder.names()
            if "v0" < name < f"v{manifest['version']:09d}"
        ]
        referenced_dirs = {part.partition("/")[0] for part in manifest["parts"]}
        return [self.locate(name) for name in older_dirs if name not in referenced_dirs]


def _manifest_name(version: int) -> str:
    return f"_versions/{version:09d}.json"
