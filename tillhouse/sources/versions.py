"""Atomic replacement of Spark output using versioned manifests.

Spark cannot overwrite a directory that it is reading, and an overwrite that fails midway loses the
old data. Each write therefore goes to a new directory and is committed by creating a numbered
manifest that lists the current directories. Until then, readers see the previous version.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.sources.files import Files, OwnedFolder


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer publishes a version during this write."""


@dataclass(frozen=True)
class Version:
    """A snapshot of partition paths and properties. Version 0 means nothing has been published."""

    number: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A directory with data files in `data/<write>/...` and manifests in `versions/<number>.json`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.files = Files(spark, root)
        self.root = self.files.absolute(root)
        self._last_seen = Version()
        self._own_writes: list[OwnedFolder] = []

    def latest(self) -> Version:
        """Return the latest published version."""
        cached_version = self._last_seen
        version_number = self._last_number(at_least=cached_version.number)
        if version_number == cached_version.number:
            return cached_version
        manifest = json.loads(self.files.read_text(self._version_file(version_number)))
        partition_paths = {
            partition: f"{self.root}/{path}" if path.startswith("data/") else path
            for partition, path in manifest["folders"].items()
        }
        self._last_seen = latest_version = Version(
            version_number, partition_paths, manifest["properties"]
        )
        return latest_version

    def new_data_path(self) -> str:
        """Allocate a unique data directory path for the next write."""
        write_dir = OwnedFolder(self._spark, f"{self.root}/data", "write")
        self._own_writes.append(write_dir)
        return write_dir.path

    def publish(
        self,
        base_version: Version,
        partition_paths: Mapping[str, str],
        **properties: Any,
    ) -> None:
        """Commit `partition_paths` as a new version, failing if `base_version` is not the latest."""
        relative_paths = {
            key: path.removeprefix(f"{self.root}/")
            for key, path in partition_paths.items()
        }
        manifest = {
            "folders": relative_paths,
            "properties": {**base_version.properties, **properties},
        }
        try:
            self.files.create_text(
                self._version_file(base_version.number + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed during the write"
            ) from error

    def superseded(self) -> list[str]:
        """Return data directories unreferenced by the latest version, for a retention job to expire."""
        data_dir = f"{self.root}/data/"
        referenced = {
            path.removeprefix(data_dir).split("/")[0]
            for path in self.latest().folders.values()
        }
        return [
            data_dir + name
            for name in self.files.names(data_dir)
            if name not in referenced
        ]

    def release(self, keep: int) -> None:
        """Delete this instance's unreferenced data directories, except the newest `keep`.

        Must not be called while a write is in progress.
        """
        referenced = {
            path.split("/data/")[-1].split("/")[0]
            for path in self.latest().folders.values()
        }
        unreferenced_dirs = [
            d for d in self._own_writes if d.path.rpartition("/")[2] not in referenced
        ]
        for write_dir in unreferenced_dirs[: max(len(unreferenced_dirs) - keep, 0)]:
            write_dir.discard()
            self._own_writes.remove(write_dir)

    def _version_file(self, version_number: int) -> str:
        return f"{self.root}/versions/{version_number:010}.json"

    def _last_number(self, at_least: int) -> int:
        """Find the latest version number by exponential search, to avoid listing a long history.

        Relies on version numbers being contiguous.
        """
        low, high = at_least, at_least + 1
        while self.files.exists(self._version_file(high)):
            low, high = high, 2 * high - at_least
        while high - low > 1:
            mid = (low + high) // 2
            if self.files.exists(self._version_file(mid)):
                low = mid
            else:
                high = mid
        return low
