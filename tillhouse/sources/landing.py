"""Landing zone that stores the latest valid response per page, partitioned by entity and run."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillhouse.sources import envelopes
from tillhouse.sources.warehouse import Warehouse


class LandingZone:
    """Envelope file storage for one entity, partitioned by run ID."""

    def __init__(self, warehouse: Warehouse, entity: str) -> None:
        self.spark = warehouse.spark
        self.entity = entity
        self._folder = warehouse.folder(f"landing/{entity}")

    def land(self, pages_df: DataFrame) -> list[str]:
        """Write the pages and return their run IDs. Only those runs' partitions are overwritten."""
        base_version = self._folder.latest()
        path = self._folder.new_data_path()
        envelopes.write_envelopes(pages_df, path)
        new_partitions = self._folder.files.partitions(path)
        pending_run_ids = sorted({*self.pending(), *new_partitions})
        self._folder.publish(
            base_version,
            {**base_version.folders, **new_partitions},
            pending=pending_run_ids,
        )
        return sorted(new_partitions)

    def pending(self) -> list[str]:
        """Return the IDs of runs landed since the last call to `mark_loaded`."""
        return self._folder.latest().properties.get("pending", [])

    def mark_loaded(self) -> None:
        """Mark all landed runs as processed by the silver load."""
        latest_version = self._folder.latest()
        self._folder.publish(latest_version, latest_version.folders, pending=[])

    def paths(self, run_ids: Collection[str] | None = None) -> list[str]:
        """Return the partition paths for the given runs, or for all runs by default."""
        partition_paths = self._folder.latest().folders
        return [
            path
            for run_id, path in partition_paths.items()
            if run_ids is None or run_id in run_ids
        ]

    def bodies(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Return one row per landed page, with its raw response body."""
        return envelopes.read_bodies(self.spark, self.paths(run_ids))

    def elements(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Return one row per element of each landed page."""
        return envelopes.read_elements(self.spark, self.paths(run_ids), self.entity)
