"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new subdirectory of its table, called a *part*. A versioned manifest lists the
parts of each table, and readers only use the latest manifest. A load therefore writes only the rows
it adds, a crash leaves the previous snapshot intact, and a job can commit its progress atomically
with its data. Concurrent writers are not supported.

A writer that publishes repeatedly, such as a stream, deletes its own parts and manifests once they
have been unused for `KEPT_VERSIONS` versions. It never deletes files written by another run.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession

from creditroll.runtime import files

log = logging.getLogger(__name__)


class ManifestEntry(TypedDict):
    """The schema and parts of one table in a manifest."""

    columns: dict[str, str]
    parts: list[str]


# Retention window: a reader must finish its scan before this many newer versions are published.
KEPT_VERSIONS = 10

_EMPTY_MANIFEST_ENTRY = ManifestEntry(columns={}, parts=[])
_MANIFESTS_DIR = "_manifests"


class Snapshot:
    """The tables listed in a single manifest."""

    def __init__(
        self, spark: SparkSession, root: str, tables: dict[str, ManifestEntry]
    ):
        self.spark = spark
        self.root = root
        self.tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. If `schema` is given, a missing table returns an empty DataFrame."""
        if name not in self and schema is None:
            raise LookupError(f"No table {name} is published in {self.root}")
        return self._scan(name, self.tables.get(name, _EMPTY_MANIFEST_ENTRY), schema)

    def newest_part(self, name: str) -> DataFrame:
        """Read the most recently written part of a table."""
        entry = self.tables[name]
        return self._scan(name, entry | {"parts": entry["parts"][-1:]})

    def _scan(
        self, name: str, entry: ManifestEntry, schema: str | None = None
    ) -> DataFrame:
        stored_schema = ", ".join(
            f"`{column}` {dtype}" for column, dtype in entry["columns"].items()
        )
        paths = (f"{self.root}/{name}/{part}" for part in entry["parts"])
        return self.spark.read.schema(schema or stored_schema).parquet(*paths)


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot, visible only to its writer."""

    def __init__(
        self, spark: SparkSession, root: str, tables: dict[str, ManifestEntry]
    ):
        super().__init__(spark, root, dict(tables))
        self.written: list[files.UniquePath] = []

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and read them back. Columns missing from a part read as null."""
        return self._write(name, df, self.tables.get(name, _EMPTY_MANIFEST_ENTRY))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`, which may be derived from the same table."""
        return self._write(name, df, _EMPTY_MANIFEST_ENTRY)

    def merge_parts(self, name: str, keep: int) -> None:
        """Compact all but the oldest `keep` parts into one, clustered by the first two columns."""
        entry = self.tables[name]
        recent_df = self._scan(name, entry | {"parts": entry["parts"][keep:]})
        sort_keys = recent_df.columns[:2]
        clustered_df = recent_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        self._write(name, clustered_df, entry | {"parts": entry["parts"][:keep]})

    def discard(self) -> None:
        for part in self.written:
            part.remove()

    def _write(self, name: str, df: DataFrame, base_entry: ManifestEntry) -> DataFrame:
        part = files.UniquePath(self.spark, f"{self.root}/{name}", "part")
        self.written.append(part)
        df.write.parquet(part.path)
        self.tables[name] = ManifestEntry(
            columns=base_entry["columns"] | dict(df.dtypes),
            parts=[*base_entry["parts"], part.name],
        )
        return self.spark.read.schema(df.schema).parquet(part.path)


class TableStore(Snapshot):
    """The published snapshot of a directory. `progress` is the writer's last committed progress."""

    def __init__(self, spark: SparkSession, root: str):
        root = str(root).rstrip("/")
        manifest = {"version": 0, "tables": {}, "progress": {}}
        if names := files.list_names(spark, f"{root}/{_MANIFESTS_DIR}"):
            manifest = json.loads(
                files.read_text(spark, f"{root}/{_MANIFESTS_DIR}/{names[-1]}")
            )
        super().__init__(spark, root, manifest["tables"])
        self.version: int = manifest["version"]
        self.progress: dict[str, Any] = manifest["progress"]
        # Paths created by this writer, mapped to the last version that referenced them.
        self._last_used: dict[files.UniquePath, int] = {}

    @contextmanager
    def publish(
        self, *, from_empty: bool = False, **progress: Any
    ) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot and commit it with `progress` if the block succeeds."""
        snapshot = PendingSnapshot(
            self.spark, self.root, {} if from_empty else self.tables
        )
        try:
            yield snapshot
            self._check_is_newest()
        except BaseException:
            snapshot.discard()
            raise
        version = self.version + 1
        progress = progress if from_empty else {**self.progress, **progress}
        manifest = files.UniquePath(
            self.spark, f"{self.root}/{_MANIFESTS_DIR}", "_pending"
        )
        manifest.write_text(
            json.dumps(
                {"version": version, "tables": snapshot.tables, "progress": progress}
            )
        )
        manifest.reveal_as(f"{self.root}/{_MANIFESTS_DIR}/{version:012d}.json")
        self.version, self.tables, self.progress = version, snapshot.tables, progress
        log.info(
            "Published version %d of %s with progress %s", version, self.root, progress
        )
        self._last_used |= dict.fromkeys([manifest, *snapshot.written], version)
        self._expire()

    def compact(self, max_parts: int = 1) -> None:
        """Compact each table with more than `max_parts` parts down to about half that limit.

        The oldest parts, which hold the bulk of a table, are not rewritten unless `max_parts` is 1.
        """
        fragmented = [
            name
            for name, entry in self.tables.items()
            if len(entry["parts"]) > max_parts
        ]
        if fragmented:
            with self.publish() as snapshot:
                for name in fragmented:
                    snapshot.merge_parts(name, keep=max_parts // 2)

    def superseded_folders(self) -> list[str]:
        """List unreferenced part directories that a retention policy can expire."""
        return [
            f"{self.root}/{name}/{part}"
            for name, entry in self.tables.items()
            for part in files.list_names(self.spark, f"{self.root}/{name}")
            if part not in entry["parts"]
        ]

    def _check_is_newest(self) -> None:
        names = files.list_names(self.spark, f"{self.root}/{_MANIFESTS_DIR}")
        if names and int(names[-1].removesuffix(".json")) != self.version:
            raise FileExistsError(
                f"Another writer has published {names[-1]} in {self.root}"
            )

    def _expire(self) -> None:
        active_parts = {
            part for entry in self.tables.values() for part in entry["parts"]
        }
        for path, last_used_version in list(self._last_used.items()):
            if path.name in active_parts:
                self._last_used[path] = self.version
            elif last_used_version <= self.version - KEPT_VERSIONS:
                path.remove()
                del self._last_used[path]
