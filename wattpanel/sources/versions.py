"""File layout and version tracking for tables that support upserts.

Such a table consists of a *base* and numbered *change sets* applied on top of it. A new base is written to the
inactive one of two folders. Each write is committed with an empty marker file. Readers resolve the version from the
markers, so they never see a partial write, and the next write overwrites any files left by an interrupted one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wattpanel.sources import folders

_GENERATION_PREFIX = "_generation_"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the base ``generation`` (-1 if none) and the active change sets, totalling ``n_bytes``."""

    homes: tuple[str, str]
    generation: int = -1
    changes: range = range(0)
    n_bytes: int = 0

    @classmethod
    def current(cls, spark: SparkSession, base_paths: tuple[str, str]) -> TableVersion:
        """Resolve the current version from both folders' markers. Partitions without any marker are generation 0."""
        names = [
            name
            for base_path in base_paths
            for name in folders.list_names(spark, base_path)
        ]
        generations = (
            int(name.removeprefix(_GENERATION_PREFIX))
            for name in names
            if name.startswith(_GENERATION_PREFIX)
        )
        base = cls(
            base_paths,
            max(generations, default=0 if any("=" in name for name in names) else -1),
        )
        change_markers = (
            tuple(map(int, name.split("_")))
            for name in folders.list_names(spark, f"{base.folder}/_marks")
        )
        stop, start, n_bytes = max(change_markers, default=(0, 0, 0))
        return cls(base_paths, base.generation, range(start, stop), n_bytes)

    @property
    def slot(self) -> int:
        """The index (0 or 1) of the active folder."""
        return max(self.generation, 0) % 2

    @property
    def folder(self) -> str:
        """The folder containing the base files."""
        return self.homes[self.slot]

    @property
    def changes_folder(self) -> str:
        """The folder with one ``change`` partition per change set. Its underscore prefix hides it from base reads."""
        return f"{self.folder}/_changes"

    def with_new_base(self) -> TableVersion:
        """Return the version after a full table rewrite."""
        return TableVersion(self.homes, self.generation + 1)

    def with_change(self, n_bytes: int) -> TableVersion:
        """Return the version after appending one change set."""
        change_ids = range(self.changes.start, self.changes.stop + 1)
        return TableVersion(
            self.homes, self.generation, change_ids, self.n_bytes + n_bytes
        )

    def with_folded_changes(self) -> TableVersion:
        """Return the version after merging all change sets into one."""
        return TableVersion(
            self.homes,
            self.generation,
            range(self.changes.stop, self.changes.stop + 1),
            self.n_bytes,
        )

    def commit(self, spark: SparkSession) -> None:
        """Write the marker that makes this version current. Its data files must already be complete."""
        change_marker = (
            f"_marks/{self.changes.stop}_{self.changes.start}_{self.n_bytes}"
        )
        folders.touch(
            spark,
            f"{self.folder}/{change_marker if self.changes else _GENERATION_PREFIX + str(self.generation)}",
        )
