"""A keyed, merge-on-read Parquet table with crash-safe upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge import filesystem
from metrogauge.operators.changes import filter_newer_rows, upsert
from metrogauge.sources.outputs import OutputFolder


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes each upsert to ``changes-<version>``, visible only once fully written.

    Write cost is proportional to the changed rows, a crash leaves earlier versions intact, and
    retrying a version overwrites it instead of duplicating rows. Concurrent writers are not
    supported.

    Every ``snapshot_every`` versions, the table is compacted into ``snapshot-<version>`` if the
    accumulated changes are at least as large as the base data. This limits compaction writes to
    twice the upserted volume. Versions older than a snapshot are read only as history, and this
    class never deletes them.

    Attributes:
        combine: Merges a key's rows across versions into one. By default the latest is kept.
        snapshot_every: Versions between compaction checks. Use None to disable compaction for a
            table with few versions, any of which may be overwritten.
        block: Key columns by which changes are clustered. Reads and merges shuffle only the
            blocks that contain changes.
    """

    folder: OutputFolder
    name: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int | None = 16
    block: Sequence[str] = ()

    def _finished(self, kind: str) -> list[int]:
        pattern = filesystem.join(self.folder.path_of(self.name), f"{kind}-*/_SUCCESS")
        markers = filesystem.glob(self.folder.spark, pattern)
        return sorted(
            int(marker.split("/")[-2].removeprefix(f"{kind}-")) for marker in markers
        )

    def _live_parts(self) -> list[str]:
        """List the directories of the latest snapshot, if any, and later changes, oldest first."""
        snapshots = self._finished("snapshot")[-1:]
        changes = [
            v for v in self._finished("changes") if not snapshots or v > snapshots[0]
        ]
        return [f"snapshot-{v}" for v in snapshots] + [f"changes-{v}" for v in changes]

    def _path(self, part: str) -> str:
        return self.folder.path_of(f"{self.name}/{part}")

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(f"version bigint, {self.schema}")
        return reader.parquet(*map(self._path, parts))

    def _write(self, kind: str, version: int, df: DataFrame) -> DataFrame:
        versioned_df = df.withColumn("version", F.lit(version).cast("bigint"))
        return self.folder.write_table(
            f"{self.name}/{kind}-{version}", versioned_df
        ).drop("version")

    def _snapshot_is_due(self) -> bool:
        parts = self._live_parts()
        if len(parts) == 1 or (len(parts) - 1) % self.snapshot_every:
            return False
        base_size, *change_sizes = (
            filesystem.get_size_bytes(self.folder.spark, self._path(part))
            for part in parts
        )
        return sum(change_sizes) >= base_size

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max(self._finished("changes") + self._finished("snapshot"), default=None)

    def commit(self, version: int, df: DataFrame) -> DataFrame:
        """Upsert ``df`` as ``version`` and return the written rows.

        ``df`` must have one row per key, and no snapshot may be newer than ``version``.
        """
        written_df = self._write("changes", version, df)
        if self.snapshot_every and self._snapshot_is_due():
            self._write("snapshot", version, self.read())
        return written_df

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table's contents with ``df`` as of ``version``."""
        self._write("snapshot", version, df)

    def merge(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Commit and return new or changed rows, skipping any that are stale by ``order_by``.

        Merges are idempotent, and the final table does not depend on the order they are applied in.
        """
        latest = self.last_version()
        if latest is None:
            return self.commit(0, df)
        return self.commit(
            latest + 1,
            filter_newer_rows(self.read(), df, self.keys, order_by, self.block),
        )

    def layers(self) -> tuple[DataFrame, DataFrame]:
        """Return the base data and all later changes, each with a ``version`` column."""
        parts = self._live_parts()
        return self._scan(parts[:1]), self._scan(parts[1:])

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self._live_parts()
        base_df = self._scan(parts[:1]).drop("version")
        if len(parts) <= 1:
            return base_df
        if self.combine:
            return self.combine(self._scan(parts)).select(base_df.columns)
        changes_df = self._scan(parts[1:])
        if len(parts) > 2:
            return upsert(base_df, changes_df, self.keys, self.block, ["version"])
        return upsert(base_df, changes_df.drop("version"), self.keys, self.block)

    def history(self) -> DataFrame:
        """Return every upserted row with its ``version``."""
        return self._scan(
            [f"changes-{version}" for version in self._finished("changes")]
        )
