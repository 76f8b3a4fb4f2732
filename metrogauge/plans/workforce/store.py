"""Persistent workforce store that stays in sync with the panel and retains delivered values."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metrogauge.operators.changes import upsert
from metrogauge.operators.ordering import last_per_key
from metrogauge.operators.reshape import union_by_name
from metrogauge.operators.skew import hash_bucket
from metrogauge.operators.staging import checkpoint, stage_to_parquet
from metrogauge.plans.workforce.cells import (
    CELL_KEY,
    CELL_BLOCK,
    CELL_SCHEMA,
    RELEASE_ORDER,
    current_cells,
)
from metrogauge.sources.deliveries import DELIVERY_ORDER, FILE_ORDER
from metrogauge.sources.outputs import OutputFolder
from metrogauge.sources.versioned import VersionedTable


def row_checksum() -> Column:
    """Hash a panel row's release order, cell key and value to detect corrections."""
    return F.xxhash64(*RELEASE_ORDER, *CELL_KEY, "emp", F.isnull("firmage_label"))


def latest_delivered_cells(lines: DataFrame) -> DataFrame:
    """Deduplicate accepted lines to each cell's latest value and source file, staged to Parquet."""
    return stage_to_parquet(
        last_per_key(lines, CELL_KEY, DELIVERY_ORDER, ["emp"], CELL_BLOCK).drop(
            "line_no"
        )
    )


def _released_since(metadata: Row) -> Column:
    return F.col("released_at") > F.timestamp_micros(
        F.lit(metadata.newest).cast("bigint")
    )


class WorkforceStore:
    """Stores each cell's latest delivered value, falling back to its latest panel value.

    The sources are stored as separate layers: ``released`` mirrors the current panel and
    ``delivered`` is append-only. After any sequence of runs, interruptions and retries, the store
    therefore matches a full rebuild from the current panel and all deliveries to date.
    """

    def __init__(self, output: OutputFolder):
        self._output = output
        self.released = VersionedTable(
            output,
            "current_workforce/released",
            f"{CELL_SCHEMA}, emp bigint",
            CELL_KEY,
            block=CELL_BLOCK,
        )
        self.delivered = VersionedTable(
            output,
            "current_workforce/delivered",
            f"{CELL_SCHEMA}, landed_at timestamp, file_id bigint, emp bigint",
            CELL_KEY,
            block=CELL_BLOCK,
        )

    def read(self, bucket_stats: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of every cell's current ``emp``, unaffected by later merges.

        Pass the :meth:`tally` result for the last synced panel to avoid a scan to count the cells.
        """
        base, revised = self.released.layers()
        delivered = union_by_name(self.delivered.layers()).drop(*FILE_ORDER)
        changes = union_by_name(
            df.withColumn("layer", F.lit(layer))
            for layer, df in enumerate([revised, delivered])
        )
        order_cols = ["layer", "version"]
        return upsert(
            base.drop("version"),
            changes,
            CELL_KEY,
            CELL_BLOCK,
            order_cols,
            bucket_stats,
        )

    def take_delivery(self, cells: DataFrame) -> DataFrame:
        """Merge the output of :func:`latest_delivered_cells` and return new or updated cells."""
        return self.delivered.merge(cells, FILE_ORDER).select(*CELL_KEY, "emp")

    def tally(
        self, panel: DataFrame, cut_offs: Iterable[datetime | None] = ()
    ) -> DataFrame:
        """Compute row counts and checksums per block hash bucket and release interval in one scan.

        Intervals end at the stored release watermark and at each of the ``cut_offs``. Each group
        keeps its maximum ``released_at``, so filtering the result at one of those boundaries is
        equivalent to filtering the panel first. The result size is bounded for any panel size.
        """
        is_new = _released_since(self._read_basis(self.released.last_version()))
        cut_off_flags = (
            (F.col("released_at") >= ts).cast("int") for ts in cut_offs if ts
        )
        bucket_stats = panel.groupBy(
            hash_bucket(panel, CELL_BLOCK).alias("bucket"),
            is_new.alias("is_new"),
            sum(cut_off_flags, F.lit(0)).alias("span"),
        ).agg(
            F.max("released_at").alias("released_at"),
            F.count("*").alias("rows"),
            F.bit_xor(row_checksum()).alias("checksum"),
        )
        return checkpoint(bucket_stats.drop("is_new", "span"), measured=False)

    def take_panel(
        self, panel: DataFrame, bucket_stats: DataFrame | None = None
    ) -> None:
        """Sync the released layer with the panel.

        Each version records a watermark (the latest release time) and a digest of its input rows.
        If those rows are unchanged, only releases after the watermark are shuffled and written.
        Any updated, deleted or late-arriving row triggers a full rebuild of the layer.

        Args:
            bucket_stats: Precomputed :meth:`tally` result for the panel, if available.
        """
        if bucket_stats is None:
            bucket_stats = self.tally(panel)
        last_version = self.released.last_version()
        version = 0 if last_version is None else last_version + 1
        previous_metadata = self._read_basis(last_version)
        is_new = _released_since(previous_metadata)

        def compute_digest(exclude: Column) -> Column:
            row_count = F.when(exclude, None).otherwise(F.col("rows"))
            checksum = F.when(exclude, None).otherwise(F.col("checksum"))
            return F.concat_ws(
                ":", F.coalesce(F.sum(row_count), F.lit(0)), F.bit_xor(checksum)
            )

        def get_latest_cells(df: DataFrame, stats: DataFrame) -> DataFrame:
            return current_cells(df, tallies=stats).select(*CELL_KEY, "emp")

        summary = bucket_stats.select(
            F.max(F.unix_micros("released_at")).alias("newest"),
            compute_digest(exclude=F.lit(False)).alias("digest"),
            compute_digest(exclude=is_new).alias("digest_of_old"),
        )
        current_metadata = self._output.write_table(
            self._basis_name(version), summary
        ).first()
        if last_version is None:
            self.released.commit(version, get_latest_cells(panel, bucket_stats))
        elif current_metadata.digest_of_old != previous_metadata.digest:
            self.released.replace(version, get_latest_cells(panel, bucket_stats))
        elif current_metadata.digest != previous_metadata.digest:
            self.released.commit(
                version,
                get_latest_cells(panel.filter(is_new), bucket_stats.filter(is_new)),
            )

    def _basis_name(self, version: int) -> str:
        return f"{self.released.name}/basis-{version}"

    def _read_basis(self, version: int | None) -> Row:
        if version is None:
            return Row(newest=None)
        path = self._output.path_of(self._basis_name(version))
        return (
            self._output.spark.read.schema("newest bigint, digest string")
            .parquet(path)
            .first()
        )
