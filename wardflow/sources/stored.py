"""Incremental Parquet tables with exactly-once batch writes.

Each batch is a directory written by one Spark job, and is committed once its ``_SUCCESS`` marker
exists. Readers therefore never see a partial batch, and replaying a batch after a restart is
idempotent. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardflow.operators.reshape import union_by_name
from wardflow.operators.skew import salted_join
from wardflow.sources import paths

# Write a _SUCCESS marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_BATCH_COL = "stored_batch"
_TOMBSTONE_COL = "stored_removal"


class AppendTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, ddl: str) -> None:
        self.spark, self.path, self.ddl = spark, path, ddl

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = paths.glob_entries(self.spark, self.path, f"{_BATCH_COL}=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker.path)[1]) for marker in markers
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(self, batch_id: int, df: DataFrame) -> None:
        batch_dir = f"{self.path}/{_BATCH_COL}={batch_id}"
        writer = df.write.mode("overwrite")
        if paths.exists(self.spark, f"{batch_dir}/_SUCCESS"):
            # A streaming query only commits state for batches it computes, so run a no-op write.
            writer.format("noop").save()
        else:
            writer.options(**SUCCESS_MARKER_OPTIONS).parquet(batch_dir)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop(_BATCH_COL)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch ID column."""
        reader = self.spark.read.schema(f"{self.ddl}, {_BATCH_COL} bigint")
        if batch_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(f"{paths.literal(self.path)}/{_BATCH_COL}={n}" for n in batch_ids)
        )


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Write cost scales with batch size rather than table size: batches are appended to a change
    log, and reads keep the rows from each key's latest batch. Every ``compact_every`` batches
    the table is compacted into a snapshot, after which older batches are no longer read. Rows
    with a null key are never replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        self.key = list(key)
        self.compact_every = compact_every
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{ddl}, {_TOMBSTONE_COL} boolean"
        )
        self._snapshots = AppendTable(spark, f"{path}/snapshots", ddl)

    def next_batch(self) -> int:
        return max(self._changes.next_batch(), self._snapshots.next_batch())

    def upsert(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete the existing rows for the keys in ``cleared``."""
        change_dfs = [df.withColumn(_TOMBSTONE_COL, lit(False))]
        if cleared is not None:
            change_dfs.append(
                cleared.select(*self.key, lit(True).alias(_TOMBSTONE_COL))
            )
        self._changes.append(batch_id, union_by_name(change_dfs))
        if batch_id and batch_id % self.compact_every == 0:
            self._snapshots.append(
                batch_id, self.read().sortWithinPartitions(*self.key)
            )

    def versions(self) -> DataFrame:
        """Return current rows and those superseded since the last snapshot. Requires no join."""
        return self._stored_rows(*self._live_batches()).drop(_BATCH_COL)

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to every batch."""
        snapshot_ids, batch_ids = self._live_batches()
        df = self._stored_rows(snapshot_ids, batch_ids)
        # Skip the oldest batch or snapshot: it is usually most of the table and supersedes nothing.
        if newer_batch_ids := (snapshot_ids + batch_ids)[1:]:
            latest_batch_df = (
                self._changes.read_numbered(newer_batch_ids)
                .groupBy(*self.key)
                .agg(F.max(_BATCH_COL).alias("_newest"))
            )
            joined_df = salted_join(df, latest_batch_df, self.key, "left")
            df = joined_df.filter(
                f"_newest IS NULL OR _newest = {_BATCH_COL}"
            ).selectExpr(*df.columns)
        return df.drop(_BATCH_COL)

    def _live_batches(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches()[-1:]
        return snapshot_ids, [
            n for n in self._changes.batches() if n > max(snapshot_ids, default=-1)
        ]

    def _stored_rows(self, snapshot_ids: list[int], batch_ids: list[int]) -> DataFrame:
        df = (
            self._changes.read_numbered(batch_ids)
            .filter(~col(_TOMBSTONE_COL))
            .drop(_TOMBSTONE_COL)
        )
        return (
            df.unionByName(self._snapshots.read_numbered(snapshot_ids))
            if snapshot_ids
            else df
        )
