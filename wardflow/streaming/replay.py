"""Replay stored tables as streams that resume incrementally when new rows are added."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardflow.operators.reshape import create_literal_df
from wardflow.runtime import materialize, estimate_scan_tasks
from wardflow.schema import TableSchema
from wardflow.sources import paths
from wardflow.sources.stored import AppendTable
from wardflow.sources.tables import conform_to_schema, resolve_table_path, read_table
from wardflow.streaming.runner import DEFAULT_BATCHES, read_parquet_stream

_SOURCE_FILES_SCHEMA = "path string, size bigint, modified_ms bigint"


def replay(
    spark: SparkSession,
    data_dir: str,
    table: TableSchema,
    out_dir: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream a stored table in about ``batches`` micro-batches, with no ordering guarantee.

    A Parquet directory is streamed directly. Any other source is first split into staged files
    under ``out_dir``. In both cases, the next run picks up newly added rows.
    """
    source_path = resolve_table_path(spark, data_dir, table)
    if source_path.endswith(".parquet") and paths.is_directory(spark, source_path):
        files = read_table(spark, data_dir, table).inputFiles()
        return read_parquet_stream(
            spark, source_path, table, math.ceil(len(files) / batches)
        )

    inbox = _Inbox(spark, data_dir, table, out_dir)
    inbox.stage(inbox.unstaged_rows(), batches)
    pending_files = inbox.waiting()
    return inbox.release(pending_files, math.ceil(len(pending_files) / batches))


def replay_in_order(
    spark: SparkSession,
    data_dir: str,
    table: TableSchema,
    out_dir: str,
    order_cols: Sequence[str],
    batches: int = DEFAULT_BATCHES,
) -> Iterator[tuple[DataFrame, str]]:
    """Replay a stored table in ordered batches, yielding the stream and job directory for each.

    The caller processes each batch before requesting the next, so ordering does not depend on file
    listing order or modification times. New rows that sort before already released rows would fall
    behind a watermark, so they trigger a full replay in a new ``rebuilt-<n>`` directory.
    """
    rebuild_count = len(paths.glob_entries(spark, out_dir, "rebuilt-*"))
    inbox = _Inbox(
        spark,
        data_dir,
        table,
        f"{out_dir}/rebuilt-{rebuild_count}" if rebuild_count else out_dir,
    )
    unstaged_df = inbox.unstaged_rows()
    if unstaged_df is not None and inbox.is_overtaken(unstaged_df, order_cols[0]):
        inbox = _Inbox(spark, data_dir, table, f"{out_dir}/rebuilt-{rebuild_count + 1}")
        unstaged_df = inbox.unstaged_rows()
    inbox.stage(unstaged_df, batches, order_cols)
    pending_files = inbox.waiting()
    for batch_files in (
        batched(pending_files, math.ceil(len(pending_files) / batches))
        if pending_files
        else [()]
    ):
        yield inbox.release(batch_files), inbox.folder


class _Inbox:
    """Staging area that writes a table's rows to files in ``staged``, then moves them to ``inbox``.

    A staged batch is committed once its source files are recorded in the ``sources`` manifest.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, table: TableSchema, folder: str
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.table = table
        self.folder = folder
        self._source = resolve_table_path(spark, data_dir, table)
        self._files = paths.list_data_files(spark, self._source)
        self._sources = AppendTable(spark, f"{folder}/sources", _SOURCE_FILES_SCHEMA)

    def unstaged_rows(self) -> DataFrame | None:
        """Return the rows that have not been staged yet, or None if the source is unchanged."""
        latest_batch = self._sources.batches()[-1:]
        if not latest_batch:
            return read_table(self.spark, self.data_dir, self.table)
        known_files = {
            paths.FileEntry(*row) for row in self._sources.read(latest_batch).collect()
        }
        new_paths = [
            paths.literal(file.path) for file in self._files if file not in known_files
        ]
        if not new_paths:
            return None
        if known_files <= set(self._files) and self._source.endswith(".parquet"):
            new_df = self.spark.read.option("basePath", self._source).parquet(
                *new_paths
            )
            return conform_to_schema(new_df, self.table).select(*self.table.columns)
        source_df = read_table(self.spark, self.data_dir, self.table)
        return materialize(source_df.exceptAll(self._staged_rows()))

    def is_overtaken(self, df: DataFrame, time_col: str) -> bool:
        """Return whether ``df`` has a row with an unstaged key that predates the latest staged row."""
        if not self._sources.batches():
            return False
        staged_df = self._staged_rows()
        key_cols = list(self.table.key)
        out_of_order_df = df.filter(
            col(time_col) < staged_df.agg(F.max(time_col)).scalar()
        )
        return not out_of_order_df.join(
            staged_df.select(*key_cols), key_cols, "left_anti"
        ).isEmpty()

    def stage(
        self, df: DataFrame | None, batches: int, order_cols: Sequence[str] = ()
    ) -> None:
        if df is None:
            return
        if order_cols:
            files_per_batch = max(1, math.ceil(estimate_scan_tasks(df) / batches))
            writer = df.repartitionByRange(batches * files_per_batch, *order_cols).write
        else:
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            )
        batch_id = self._sources.next_batch()
        writer.mode("overwrite").parquet(f"{self.folder}/staged/{batch_id}")
        self._sources.append(
            batch_id, create_literal_df(self.spark, self._files, _SOURCE_FILES_SCHEMA)
        )

    def waiting(self) -> list[str]:
        """Return the staged files that have not been released, in order."""
        pending_files = []
        for batch_id in self._sources.batches():
            part_files = paths.glob_entries(
                self.spark, f"{self.folder}/staged/{batch_id}", "part-*"
            )
            pending_files += sorted(
                (file.path for file in part_files), key=lambda path: (len(path), path)
            )
        return pending_files

    def release(
        self, file_paths: Sequence[str], files_per_batch: int | None = None
    ) -> DataFrame:
        """Move files into the stream's input directory and return the stream."""
        inbox_dir = paths.make_directory(self.spark, f"{self.folder}/inbox")
        for path in file_paths:
            paths.move(self.spark, path, f"{inbox_dir}/{posixpath.basename(path)}")
        return read_parquet_stream(self.spark, inbox_dir, self.table, files_per_batch)

    def _staged_rows(self) -> DataFrame:
        released_files = [
            file.path
            for file in paths.glob_entries(self.spark, self.folder, "inbox/part-*")
        ]
        reader = self.spark.read.schema(self.table.ddl)
        return reader.parquet(*map(paths.literal, released_files + self.waiting()))
