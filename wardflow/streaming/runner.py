"""Run file-based streaming jobs until all available input has been processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from wardflow.runtime import default_settings, is_local
from wardflow.schema import TableSchema
from wardflow.sources import paths

DEFAULT_BATCHES = 3

_SETTINGS = {
    # RocksDB keeps state on disk, so its size is not limited by executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a hot patient's session windows locally before they are shuffled to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Pending results are read from the state store, so no empty batch is needed to flush them.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.join.stateFormatVersion": "2",
}

# On a mounted disk Hadoop already writes checksums, and the default checkpoint file manager
# would spawn several processes for each file it commits.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, oldest first."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(paths.literal(input_dir))


def _stream_settings(spark: SparkSession, out_dir: str) -> AbstractContextManager[None]:
    """Return a context manager that temporarily applies the streaming defaults.

    A query copies the session configuration at startup, so they only need to be set until then.
    """
    settings = dict(_SETTINGS)
    # The number of state partitions is fixed on a query's first run. Use one per core in local
    # mode; a cluster can scale up, so keep the session's value there.
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if paths.to_uri(spark, out_dir).startswith("file:"):
        settings |= _MOUNTED_DISK_SETTINGS
    return default_settings(spark, settings)


def _run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str
) -> None:
    writer = writer.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(
        availableNow=True
    )
    with _stream_settings(spark, out_dir):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    out_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each available batch. A restart may replay the last batch."""
    _run_until_caught_up(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        out_dir,
    )


def append_to_table(stream: DataFrame, out_dir: str, table_name: str) -> DataFrame:
    """Append each available batch to a Parquet table exactly once, and return the table."""
    spark = stream.sparkSession
    path = f"{out_dir}/{table_name}"
    _run_until_caught_up(
        spark, stream.writeStream.format("parquet").option("path", path), out_dir
    )
    return spark.read.schema(stream.schema).parquet(paths.literal(path))


def has_started(spark: SparkSession, out_dir: str) -> bool:
    """Return whether ``out_dir`` contains a streaming checkpoint."""
    return paths.exists(spark, f"{out_dir}/checkpoint")


def read_state(
    spark: SparkSession, out_dir: str, value_cols: Sequence[str], **options: str
) -> DataFrame | None:
    """Read a stateful operator's state store, or return None if no batch has been committed.

    The result contains the state's ``key`` and its value fields, renamed to ``value_cols``. Spark's
    internal field names may contain duplicates, so the fields are renamed by position.
    """
    if not paths.glob_entries(spark, f"{out_dir}/checkpoint/commits", "[0-9]*"):
        return None
    with _stream_settings(spark, out_dir):
        state_df = (
            spark.read.format("statestore")
            .options(**options)
            .load(f"{out_dir}/checkpoint")
        )
    fields = zip(value_cols, state_df.schema["value"].dataType, strict=True)
    value_schema = StructType(
        [StructField(name, field.dataType) for name, field in fields]
    )
    return state_df.select("key", col("value").cast(value_schema)).select(
        "key", "value.*"
    )
