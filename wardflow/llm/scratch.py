"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardflow.runtime import default_settings, materialize, stage

# Shuffle files are never reread once the result is persisted, so they can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a checkpoint, preserving its partitioning."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Spark reads the setting when a DataFrame is created, so create a new one with select().
        return materialize(df.select("*"))


def staged(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Stage ``df`` as Parquet, which, unlike a checkpoint, has accurate size stats and pruning."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df, name, partition_by)
