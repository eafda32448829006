"""Spark runtime helpers for shared scratch storage, checkpoints, size estimates and concurrency."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardflow.errors import WardflowError
from wardflow.sources import paths

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
JVM_METHOD_LIMIT = 8000

Result = TypeVar("Result")

_defaults_lock = threading.Lock()
_defaults_in_use: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode: one process, one disk and a fixed core count."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch and checkpoint directory shared by all executors.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode, where the
    executor and driver share a disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise WardflowError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wardflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in the shared scratch directory."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    return f"{get_shared_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss.

    Partitioning and row order within partitions are preserved.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, name: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Stage ``rows`` as Parquet in the shared directory, partitioned by ``partition_cols``.

    Unlike a checkpoint, the result gives the planner accurate size statistics and supports
    column and partition pruning.
    """
    spark = rows.sparkSession
    path = resolve_output_dir(spark, None, name)
    rows.write.parquet(path, partitionBy=list(partition_cols) or None)
    return spark.read.schema(rows.schema).parquet(paths.literal(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    # Without coalescing, a small cached result keeps every shuffle partition and writes small files.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_settings(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``. No job is run."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_setting_bytes(spark: SparkSession, config_key: str) -> int:
    """Return the value of a size setting, such as ``10MB`` or ``-1``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(config_key).lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def estimate_scan_tasks(rows: DataFrame) -> float:
    """Estimate the number of full-size scan tasks needed to read ``rows``."""
    max_partition_bytes = get_setting_bytes(
        rows.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    return estimate_size_bytes(rows) / max_partition_bytes


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with enough scan tasks to use every core is returned unchanged, avoiding a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if estimate_scan_tasks(rows) >= parallelism
        else rows.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that are explicitly set on the session.

    Settings are reference counted, so contexts can overlap across threads. A setting is unset
    when the last context using it exits.
    """
    with _defaults_lock:
        ref_counts = _defaults_in_use.setdefault(spark, Counter())
        applied_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
        ref_counts.update(applied_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            ref_counts.subtract(applied_keys)
            for key in applied_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def limit_codegen_method_size(
    spark: SparkSession, max_bytes: int = 2500
) -> AbstractContextManager[None]:
    """Temporarily limit whole-stage codegen method size, for actions on wide DataFrames.

    The JVM takes many seconds to JIT-compile a large method, and skips methods above its limit.
    """
    return default_settings(
        spark, {"spark.sql.codegen.hugeMethodLimit": str(max_bytes)}
    )


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup, for DataFrames created in the context and computed only once."""
    cleanup_settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    return default_settings(spark, cleanup_settings)
