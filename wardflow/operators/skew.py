"""Skew-resistant joins for hot keys, such as the ID shared by all unlinked monitors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from wardflow.operators.reshape import union_by_name
from wardflow.runtime import (
    estimate_size_bytes,
    materialize,
    estimate_scan_tasks,
    get_setting_bytes,
)

ROWS_PER_TASK_SETTING = "spark.wardflow.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000

# Caps the broadcast size. Any key past the cap has under 1/100,000 of the rows and is not salted.
MAX_HOT_KEYS = 100_000

_SAMPLED_ROWS_PER_TASK = 100


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target maximum number of rows per task for a single key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = get_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return estimate_size_bytes(df) <= threshold


class KeySample:
    """A sample of a DataFrame's join keys, computed at most once and reusable across joins."""

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = df, keys

    @cached_property
    def loads(self) -> DataFrame | None:
        """Sampled keys with their estimated ``_load`` in tasks, or None if the input fits one task."""
        if estimate_scan_tasks(self._rows) <= 1:
            return None
        rows_per_task = get_rows_per_task(self._rows.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
        sample_df = self._rows.select(*self._keys).sample(fraction=fraction, seed=0)
        load = count("*") / (fraction * rows_per_task)
        return materialize(sample_df.groupBy(*self._keys).agg(load.alias("_load")))


def find_hot_keys(
    source: DataFrame | Sequence[KeySample], keys: Sequence[str]
) -> DataFrame | None:
    """Find keys that exceed the per-task row limit, with the number of ``_tasks`` each needs.

    Returns None if there are no hot keys. Counts are estimated by sampling the key columns or
    summing the given samples. They affect only partitioning, never query results.
    """
    samples = [KeySample(source, keys)] if isinstance(source, DataFrame) else source
    loads = [sample.loads for sample in samples if sample.loads is not None]
    if not loads:
        return None
    hot_keys = materialize(
        union_by_name(loads)
        .groupBy(*keys)
        .agg(ceil(F.round(F.sum("_load"), 6)).cast("int").alias("_tasks"))
        .filter("_tasks > 1")
        .orderBy(desc("_tasks"))
        .limit(MAX_HOT_KEYS)
    )
    return None if hot_keys.isEmpty() else broadcast(hot_keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | Sequence[KeySample] | None = None,
    lookup_sample: KeySample | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys (inner, left, left semi or left anti).

    If a side is within the session's broadcast threshold, Spark is left to broadcast it.
    Otherwise, each hot key's rows are distributed across several tasks, and only that key's lookup
    rows are replicated to them. An inner join also salts keys that are hot in ``lookup_df``.

    If ``df`` is expensive to compute, pass ``skewed_like`` to detect its hot keys from a cheaper
    DataFrame or from samples shared with other joins. ``lookup_sample`` serves the same purpose
    for ``lookup_df``.
    """
    keys, salt_cols = list(keys), []
    if is_broadcastable(lookup_df) or (how == "inner" and is_broadcastable(df)):
        return df.join(lookup_df, keys, how)

    left_hot_keys = find_hot_keys(df if skewed_like is None else skewed_like, keys)
    lookup_samples = [lookup_sample or KeySample(lookup_df, keys)]
    lookup_hot_keys = find_hot_keys(lookup_samples, keys) if how == "inner" else None
    if left_hot_keys is not None:
        salt_cols.append("_row_salt")
        df, lookup_df = _salt_hot_keys(
            df, lookup_df, left_hot_keys, keys, salt_cols[-1]
        )
    if lookup_hot_keys is not None:
        salt_cols.append("_lookup_salt")
        lookup_df, df = _salt_hot_keys(
            lookup_df, df, lookup_hot_keys, keys, salt_cols[-1]
        )
    return df.join(lookup_df, keys + salt_cols, how).drop(*salt_cols)


def _salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hot_keys: DataFrame,
    keys: list[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot-key row on the skewed side and replicate its matches per salt.

    The salt is derived from the input partition ID. Unlike a row hash, it separates exact
    duplicates, and unlike a random number, it is deterministic across task retries.
    """
    num_salts = coalesce("_tasks", lit(1))
    # Null join keys never match, so these rows can go to any task.
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    skewed_df = (
        skewed_df.withColumn(salt_col, spark_partition_id())
        .join(hot_keys, keys, "left")
        .withColumn(
            salt_col,
            when(has_null_key, col(salt_col)).otherwise(col(salt_col) % num_salts),
        )
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_df = replicated_df.join(hot_keys, keys, "left").withColumn(
        salt_col, all_salts
    )
    return skewed_df.drop("_tasks"), replicated_df.drop("_tasks")
