"""Partition pruning and data skipping to avoid a full table scan per incremental batch."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

from wardflow.runtime import estimate_scan_tasks
from wardflow.schema import PATIENT_COL
from wardflow.sources import paths
from wardflow.sources.stored import SUCCESS_MARKER_OPTIONS

MAX_RANGES = 16
BUCKETS_PER_TASK = 16
MAX_BUCKETS = 1 << 16

_BLOCK_BITS = 12
_MAX_BLOCKS = 10_000


class BucketedTable:
    """A write-once copy of a table, partitioned into many small buckets by patient id hash.

    Use this for batches whose patient ids are too scattered for range pruning. A table that fits
    in one scan task is used as is. Later runs reuse the copy under ``path``.
    """

    def __init__(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        self._rows = df
        self._bucket = None
        if estimate_scan_tasks(df) <= 1:
            return
        success_markers = paths.glob_entries(spark, path, "*/_SUCCESS")
        target_buckets = min(
            math.ceil(BUCKETS_PER_TASK * estimate_scan_tasks(df)), MAX_BUCKETS
        )
        num_buckets = (
            int(success_markers[0].path.split("/")[-2])
            if success_markers
            else target_buckets
        )
        self._bucket = pmod(F.hash(PATIENT_COL), lit(num_buckets))
        bucketed_df = df.withColumn("id_bucket", self._bucket)
        table_path = f"{path}/{num_buckets}"
        if not success_markers:
            writer = bucketed_df.hint("rebalance", "id_bucket").write.partitionBy(
                "id_bucket"
            )
            writer.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
                table_path
            )
        self._rows = spark.read.schema(bucketed_df.schema).parquet(
            paths.literal(table_path)
        )

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Prune to the buckets containing the batch's patients. The result still needs a join."""
        if self._bucket is None:
            return self._rows
        bucket_ids = [
            str(row[0]) for row in batch_df.select(self._bucket).distinct().collect()
        ]
        return self._rows.filter(
            f"id_bucket IN ({', '.join(bucket_ids) or 'NULL'})"
        ).drop("id_bucket")


def prune_by_patient_ranges(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to a few id ranges that cover all patients in ``batch_df``.

    When ids are assigned sequentially, a batch's ids are close together. The range predicates are
    pushed down to the scan, which skips files and pages using their statistics. The result still
    needs a join. If the ids are too scattered, the whole table is returned.
    """
    if estimate_scan_tasks(stored_df) <= 1:
        return stored_df
    blocks = (
        batch_df.filter(col(PATIENT_COL).isNotNull())
        .groupBy(shiftright(PATIENT_COL, _BLOCK_BITS))
        .agg(F.min(PATIENT_COL).alias("low"), F.max(PATIENT_COL).alias("high"))
        .take(_MAX_BLOCKS + 1)
    )
    if len(blocks) > _MAX_BLOCKS:
        return stored_df
    ranges = _merge_closest_ranges(sorted((block.low, block.high) for block in blocks))
    predicates = (
        f"({PATIENT_COL} >= {low} AND {PATIENT_COL} <= {high})" for low, high in ranges
    )
    return stored_df.filter(" OR ".join(predicates) or "false")


def _merge_closest_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``MAX_RANGES``, preserving the widest gaps between them."""
    if not ranges:
        return []
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = [0, *sorted(gap_indices[: MAX_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[stop - 1][1]) for start, stop in pairwise(boundaries)
    ]
