"""Range partition a cohort by key so that its joins and sort share a single shuffle."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
)

from wardflow.operators.hourly import drop_null_keys
from wardflow.operators.reshape import union_by_name
from wardflow.operators.skew import KeySample, find_hot_keys, get_rows_per_task
from wardflow.schema import HOUR_COL, KEY_COLS, LAST_HOUR, PATIENT_COL
from wardflow.sources.tables import Cohort

SLICE_COL = "_slice"

_MIN_ROWS_PER_SLICE = 50_000
_SAMPLED_ROWS_PER_SLICE = 200


def range_partition_cohort(cohort: Cohort) -> Cohort | None:
    """Drop rows with null keys and partition by ``_slice``, a range ID that increases with the key.

    A long stay may be split at hour boundaries, with its patients row replicated to each of its
    slices. Returns None if one slice is enough or a single patient-hour exceeds the per-task row
    limit.
    """
    series_dfs = [drop_null_keys(cohort.vitals), drop_null_keys(cohort.labs)]
    boundaries = _estimate_range_boundaries(
        series_dfs, cohort.vitals.count() + cohort.labs.count()
    )
    if (
        not boundaries
        or find_hot_keys([KeySample(df, KEY_COLS) for df in series_dfs], KEY_COLS)
        is not None
    ):
        return None

    def with_slice_id(df: DataFrame, hour: Column, output_col: str) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="_place",
            outputCol=output_col,
        )
        bucketed_df = bucketizer.transform(
            df.withColumn("_place", _numeric_sort_key(hour))
        )
        # Make the key non-nullable, or the join's null check would evaluate the bucketizer again.
        return bucketed_df.withColumn(
            output_col, coalesce(col(output_col).cast("int"), lit(0))
        ).drop("_place")

    patients = with_slice_id(
        cohort.patients.filter(isnotnull(PATIENT_COL)), lit(0), "_first"
    )
    patients = with_slice_id(patients, lit(LAST_HOUR), "_last")
    patients = patients.withColumn(SLICE_COL, explode(sequence("_first", "_last")))
    tables = [patients.drop("_first", "_last")]
    tables += [with_slice_id(df, col(HOUR_COL), SLICE_COL) for df in series_dfs]
    return Cohort(
        *(df.repartitionById(len(boundaries) + 1, SLICE_COL) for df in tables)
    )


def _numeric_sort_key(hour: Column) -> Column:
    """Encode (patient, hour) as a number that is non-decreasing even when large IDs are rounded."""
    return col(PATIENT_COL) + least(greatest(hour, lit(0)), lit(LAST_HOUR)) / (
        4 * LAST_HOUR
    )


def _estimate_range_boundaries(series_dfs: list[DataFrame], size: int) -> list[float]:
    """Estimate boundaries that split ``size`` rows evenly. They affect partitioning, not results."""
    spark = series_dfs[0].sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, size // _MIN_ROWS_PER_SLICE
    )
    # Each task holds its rows twice: once for the join and once to sort the joined rows.
    num_slices = max(parallelism, math.ceil(2 * size / get_rows_per_task(spark)))
    if num_slices < 2:
        return []
    sort_keys = union_by_name(
        df.select(_numeric_sort_key(col(HOUR_COL)).alias("place")) for df in series_dfs
    )
    sample_df = sort_keys.sample(
        fraction=min(1.0, _SAMPLED_ROWS_PER_SLICE * num_slices / size), seed=0
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return sorted(
        set(sample_df.approxQuantile("place", probabilities, 0.05 / num_slices))
    )
