"""Compute global prefix sums without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wardflow.functions.values import sql_array
from wardflow.llm.scratch import materialize_checkpoint


class PrefixSums(NamedTuple):
    rows: DataFrame
    totals: dict[str, int]


def compute_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], value_cols: Mapping[str, Column]
) -> PrefixSums:
    """Return the rows with an exclusive prefix sum per value column, and the grand totals.

    Rows are range-partitioned by ``order_by``, ascending. Only per-partition subtotals are
    collected to the driver, where they determine each partition's starting offset. Tied rows are
    ordered consecutively and can span partitions like any other rows. Values must be integers, and
    nulls count as 0.
    """
    sort_keys = {f"key_{index}": key for index, key in enumerate(order_by)}
    sort_keys["tie"] = monotonically_increasing_id()
    value_exprs = [
        coalesce(value.cast("long"), lit(0)).alias(name)
        for name, value in value_cols.items()
    ]
    # Tiebreaker ids and sampled range boundaries are nondeterministic, so checkpoint both.
    indexed_df = materialize_checkpoint(
        df.select(
            struct("*").alias("row"),
            struct(*value_exprs).alias("amount"),
            *(key.alias(name) for name, key in sort_keys.items()),
        )
    )
    partitioned_df = materialize_checkpoint(
        indexed_df.repartitionByRange(*sort_keys).withColumn(
            "slice", spark_partition_id()
        )
    )

    subtotals_df = partitioned_df.groupBy("slice").agg(
        *(F.sum(col("amount")[name]) for name in value_cols)
    )
    subtotals = {partition_id: sums for partition_id, *sums in subtotals_df.collect()}
    n_partitions = max(subtotals, default=0) + 1
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum_cols, totals = [], {}
    for index, name in enumerate(value_cols):
        sums = (
            subtotals[partition_id][index] if partition_id in subtotals else 0
            for partition_id in range(n_partitions)
        )
        *offsets, totals[name] = accumulate(sums, initial=0)
        row_value = col("amount")[name]
        partition_offset = expr(sql_array(offsets))[col("slice")]
        prefix_sum_cols.append(
            (
                partition_offset + F.sum(row_value).over(running_window) - row_value
            ).alias(name)
        )

    passthrough_cols = [
        col("row")[name].alias(name) for name in df.drop(*value_cols).columns
    ]
    return PrefixSums(
        partitioned_df.repartitionById(n_partitions, "slice").select(
            *passthrough_cols, *prefix_sum_cols
        ),
        totals,
    )
