"""Running totals and exact quantiles over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    spark_partition_id,
    struct,
    when,
)

from wardflow.operators.skew import find_hot_keys
from wardflow.runtime import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_before``, the sum over a group's preceding rows, and ``<col>_total``.

    ``order_by`` must be unique within each group. A window over the whole group would run in one
    task, so the rows are range-partitioned into slices that are summed independently. Only one
    subtotal per slice passes through the group-level window.
    """
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", struct(*group_cols, spark_partition_id().alias("_number"))
        )
    )

    group_window = Window.partitionBy(*(f"_slice.{name}" for name in group_cols))
    offset_window = group_window.orderBy("_slice._number").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = (
        partitioned_df.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns(
            {f"{c}_before": F.sum(c).over(offset_window) - col(c) for c in sum_cols}
        )
        .withColumns({f"{c}_total": F.sum(c).over(group_window) for c in sum_cols})
        .drop(*sum_cols)
    )

    slice_window = Window.partitionBy("_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    prefix_sums = {
        f"{c}_before": col(f"{c}_before") + F.sum(c).over(running_window) - col(c)
        for c in sum_cols
    }
    return (
        partitioned_df.join(offsets, "_slice").withColumns(prefix_sums).drop("_slice")
    )


def _cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
    )
    return with_running_totals(counts, [col(value_col)], ["n"], group_cols)


def compute_lower_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's median, using the lower middle value for even counts. Ignores nulls."""
    ranked_df = _cumulative_value_counts(df, group_cols, value_col)
    is_median = "(n_total - 1) div 2 BETWEEN n_before AND n_before + n - 1"
    return ranked_df.filter(is_median).select(*group_cols, value_col)


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a column for each named quantile, linearly interpolated.

    Nulls are ignored. Equal values are counted before the shuffle and, unlike Spark's
    ``percentile``, this never holds a whole group in memory.
    """
    ranked_df = _cumulative_value_counts(df, group_cols, value_col)

    def quantile_expr(probability: float) -> Column:
        position = (col("n_total") - 1) * probability
        low = F.max(when(col("n_before") <= floor(position), col(value_col)))
        high = F.max(when(col("n_before") <= ceil(position), col(value_col)))
        weight = F.max(position - floor(position))
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return ranked_df.groupBy(*group_cols).agg(
        *(quantile_expr(p).alias(name) for name, p in quantiles.items())
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median per group for high-cardinality, possibly skewed, non-null keys.

    Regular keys use Spark's single-pass ``median``; hot keys use :func:`compute_exact_quantiles`.
    """
    median = F.median(value_col).alias(output_col)
    hot_keys = find_hot_keys(df, group_cols)
    if hot_keys is None:
        return df.groupBy(*group_cols).agg(median)
    regular_medians = (
        df.join(hot_keys, list(group_cols), "left_anti")
        .groupBy(*group_cols)
        .agg(median)
    )
    hot_medians = compute_exact_quantiles(
        df.join(hot_keys, list(group_cols), "left_semi"),
        group_cols,
        value_col,
        {output_col: 0.5},
    )
    return regular_medians.unionByName(hot_medians)
