"""Pairwise Pearson correlations, each computed over the rows where both columns are finite."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from wardflow.functions.values import finite_or_null
from wardflow.operators.reshape import create_literal_df

_MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair, with ``pair_count`` and ``correlation``.

    Each task computes the central moments of every pair, which Spark then merges. This takes one
    pass and avoids the precision loss of raw sums of squares. The correlation is null if either
    column is constant over the pair's rows.
    """
    names = sorted(columns)
    pairs = list(combinations(range(len(names)), 2))

    def center(values: np.ndarray) -> tuple[float, np.ndarray]:
        # Shift by the first value so that a constant column centers to exactly zero.
        offsets = values - values[0]
        mean_offset = offsets.mean()
        return values[0] + mean_offset, offsets - mean_offset

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(pairs), len(_MOMENTS)))
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            valid_masks = [~np.isnan(column) for column in values]
            for acc, (i, j) in zip(moments, pairs):
                mask = valid_masks[i] & valid_masks[j]
                if not mask.any():
                    continue
                (mean_a, a), (mean_b, b) = center(values[i][mask]), center(
                    values[j][mask]
                )
                batch_fraction = len(a) / (acc[0] + len(a))
                delta_a = mean_a - acc[1]
                delta_b = mean_b - acc[2]
                weight = acc[0] * batch_fraction
                acc += (
                    len(a),
                    delta_a * batch_fraction,
                    delta_b * batch_fraction,
                    (a * a).sum() + weight * delta_a * delta_a,
                    (b * b).sum() + weight * delta_b * delta_b,
                    (a * b).sum() + weight * delta_a * delta_b,
                )
        yield pa.record_batch(
            [np.arange(len(pairs)), *moments.T], names=["pair", *_MOMENTS]
        )

    partition_moments = (
        df.select(*(finite_or_null(name).alias(name) for name in names))
        .mapInArrow(
            compute_moments,
            "pair bigint, " + ", ".join(f"{m} double" for m in _MOMENTS),
        )
        .filter("n > 0")
    )

    pair_window = Window.partitionBy("pair")
    for side in "ab":
        partition_moments = partition_moments.withColumn(
            f"gap_{side}",
            col(f"mean_{side}") - max_by(f"mean_{side}", "n").over(pair_window),
        )

    def merge_moments_sql(moment_col: str, x: str, y: str) -> str:
        return f"(sum({moment_col} + n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n))"

    cross_products = merge_moments_sql("products", "gap_a", "gap_b")
    norms = (
        f"sqrt({merge_moments_sql(f'squares_{s}', f'gap_{s}', f'gap_{s}')})"
        for s in "ab"
    )
    correlations = partition_moments.groupBy("pair").agg(
        F.sum("n").cast("bigint").alias("pair_count"),
        expr(f"try_divide({cross_products}, {' * '.join(norms)})").alias("correlation"),
    )

    labels = [(pair_id, names[i], names[j]) for pair_id, (i, j) in enumerate(pairs)]
    pairs_df = create_literal_df(
        df.sparkSession, labels, "pair bigint, column_a string, column_b string"
    )
    return (
        pairs_df.join(correlations, "pair", "left")
        .drop("pair")
        .fillna(0, ["pair_count"])
    )
