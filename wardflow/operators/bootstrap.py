"""Compute exact ROC AUC for many patient-level bootstrap resamples in a single pass."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from wardflow.functions.draws import draw
from wardflow.operators.ranking import rank_scores, roc_area
from wardflow.schema import PATIENT_COL

_WEIGHT_BITS = 16

# A segment is a score range in one resample, keyed by its maximum score. ``excess_wins`` is its
# concordant pair count (Mann-Whitney U) minus the all-ties baseline of half the pairs.
_SEGMENT_SUM_TYPES = {
    "positives": "bigint",
    "negatives": "bigint",
    "excess_wins": "double",
}
_SEGMENT_TYPES = {"resample": "bigint", "score": "double", **_SEGMENT_SUM_TYPES}

_Batches = Iterator[pa.RecordBatch]


def bootstrap_roc_auc(counts: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Compute ``roc_area`` for each ``resample`` from per-patient score counts.

    Resample 0 is the original data. The rest use the Poisson bootstrap: each patient's weight is
    derived from a hash of the id, so tasks agree on the weights without coordination. Rows are
    sorted by score once and never replicated per resample. Each batch is aggregated into three
    segments: its highest score, its lowest, and everything between. The boundary scores stay
    separate because ties can span adjacent batches, which lets even the most frequent score be
    split across many tasks.
    """
    patient_hash = draw(PATIENT_COL, seed, "bootstrap").alias("draw")
    segments = (
        counts.select("score", patient_hash, "positives", "negatives")
        .orderBy(desc("score"), "draw")
        .mapInArrow(
            _make_segment_aggregator(num_resamples, seed),
            ", ".join(map(" ".join, _SEGMENT_TYPES.items())),
        )
        .groupBy("resample", "score")
        .agg(*(F.sum(name).alias(name) for name in _SEGMENT_SUM_TYPES))
    )
    segment_concordance = expr("positives / 2 * negatives + excess_wins")
    ranked_df = rank_scores(segments, ["resample"])
    return ranked_df.groupBy("resample").agg(
        roc_area(segment_concordance).alias("roc_area")
    )


def _poisson_quantiles() -> np.ndarray:
    """Return evenly spaced quantiles of the Poisson distribution with mean 1."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(2**_WEIGHT_BITS) + 0.5) / 2**_WEIGHT_BITS)


def _make_segment_aggregator(
    num_resamples: int, seed: int
) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""
    quantiles = _poisson_quantiles()
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=num_resamples, dtype=np.uint64)
        | 1
    )

    def generate_weights(hashes: np.ndarray) -> Iterator[np.ndarray | int]:
        yield 1
        for multiplier in multipliers:
            yield quantiles[
                (hashes.view(np.uint64) * multiplier) >> (64 - _WEIGHT_BITS)
            ]

    def sum_segments(
        positives: np.ndarray, negatives: np.ndarray, starts: np.ndarray
    ) -> tuple:
        """Compute segment totals from class counts per distinct score, highest score first."""
        positives_above = np.cumsum(positives, dtype=float) - positives
        positives_above -= np.repeat(
            positives_above[starts], np.diff(starts, append=len(positives_above))
        )
        concordant_pairs = np.add.reduceat(
            negatives * (positives_above + positives / 2), starts
        )
        positives, negatives = (
            np.add.reduceat(n, starts) for n in (positives, negatives)
        )
        return positives, negatives, concordant_pairs - positives / 2 * negatives

    def aggregate_segments(batches: _Batches) -> _Batches:
        for batch in batches:
            scores, hashes, *class_counts = (
                column.to_numpy() for column in batch.columns
            )
            tie_starts = np.flatnonzero(np.r_[True, scores[1:] != scores[:-1]])
            last_tie = len(tie_starts) - 1
            starts = np.unique([0, min(1, last_tie), last_tie])
            sums = [
                sum_segments(
                    *(np.add.reduceat(n * weights, tie_starts) for n in class_counts),
                    starts,
                )
                for weights in generate_weights(hashes)
            ]
            columns = [
                np.repeat(np.arange(len(sums)), len(starts)),
                np.tile(scores[tie_starts[starts]], len(sums)),
                *map(np.concatenate, zip(*sums)),
            ]
            yield pa.record_batch(columns, names=list(_SEGMENT_TYPES))

    return aggregate_segments
