"""Build the hourly panel and the ML-ready view, and publish them as sorted CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from wardflow.operators.panel import (
    limit_patients,
    sort_panel,
    join_panel,
    ml_ready,
    build_sorted_panel,
)
from wardflow.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    limit_codegen_method_size,
)
from wardflow.schema import FEATURES, LABEL_COL, ML_READY, PANEL
from wardflow.sources.csv_files import read_view, write_csv
from wardflow.sources.tables import Cohort, read_cohort


def hourly_panel(
    spark: SparkSession, data_dir: str, max_patients: int | None = None
) -> DataFrame:
    """Return the measurements and 12-hour deterioration label for each patient-hour.

    The panel is returned unsorted and nothing is written. ``max_patients`` limits it to the first
    N rows of the patients table, by ascending ID; a negative value drops rows from the end.
    """
    return join_panel(
        _read_limited_cohort(spark, data_dir, max_patients),
        known_only=max_patients is not None,
    )


def _read_limited_cohort(
    spark: SparkSession, data_dir: str, max_patients: int | None = None
) -> Cohort:
    cohort = read_cohort(spark, data_dir, keep_extras=True)
    return cohort if max_patients is None else limit_patients(cohort, max_patients)


def write_views(
    panel_df: DataFrame, out_dir: str, is_ordered: bool = False
) -> DataFrame:
    """Write ``hourly_panel`` and ``ml_ready`` under ``out_dir``, and return the sorted panel.

    The panel is joined and sorted once. Both views are derived from that materialized result,
    so they have the same row order.
    """
    spark = panel_df.sparkSession
    with limit_codegen_method_size(spark):
        sorted_df = materialize(panel_df if is_ordered else sort_panel(panel_df))
    views = {PANEL.name: sorted_df, ML_READY.name: ml_ready(sorted_df)}
    run_concurrently(
        spark,
        [partial(write_csv, df, f"{out_dir}/{name}") for name, df in views.items()],
    )
    return sorted_df


def build_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_patients: int | None = None,
) -> DataFrame:
    """Write both views as CSV with headers, sorted by patient and hour, and return the panel.

    No validation or cleaning is applied. A rerun overwrites the existing views.
    """
    cohort = _read_limited_cohort(spark, data_dir, max_patients)
    panel_df = build_sorted_panel(cohort, known_only=max_patients is not None)
    return write_views(
        panel_df, resolve_output_dir(spark, out_dir, "views"), is_ordered=True
    )


def build_views_first_patients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_patients: int | None = 50,
) -> DataFrame:
    """Build both views for the first ``max_patients`` patients, to smoke test new input data."""
    return build_views(spark, data_dir, out_dir, max_patients)


def build_ml_ready_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish only the training table, and read it back from CSV as consumers would."""
    path = f"{resolve_output_dir(spark, out_dir, 'views')}/{ML_READY.name}"
    with limit_codegen_method_size(spark):
        write_csv(
            ml_ready(build_sorted_panel(_read_limited_cohort(spark, data_dir))), path
        )
    return read_view(spark, path, ML_READY)


def feature_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ML-ready view as a ``features`` struct and the target column.

    Both stay in one DataFrame because row order is not guaranteed to match across DataFrames.
    """
    return hourly_panel(spark, data_dir).select(
        struct(*FEATURES).alias("features"), LABEL_COL
    )
