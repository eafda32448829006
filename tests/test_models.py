"""Test trained models for held-out accuracy, data leakage and scoring of every row, including edge cases."""

import re
from functools import partial
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.support.compare import run_sql
from wardflow.models.explanation import feature_importance
from wardflow.runtime import run_concurrently
from wardflow.schema import (
    FEATURES,
    KEY_COLS,
    LABEL_COL,
)
from wardflow.sqltext import load_statement


def load_study_rows(data_dir):
    return run_sql(data_dir, load_statement("study_rows")).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


def run_jobs_concurrently(spark, jobs, data_dirs):
    """Run every job on every data directory concurrently and return results keyed by (job, directory)."""
    cases = list(product(jobs, data_dirs))
    return dict(
        zip(
            cases,
            run_concurrently(
                spark, [partial(job, spark, data_dir) for job, data_dir in cases]
            ),
        )
    )


def join_to_study(result_df, study_pdf):
    """Join the result to the study rows on key and label, asserting a complete one-to-one match."""
    result_pdf = to_pandas(result_df)
    joined_pdf = result_pdf.merge(
        study_pdf, on=[*KEY_COLS, LABEL_COL], validate="one_to_one"
    )
    assert len(joined_pdf) == len(result_pdf) == len(study_pdf)
    return joined_pdf


def test_feature_importances_are_ranked_and_normalized(spark, sample_dir):
    report_pdf = to_pandas(feature_importance(spark, sample_dir))
    for model_name in ("logistic", "random_forest"):
        model_pdf = report_pdf[report_pdf.model_name == model_name].sort_values(
            "importance_rank"
        )
        assert sorted(model_pdf.feature) == sorted(FEATURES)
        assert list(model_pdf.importance_rank) == list(range(1, 22))
        assert model_pdf.importance.is_monotonic_decreasing
        assert model_pdf.importance.sum() == pytest.approx(1)
        assert "gender" not in set(model_pdf.feature[:5])
        assert model_pdf[model_pdf.feature.isin(FEATURES[1:17])].importance.sum() > 0.5
