"""Test that data preparation and model fitting avoid redundant scans and row duplication."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.work import executed_plans, get_shuffle_columns
from wardflow.models.explanation import feature_importance
from wardflow.schema import VITALS
from wardflow.sources.tables import read_table

INPUT_COLUMNS = ["heart_rate", "lactate", "age", "oxygen_device", "gender"]


def readings(spark):
    return spark.range(0, 600, 1, 2).selectExpr(
        "60 + id % 50 AS heart_rate",
        "if(id % 9 = 0, NULL, id % 13) AS lactate",
        "50 AS age",
        "array('none', 'none', 'nasal', 'mask', 'other', NULL, 'none')[id % 7] AS oxygen_device",
        "'F' AS gender",
        "int(id % 50 + 6 * (id % 7) - id % 13 + pmod(xxhash64(id), 60) > 85) AS y",
    )


class ConcurrencyProbeLearner:
    """Fake learner whose fit() returns whether another fit() call ran concurrently."""

    def __init__(self, timeout_seconds):
        self.meeting = threading.Barrier(2, timeout=timeout_seconds)

    def fit(self, examples):
        try:
            self.meeting.wait()
        except threading.BrokenBarrierError:
            return False
        return True


def test_feature_importance_avoids_row_expansion_and_sort_aggregation(spark, small_dir):
    with executed_plans(spark) as plans:
        feature_importance(spark, small_dir)
    assert VITALS.columns in get_shuffle_columns(plans)
    assert "SortAggregate" not in "".join(plans) and "Expand" not in "".join(plans)
