"""Select valid hourly risk scores and label them with patient outcomes for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.functions.labels import EVENT_HOUR, has_event_within_horizon
from wardflow.operators.hourly import drop_null_keys, get_patient_outcomes
from wardflow.operators.ranking import score_counts
from wardflow.operators.skew import salted_join
from wardflow.schema import KEY_COLS, LABS, PATIENT_COL, PATIENTS, SCORE_COL
from wardflow.sources.tables import read_tables

ALERT_THRESHOLD = 0.5


def is_alert(
    threshold: float | Column = ALERT_THRESHOLD, score_col: str = SCORE_COL
) -> Column:
    """Return whether the score meets the threshold. Scores above 1 are invalid and never alert."""
    return col(score_col).between(threshold, 1)


def select_valid_scores(labs: DataFrame) -> DataFrame:
    """Select the keys and score from labs rows with non-null keys and a score in [0, 1]."""
    return drop_null_keys(labs).filter(is_alert(0)).select(*KEY_COLS, SCORE_COL)


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read known patients' valid scores with ``event_hour`` and ``positive``, keeping duplicates."""
    patients, labs = read_tables(spark, data_dir, PATIENTS, LABS)
    outcomes = get_patient_outcomes(patients).select(PATIENT_COL, EVENT_HOUR)
    return salted_join(select_valid_scores(labs), outcomes, [PATIENT_COL]).withColumn(
        "positive", has_event_within_horizon()
    )


def read_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positives and negatives per distinct score in :func:`read_labelled_scores`."""
    return score_counts(
        read_labelled_scores(spark, data_dir), SCORE_COL, col("positive")
    )
