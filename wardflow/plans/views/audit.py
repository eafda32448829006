"""Audit the row counts and labels of the views before they are used for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, try_divide

from wardflow.functions.labels import recorded_event_hour
from wardflow.functions.values import holds
from wardflow.operators.panel import count_panel_rows
from wardflow.schema import FEATURES, HORIZON_HOURS, LABEL_COL, PATIENT_COL
from wardflow.sources.tables import read_cohort


def _sum_or_zero(sql_expr: str) -> Column:
    return expr(f"coalesce(sum({sql_expr}), 0)")


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the shape and positive label rate of the model-ready view."""
    row_count = _sum_or_zero("rows")
    positive_count = _sum_or_zero(f"rows * {LABEL_COL}")
    return count_panel_rows(read_cohort(spark, data_dir)).agg(
        row_count.alias("row_count"),
        lit(len(FEATURES)).alias("feature_count"),
        positive_count.alias("positive_rows"),
        try_divide(positive_count, row_count).alias("positive_rate"),
    )


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each known stay's panel row and positive label counts with its patient record.

    A consistent stay has one row per hour, and a positive label in each of the up to 12 hours
    before its event. Missing or duplicate rows in any of the three tables make it inconsistent.
    """
    cohort = read_cohort(spark, data_dir)
    actual_counts = (
        count_panel_rows(cohort)
        .groupBy(PATIENT_COL)
        .agg(
            _sum_or_zero("rows").alias("panel_rows"),
            _sum_or_zero(f"rows * {LABEL_COL}").alias("positive_rows"),
        )
    )
    expected_positives = least(
        coalesce(F.min(recorded_event_hour()), lit(0)), lit(HORIZON_HOURS)
    )
    expected_counts = (
        cohort.patients.filter(col(PATIENT_COL).isNotNull())
        .groupBy(PATIENT_COL)
        .agg(
            F.max("los_hours").alias("expected_rows"),
            expected_positives.alias("expected_positives"),
        )
    )
    is_consistent = holds(
        expr("panel_rows = expected_rows AND positive_rows = expected_positives")
    )
    return (
        actual_counts.join(expected_counts, PATIENT_COL, "right")
        .fillna(0, ["panel_rows", "positive_rows"])
        .withColumn("consistent", is_consistent)
    )
