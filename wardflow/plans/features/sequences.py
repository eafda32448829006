"""Time series as ordered arrays, per sliding window or per stay, for sequence models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
)

from wardflow.functions.labels import horizon_label
from wardflow.functions.values import holds
from wardflow.operators.hourly import (
    has_vitals_and_labs,
    mean_readings,
    aggregate_patient_hours,
    with_event_hour,
    filter_valid_hours,
)
from wardflow.operators.timeline import History, with_history
from wardflow.schema import HOUR_COL, KEY_COLS, LABEL_COL, PATIENT_COL
from wardflow.sources.tables import read_cohort


def sequence_windows(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (
        "heart_rate",
        "respiratory_rate",
        "systolic_bp",
        "lactate",
    ),
    length: int = 6,
) -> DataFrame:
    """Build sliding windows of ``length`` complete hours, oldest first, with the last hour's label.

    An hour is complete if every measure has a finite reading. No padding or imputation is applied.
    """
    patients, vitals, labs = read_cohort(spark, data_dir)
    hourly_df = aggregate_patient_hours(vitals, labs, *mean_readings(measures))
    complete_df = hourly_df.select(*KEY_COLS, *measures).dropna()

    def build_sequence_columns(history: History) -> dict[str, Column]:
        return {
            f"{name}_sequence": history.trailing(collect_list(name))
            for name in measures
        }

    windows_df = (
        with_history(complete_df, length - 1, build_sequence_columns)
        .filter(size(f"{measures[0]}_sequence") == length)
        .drop(*measures)
    )
    return with_event_hour(windows_df, patients).select(
        *windows_df.columns, horizon_label().alias(LABEL_COL)
    )


def stay_sequences(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ("heart_rate", "spo2_pct", "lactate"),
) -> DataFrame:
    """Return one row per stay with hour-indexed measure arrays, an observation mask and labels.

    Hours without a reading are null. Only hours 0 to 71 are included, which bounds the array size.
    """
    patients, vitals, labs = read_cohort(spark, data_dir)
    hourly_df = aggregate_patient_hours(
        filter_valid_hours(vitals), filter_valid_hours(labs), *mean_readings(measures)
    )
    step_struct = struct(*measures, has_vitals_and_labs().alias("observed"))
    stays_df = hourly_df.groupBy(PATIENT_COL).agg(
        (F.max(HOUR_COL) + 1).alias("sequence_length"),
        map_from_entries(collect_list(struct(HOUR_COL, step_struct))).alias("by_hour"),
    )

    def build_hourly_array(value_fn: Callable[[Column], Column]) -> Column:
        return transform(sequence(lit(0), col("sequence_length") - 1), value_fn)

    dense_df = stays_df.withColumn(
        "steps", build_hourly_array(lambda hour: try_element_at("by_hour", hour))
    )
    return with_event_hour(dense_df, patients).select(
        PATIENT_COL,
        "sequence_length",
        *(col(f"steps.{name}").alias(f"{name}_sequence") for name in measures),
        transform("steps.observed", holds).alias("observed"),
        build_hourly_array(lambda hour: horizon_label(hour=hour)).alias(
            "label_sequence"
        ),
    )
