"""Operational alert reports: episodes, lead time, rapid response triggers and nurse agreement."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from wardflow.functions.labels import (
    EVENT_HOUR,
    has_event_within_horizon,
    horizon_label,
    hours_to_event,
)
from wardflow.functions.values import any_true, holds, without_nan
from wardflow.operators.hourly import (
    get_event_hours,
    drop_null_keys,
    get_patient_outcomes,
    aggregate_matched_hours,
    with_event_hour,
)
from wardflow.operators.skew import salted_join
from wardflow.operators.timeline import consecutive_runs, with_history
from wardflow.plans.alerts.scores import ALERT_THRESHOLD, is_alert, select_valid_scores
from wardflow.schema import (
    HORIZON_HOURS,
    HOUR_COL,
    KEY_COLS,
    LABEL_COL,
    LABS,
    PATIENT_COL,
    PATIENTS,
    SCORE_COL,
    VITALS,
)
from wardflow.sources.tables import read_cohort, read_tables

# Rapid response team call criteria. Maps each reported name to a SQL predicate over vitals.
CALL_CRITERIA = {
    "heart_rate": "heart_rate < 40 OR heart_rate > 130",
    "respiratory_rate": "respiratory_rate < 8 OR respiratory_rate > 28",
    "spo2_pct": "spo2_pct < 90",
    "systolic_bp": "systolic_bp < 90",
}


def alert_episodes(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive alert hours, with their peak and whether they warned of an event."""
    patients, labs = read_tables(spark, data_dir, PATIENTS, LABS)
    alert_hours = (
        drop_null_keys(labs)
        .filter(is_alert(threshold))
        .groupBy(*KEY_COLS)
        .agg(F.max(SCORE_COL).alias(SCORE_COL))
    )
    tie_breaker = -col(HOUR_COL).cast("bigint")
    episodes = consecutive_runs(
        alert_hours, peak=struct(SCORE_COL, tie_breaker.alias("earliness"), HOUR_COL)
    )
    start = col("start_hour")
    end = col("end_hour")
    return with_event_hour(episodes, patients).select(
        PATIENT_COL,
        start.cast("int"),
        end.cast("int"),
        col("hour_count").cast("int"),
        col("peak")[SCORE_COL].alias("peak_score"),
        col("peak")[HOUR_COL].alias("peak_hour"),
        holds(col(EVENT_HOUR).between(start + 1, end + HORIZON_HOURS)).alias("warned"),
    )


def lead_time(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Report whether each event had an alert within the horizon, and the first alert's lead time."""
    patients, labs = read_tables(spark, data_dir, PATIENTS, LABS)
    events = get_event_hours(patients)
    lead_times = (
        salted_join(
            select_valid_scores(labs).filter(col(HOUR_COL) >= 0), events, [PATIENT_COL]
        )
        .filter(has_event_within_horizon(horizon))
        .groupBy(PATIENT_COL)
        .agg(
            count_distinct(HOUR_COL).alias("scored_hours"),
            F.max(when(is_alert(threshold), hours_to_event())).alias("lead_hours"),
        )
    )
    return events.join(lead_times, PATIENT_COL, "left").selectExpr(
        PATIENT_COL,
        EVENT_HOUR,
        "int(coalesce(scored_hours, 0)) AS scored_hours",
        "lead_hours IS NOT NULL AS detected",
        "int(lead_hours) AS lead_hours",
    )


def rapid_response_triggers(
    spark: SparkSession, data_dir: str, criteria: Mapping[str, str] = CALL_CRITERIA
) -> DataFrame:
    """Find patient-hours whose vitals meet a call criterion, and whether deterioration followed.

    ``is_new`` is true if the patient had no trigger in the previous hour.
    """
    patients, vitals = read_tables(spark, data_dir, PATIENTS, VITALS)
    matched_criteria = (
        when(bool_or(expr(condition)), name) for name, condition in criteria.items()
    )
    triggers = (
        drop_null_keys(without_nan(vitals))
        .filter(" OR ".join(f"({condition})" for condition in criteria.values()))
        .groupBy(*KEY_COLS)
        .agg(array_compact(array(*matched_criteria)).alias("criteria"))
    )
    flagged_df = with_history(
        triggers,
        1,
        lambda history: {"is_new": history.previous_hour(col(HOUR_COL)).isNull()},
    )
    return with_event_hour(flagged_df, patients).select(
        *flagged_df.columns, horizon_label().alias(LABEL_COL)
    )


def nurse_alert_agreement(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Cross-tabulate patient-hours by nurse and score alerts, with subsequent deterioration rates."""
    patients, vitals, labs = read_cohort(spark, data_dir)
    group_cols = ["nurse_alerted", "score_alerted"]
    hourly_flags = aggregate_matched_hours(
        vitals,
        labs,
        any_true(col("nurse_alert") == 1).alias("nurse_alerted"),
        any_true(is_alert(threshold)).alias("score_alerted"),
    )
    return (
        hourly_flags.join(get_patient_outcomes(patients), PATIENT_COL)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("hour_count"),
            count_distinct(PATIENT_COL).alias("patient_count"),
            count_if(has_event_within_horizon()).alias("positive_hours"),
        )
        .withColumn("positive_rate", col("positive_hours") / col("hour_count"))
    )
