"""Event-time streaming aggregations for per-patient alert episodes and staff alert load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window, when, window

from wardflow.plans.alerts.scores import ALERT_THRESHOLD, is_alert
from wardflow.schema import PATIENT_COL, SCORE_COL
from wardflow.sources.tables import write_table
from wardflow.streaming.feed import (
    is_kind,
    filter_on_time,
    restore_event_time,
    run_on_stored_feed,
    deduplicate_messages,
)
from wardflow.streaming.runner import DEFAULT_BATCHES, append_to_table, read_state

_FEED_SCORE_COL = f"lab_values.{SCORE_COL}"


def _is_score_alert(threshold: float) -> Column:
    return is_kind("labs") & is_alert(threshold, _FEED_SCORE_COL)


def track_episodes(
    feed: DataFrame,
    out_dir: str,
    threshold: float = ALERT_THRESHOLD,
    max_gap: str = "2 hours",
) -> DataFrame:
    """Sessionize each patient's on-time score alerts into episodes, with session gap ``max_gap``.

    An episode is appended to ``closed_episodes`` once the watermark passes its session window.
    Episodes still open when a run ends are written to ``open_episodes``. Return the union of both.
    """
    alerts_df = feed.filter(_is_score_alert(threshold) & col(PATIENT_COL).isNotNull())
    episodes_df = (
        deduplicate_messages(filter_on_time(alerts_df))
        .groupBy(session_window("observed_at", max_gap), PATIENT_COL)
        .agg(
            F.min(restore_event_time("observed_at")).alias("started_at"),
            F.max(restore_event_time("observed_at")).alias("ended_at"),
            count("*").alias("alert_count"),
            F.max(_FEED_SCORE_COL).alias("peak_score"),
        )
    )
    closed_df = append_to_table(
        episodes_df.drop("session_window"), out_dir, "closed_episodes"
    )

    state_df = read_state(feed.sparkSession, out_dir, episodes_df.columns)
    if state_df is None:
        return closed_df
    open_df = state_df.select(*closed_df.columns)
    return closed_df.unionByName(write_table(open_df, f"{out_dir}/open_episodes"))


def track_load(
    feed: DataFrame,
    out_dir: str,
    threshold: float = ALERT_THRESHOLD,
    length: str = "4 hours",
    slide: str = "1 hour",
) -> DataFrame:
    """Count on-time messages, alerts and distinct alerted patients per sliding window.

    A two-stage aggregation gives exact patient counts without storing a set per window: messages
    are counted by window and alerted patient, then rolled up by window. A window is appended to
    ``closed_windows`` once the watermark passes it. Windows still open when a run ends are
    written to ``open_windows``. Return the union of both.
    """
    is_nurse_alert = is_kind("vitals") & (col("vital_values.nurse_alert") == 1)
    is_score_alert = _is_score_alert(threshold)
    messages_df = filter_on_time(feed.filter(is_kind("vitals", "labs"))).select(
        "message_id",
        "observed_at",
        is_nurse_alert.alias("by_nurse"),
        is_score_alert.alias("by_score"),
        when(is_nurse_alert | is_score_alert, col(PATIENT_COL)).alias(
            "alerted_patient"
        ),
    )
    count_exprs = {
        "message_count": count("*"),
        "nurse_alerts": count_if("by_nurse"),
        "score_alerts": count_if("by_score"),
    }
    partial_counts_df = (
        deduplicate_messages(messages_df)
        .groupBy(window("observed_at", length, slide), "alerted_patient")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        patient_count = count("alerted_patient").alias("alerted_patients")
        return (
            df.groupBy("window")
            .agg(*(F.sum(name).alias(name) for name in count_exprs), patient_count)
            .select(
                restore_event_time("window.start").alias("window_start"),
                *count_exprs,
                "alerted_patients",
            )
        )

    closed_df = append_to_table(
        aggregate_by_window(partial_counts_df), out_dir, "closed_windows"
    )
    # The per-patient aggregation is the second of the query's three stateful operators.
    state_df = read_state(feed.sparkSession, out_dir, list(count_exprs), operatorId="1")
    if state_df is None:
        return closed_df
    open_df = aggregate_by_window(state_df.select("key.*", *count_exprs))
    return closed_df.unionByName(write_table(open_df, f"{out_dir}/open_windows"))


def stream_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Group streaming high-risk scores into episodes, so each deterioration counts as one alarm.

    Runs :func:`track_episodes` on the bedside feed in ``data_dir``.
    """
    return run_on_stored_feed(
        track_episodes, spark, data_dir, out_dir, batches, in_order=True
    )


def stream_alert_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track the alarm burden on staff in sliding four-hour windows.

    Runs :func:`track_load` on the bedside feed in ``data_dir``.
    """
    return run_on_stored_feed(
        track_load, spark, data_dir, out_dir, batches, in_order=True
    )
