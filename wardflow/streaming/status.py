"""Maintain the status and labels of current stays, regardless of message arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct, when

from wardflow.functions.labels import EVENT_HOUR, horizon_label
from wardflow.operators.hourly import build_patient_lookup
from wardflow.operators.pruning import prune_by_patient_ranges
from wardflow.operators.reshape import union_by_name
from wardflow.operators.skew import salted_join
from wardflow.runtime import cached
from wardflow.schema import (
    HORIZON_HOURS,
    HOUR_COL,
    KEY_COLS,
    LABEL_COL,
    PATIENT_COL,
    SCORE_COL,
)
from wardflow.sources.stored import KeyedTable
from wardflow.streaming.feed import (
    filter_patient_hour_messages,
    is_kind,
    run_on_stored_feed,
)
from wardflow.streaming.runner import DEFAULT_BATCHES, for_each_batch

_STATUS_BOARD_SCHEMA = (
    f"{PATIENT_COL} bigint, vitals_hour int, heart_rate double, oxygen_device string, labs_hour int, "
    f"{SCORE_COL} double, first_event_hour int, discharged boolean"
)
_LABELS_SCHEMA = (
    f"{PATIENT_COL} bigint, {HOUR_COL} int, {LABEL_COL} int, "
    "measured boolean, deteriorated boolean, discharged boolean"
)

# Maps each patient-hour flag to the message kinds that set it.
_MESSAGE_KINDS_BY_FLAG = {
    "measured": ("vitals", "labs"),
    "deteriorated": ("deterioration",),
    "discharged": ("discharge",),
}


def keep_patient_board(feed: DataFrame, out_dir: str) -> DataFrame:
    """Maintain one row per patient in ``board``: latest vitals and labs, first event and discharge.

    Messages are ordered by observation hour, then receipt time, so a late message never
    overwrites newer values. Each batch upserts only the patients it contains.
    """

    def get_latest_values(kind: str, *value_cols: str) -> Column:
        return F.max(
            when(
                is_kind(kind),
                struct(HOUR_COL, "received_at", "message_id", *value_cols),
            )
        )

    latest_vitals = get_latest_values(
        "vitals", "vital_values.heart_rate", "vital_values.oxygen_device"
    )
    latest_labs = get_latest_values("labs", f"lab_values.{SCORE_COL}")
    status_df = (
        filter_patient_hour_messages(feed)
        .groupBy(PATIENT_COL)
        .agg(
            latest_vitals[HOUR_COL].alias("vitals_hour"),
            latest_vitals["heart_rate"].alias("heart_rate"),
            latest_vitals["oxygen_device"].alias("oxygen_device"),
            latest_labs[HOUR_COL].alias("labs_hour"),
            latest_labs[SCORE_COL].alias(SCORE_COL),
            F.min(when(is_kind("deterioration"), col(HOUR_COL))).alias(
                "first_event_hour"
            ),
            bool_or(is_kind("discharge")).alias("discharged"),
        )
    )
    status_table = KeyedTable(
        feed.sparkSession, f"{out_dir}/board", _STATUS_BOARD_SCHEMA, [PATIENT_COL]
    )
    for_each_batch(
        status_df,
        out_dir,
        lambda batch_df, batch_id: status_table.upsert(batch_id, batch_df),
        "update",
    )
    return status_table.read()


def keep_delayed_labels(feed: DataFrame, out_dir: str) -> DataFrame:
    """Maintain each measured patient-hour's label in ``labels``; null until the outcome is known.

    A deterioration event resolves all of a patient's labels. Without one, an hour is negative once
    the patient is discharged or their messages pass its prediction horizon. A late event revises
    resolved labels. Each batch relabels only the patients it contains and upserts only changed rows.
    """
    labels_table = KeyedTable(
        feed.sparkSession, f"{out_dir}/labels", _LABELS_SCHEMA, KEY_COLS
    )
    flags_df = filter_patient_hour_messages(feed).select(
        *KEY_COLS,
        *(
            is_kind(*kinds).alias(flag)
            for flag, kinds in _MESSAGE_KINDS_BY_FLAG.items()
        ),
    )

    def upsert_labels(batch_df: DataFrame, batch_id: int) -> None:
        pruned_df = prune_by_patient_ranges(labels_table.read(), batch_df)
        existing_df = salted_join(
            pruned_df,
            batch_df.select(PATIENT_COL).distinct(),
            [PATIENT_COL],
            "left_semi",
        )
        patient_hours = (
            union_by_name(
                [
                    existing_df.withColumn(
                        "as_stored", struct(LABEL_COL, *_MESSAGE_KINDS_BY_FLAG)
                    ),
                    batch_df,
                ]
            )
            .groupBy(*KEY_COLS)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in (*_MESSAGE_KINDS_BY_FLAG, "as_stored")
                )
            )
        )
        with cached(patient_hours):
            has_changed = ~struct(LABEL_COL, *_MESSAGE_KINDS_BY_FLAG).eqNullSafe(
                col("as_stored")
            )
            labels_table.upsert(
                batch_id,
                _with_labels(patient_hours)
                .filter(has_changed)
                .select(*KEY_COLS, LABEL_COL, *_MESSAGE_KINDS_BY_FLAG),
            )

    for_each_batch(flags_df, out_dir, upsert_labels)
    return labels_table.read().filter("measured").select(*KEY_COLS, LABEL_COL)


def _with_labels(patient_hours: DataFrame) -> DataFrame:
    outcomes = build_patient_lookup(
        patient_hours,
        F.min(when(col("deteriorated"), col(HOUR_COL))).alias(EVENT_HOUR),
        bool_or("discharged").alias("has_left"),
        F.max(HOUR_COL).cast("bigint").alias("latest_hour"),
    )
    is_outcome_known = expr(
        f"{EVENT_HOUR} IS NOT NULL OR has_left OR latest_hour - {HOUR_COL} > {HORIZON_HOURS}"
    )
    return patient_hours.join(outcomes, PATIENT_COL).withColumn(
        LABEL_COL, when(is_outcome_known, horizon_label())
    )


def stream_patient_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain one current status row per patient, regardless of message arrival order.

    Runs :func:`keep_patient_board` on the bedside feed in ``data_dir``.
    """
    return run_on_stored_feed(keep_patient_board, spark, data_dir, out_dir, batches)


def stream_delayed_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Label streaming patient-hours once their outcome is known, and revise them after late events.

    Runs :func:`keep_delayed_labels` on the bedside feed in ``data_dir``.
    """
    return run_on_stored_feed(keep_delayed_labels, spark, data_dir, out_dir, batches)
