"""Stream-stream join of vitals and labs messages by patient-hour."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from wardflow.operators.hourly import drop_null_keys
from wardflow.operators.reshape import union_by_name
from wardflow.operators.skew import get_rows_per_task
from wardflow.schema import FEED, HOUR_COL, KEY_COLS, PATIENT_COL, SCORE_COL
from wardflow.sources.stored import AppendTable
from wardflow.sources.tables import read_table, write_table
from wardflow.streaming.feed import (
    is_kind,
    filter_on_time,
    run_on_stored_feed,
    deduplicate_messages,
)
from wardflow.streaming.runner import DEFAULT_BATCHES, append_to_table, read_state

MAX_GAP = "INTERVAL 1 HOUR"
# Salt count for every patient when the feed's key distribution is unknown.
DEFAULT_SALTS = 8

_VITAL_SIGNS = ("heart_rate", "systolic_bp")
_LAB_RESULTS = ("lactate", SCORE_COL)
_MAX_HOT_PATIENTS = 1_000
_MAX_SALTS = 256

# The state store that holds the join's buffered left-side rows and their matched flags.
_LEFT_STATE_STORE = "left-keyWithIndexToValue"


def find_hot_patients(messages: DataFrame) -> dict[int, int]:
    """Return the join salt count for each hot patient in a sample of the feed.

    The count is the ratio of vitals to labs messages or the number of tasks needed for the
    patient's potential join output, whichever is larger. Patients without skew are not salted.
    """
    return dict(_compute_salt_counts(messages).collect())


def _compute_salt_counts(messages: DataFrame) -> DataFrame:
    kind_counts = (
        count_if(is_kind(kind)).cast("double").alias(kind)
        for kind in ("vitals", "labs")
    )
    vitals_to_labs_ratio = floor(F.sum("vitals") / (F.sum("labs") + 1))
    estimated_tasks = ceil(
        expr("sum(vitals * labs)") / get_rows_per_task(messages.sparkSession)
    )
    salt_count = least(greatest(vitals_to_labs_ratio, estimated_tasks), lit(_MAX_SALTS))
    return (
        drop_null_keys(messages)
        .groupBy(*KEY_COLS)
        .agg(*kind_counts)
        .groupBy(PATIENT_COL)
        .agg(F.sum("vitals").alias("sent"), salt_count.alias("salts"))
        .filter("salts > 1")
        .orderBy(desc("sent"), PATIENT_COL)
        .limit(_MAX_HOT_PATIENTS)
        .drop("sent")
    )


def pair_readings(
    feed: DataFrame, out_dir: str, salt_counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Left-join on-time vitals to labs for the same patient-hour, observed at most an hour apart.

    Matches are appended to ``pairs`` immediately, and unmatched vitals once the watermark rules
    out a match. Unmatched vitals still buffered at the end of a run are written to ``waiting``.
    Returns the union of both tables.

    Streaming joins have no adaptive skew handling, so each patient in ``salt_counts`` has their
    vitals spread over that many salts and their labs replicated to each; see
    :func:`find_hot_patients`. Without a mapping, every patient gets ``DEFAULT_SALTS``. Salt counts
    must not change between runs that share an ``out_dir``.
    """
    spark = feed.sparkSession
    salt_count = lit(DEFAULT_SALTS if salt_counts is None else 1)
    if salt_counts:
        map_entries = ", ".join(
            f"{patient_id}L, {count}" for patient_id, count in salt_counts.items()
        )
        salt_count = expr(
            f"coalesce(try_element_at(map({map_entries}), {PATIENT_COL}), 1)"
        )

    def prepare_messages(kind: str) -> DataFrame:
        return deduplicate_messages(
            filter_on_time(drop_null_keys(feed).filter(is_kind(kind)))
        )

    vitals = prepare_messages("vitals").select(
        col("message_id").alias("vitals_message_id"),
        *KEY_COLS,
        "observed_at",
        *(f"vital_values.{name}" for name in _VITAL_SIGNS),
        pmod(F.hash("message_id"), salt_count).alias("salt"),
    )
    labs = prepare_messages("labs").select(
        *(
            col(name).alias(f"labs_{name}")
            for name in ("message_id", *KEY_COLS, "observed_at")
        ),
        *(f"lab_values.{name}" for name in _LAB_RESULTS),
        explode(sequence(lit(0), salt_count - 1)).alias("labs_salt"),
    )
    join_condition = expr(
        f"{PATIENT_COL} = labs_{PATIENT_COL} AND {HOUR_COL} = labs_{HOUR_COL} AND salt = labs_salt "
        f"AND labs_observed_at >= observed_at - {MAX_GAP} "
        f"AND labs_observed_at <= observed_at + {MAX_GAP}"
    )
    joined_df = vitals.join(labs, join_condition, "left").select(
        "vitals_message_id", "labs_message_id", *KEY_COLS, *_VITAL_SIGNS, *_LAB_RESULTS
    )
    pairs = append_to_table(joined_df, out_dir, "pairs")

    buffered_df = read_state(
        spark, out_dir, [*vitals.columns, "matched"], storeName=_LEFT_STATE_STORE
    )
    if buffered_df is None:
        return pairs
    unmatched_df = buffered_df.filter("NOT matched").select(
        "vitals_message_id", *KEY_COLS, *_VITAL_SIGNS
    )
    return union_by_name([pairs, write_table(unmatched_df, f"{out_dir}/waiting")])


def stream_pair_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join streaming vitals to labs for the same hour, keeping unmatched vitals.

    Runs :func:`pair_readings` on the bedside feed in ``data_dir``, with hot patients salted.
    """

    def pair_with_persisted_salts(feed: DataFrame, job_dir: str) -> DataFrame:
        salts_table = AppendTable(
            spark, f"{job_dir}/salts", f"{PATIENT_COL} bigint, salts bigint"
        )
        if not salts_table.batches():
            salts_table.append(
                0, _compute_salt_counts(read_table(spark, data_dir, FEED))
            )
        return pair_readings(feed, job_dir, dict(salts_table.read().collect()))

    return run_on_stored_feed(
        pair_with_persisted_salts, spark, data_dir, out_dir, batches, in_order=True
    )
