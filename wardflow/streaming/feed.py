"""Shared helpers for bedside feed jobs: message kinds, late data, deduplication and replay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from wardflow.operators.hourly import drop_null_keys
from wardflow.runtime import resolve_output_dir
from wardflow.schema import FEED
from wardflow.streaming.replay import replay, replay_in_order

MESSAGE_KINDS = ("vitals", "labs", "deterioration", "discharge")
RECEIPT_ORDER = ("received_at", "message_id")
MAX_DELAY_HOURS = 6
MICROS_PER_SECOND = 1_000_000
MAX_DELAY_MICROS = MAX_DELAY_HOURS * 3600 * MICROS_PER_SECOND

# Spark's watermark starts in 1970 and drops anything earlier, so event times are shifted forward
# by about 2,100 years. The offset is a multiple of common window durations, preserving alignment.
_EVENT_TIME_OFFSET_MICROS = 776_160 * 86_400 * MICROS_PER_SECOND


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def delay_micros() -> Column:
    """Return the microseconds from observation to receipt; negative if the sender's clock is ahead."""
    return unix_micros("received_at") - unix_micros("observed_at")


def filter_patient_hour_messages(feed: DataFrame) -> DataFrame:
    """Keep messages of a known kind with a non-null patient and hour, regardless of lateness."""
    return drop_null_keys(feed).filter(is_kind(*MESSAGE_KINDS))


def filter_on_time(feed: DataFrame) -> DataFrame:
    """Keep messages received at most six hours after observation, and apply a watermark.

    Filtering first prevents future timestamps caused by clock skew from advancing the watermark.
    As long as messages arrive in receipt order, the watermark never drops an on-time message.
    ``observed_at`` is shifted by the event-time offset; :func:`restore_event_time` reverses this.
    """
    on_time_df = feed.filter(delay_micros().between(0, MAX_DELAY_MICROS))
    shifted_event_time = timestamp_micros(
        unix_micros("observed_at") + _EVENT_TIME_OFFSET_MICROS
    )
    shifted_df = on_time_df.withColumn("observed_at", shifted_event_time)
    return shifted_df.withWatermark("observed_at", f"{MAX_DELAY_HOURS} hours 1 second")


def restore_event_time(col_name: str) -> Column:
    """Remove the event-time offset added by :func:`filter_on_time` from a timestamp column."""
    return timestamp_micros(unix_micros(col_name) - _EVENT_TIME_OFFSET_MICROS)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate :func:`filter_on_time` output. Ids behind the watermark are evicted from state."""
    return messages.dropDuplicates(["message_id", "observed_at"])


def run_on_stored_feed(
    job: Callable[[DataFrame, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    batches: int,
    in_order: bool = False,
) -> DataFrame:
    """Run a job on the feed in ``data_dir``. Watermarked jobs need receipt order (``in_order``)."""
    out_dir = resolve_output_dir(spark, out_dir, "feed")
    if not in_order:
        return job(replay(spark, data_dir, FEED, out_dir, batches), out_dir)
    for feed, job_dir in replay_in_order(
        spark, data_dir, FEED, out_dir, RECEIPT_ORDER, batches
    ):
        result = job(feed, job_dir)
    return result
