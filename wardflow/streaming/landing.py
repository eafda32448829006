"""Ingest the bedside feed exactly once, into one landing table per message kind."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from wardflow.operators.reshape import union_by_name
from wardflow.runtime import cached, run_concurrently
from wardflow.schema import FEED, HOUR_COL, LABS, PATIENT_COL, VITALS, TableSchema
from wardflow.sources.stored import AppendTable
from wardflow.streaming.feed import (
    MESSAGE_KINDS,
    MAX_DELAY_MICROS,
    MICROS_PER_SECOND,
    delay_micros,
    is_kind,
    run_on_stored_feed,
)
from wardflow.streaming.runner import DEFAULT_BATCHES, for_each_batch

ACCEPTED = "accepted"

_ROUTING_TYPES = {"route": "string", "delay_seconds": "bigint"}
_ENVELOPE_TYPES = {
    name: dtype for name, dtype in FEED.types.items() if not dtype.startswith("struct")
}

DEAD_LETTER = TableSchema("set_aside", FEED.types | _ROUTING_TYPES)
LANDING_TABLES = (
    TableSchema("vitals", VITALS.types | _ENVELOPE_TYPES | _ROUTING_TYPES),
    TableSchema("labs", LABS.types | _ENVELOPE_TYPES | _ROUTING_TYPES),
    TableSchema("deterioration", _ENVELOPE_TYPES | _ROUTING_TYPES),
    TableSchema("discharge", _ENVELOPE_TYPES | _ROUTING_TYPES),
    DEAD_LETTER,
)


def message_route() -> Column:
    """Return a message's first rejection reason, or ``accepted`` if it passes every check."""
    is_incomplete = (
        expr(f"{PATIENT_COL} IS NULL OR {HOUR_COL} IS NULL OR observed_at IS NULL")
        | (is_kind("vitals") & col("vital_values").isNull())
        | (is_kind("labs") & col("lab_values").isNull())
    )
    return (
        when(~is_kind(*MESSAGE_KINDS), "unknown_kind")
        .when(is_incomplete, "incomplete")
        .when(delay_micros() < 0, "clock_error")
        .when(delay_micros() > MAX_DELAY_MICROS, "late")
        .otherwise(ACCEPTED)
    )


def get_landing_table(
    spark: SparkSession, out_dir: str, table: TableSchema
) -> AppendTable:
    return AppendTable(spark, f"{out_dir}/{table.name}", table.ddl)


def land_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Deduplicate messages, append them to their landing tables, and return each message's route.

    Accepted messages go to the table for their kind, the rest to the ``set_aside`` dead-letter
    table. A message may be redelivered at any time, so deduplication state is never evicted.
    """
    spark = feed.sparkSession
    sinks = {
        table: get_landing_table(spark, out_dir, table) for table in LANDING_TABLES
    }
    delay_seconds = expr(
        f"(delay - pmod(delay, {MICROS_PER_SECOND})) div {MICROS_PER_SECOND}"
    )
    destination = when(col("route") == ACCEPTED, col("kind")).otherwise(
        DEAD_LETTER.name
    )
    routed_df = (
        feed.dropDuplicates(["message_id"])
        .withColumn("delay", delay_micros())
        .withColumns({"route": message_route(), "delay_seconds": delay_seconds})
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        flattened_df = batch_df.select("*", "vital_values.*", "lab_values.*")

        def append_to_sink(table: TableSchema) -> None:
            table_df = flattened_df.filter(destination == table.name)
            sinks[table].append(batch_id, table_df.select(*table.columns))

        with cached(batch_df):
            run_concurrently(
                spark, [partial(append_to_sink, table) for table in LANDING_TABLES]
            )

    for_each_batch(routed_df, out_dir, write_batch)
    return union_by_name(
        sink.read().select("message_id", PATIENT_COL, "kind", *_ROUTING_TYPES)
        for sink in sinks.values()
    )


def stream_land_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest each message once by kind, routing invalid and late ones to a dead-letter table.

    Runs :func:`land_feed` on the bedside feed in ``data_dir``.
    """
    return run_on_stored_feed(land_feed, spark, data_dir, out_dir, batches)
