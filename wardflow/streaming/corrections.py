"""Apply a change log of vitals corrections to stored tables.

Corrections may be out of order, arbitrarily batched or duplicated. A ledger tracks the latest
correction applied to each key, including deletes, so a stale upsert cannot restore a deleted row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardflow.operators.changes import (
    correction_rejection_reason,
    correction_precedence,
    filter_upserts,
    get_latest_corrections,
)
from wardflow.operators.panel import join_panel
from wardflow.operators.pruning import BucketedTable, prune_by_patient_ranges
from wardflow.runtime import (
    cached,
    run_concurrently,
    resolve_output_dir,
    limit_codegen_method_size,
)
from wardflow.schema import CORRECTIONS, HOUR_COL, KEY_COLS, PANEL, PATIENT_COL, VITALS
from wardflow.sources.stored import AppendTable, KeyedTable
from wardflow.sources.tables import Cohort, read_cohort, read_table
from wardflow.streaming.replay import replay
from wardflow.streaming.runner import DEFAULT_BATCHES, for_each_batch

_LEDGER_SCHEMA = (
    f"{PATIENT_COL} bigint, {HOUR_COL} int, issued_at timestamp, correction_id bigint"
)


def get_corrections_quarantine_table(spark: SparkSession, out_dir: str) -> AppendTable:
    """Return the table of rejected corrections, stored as received with the reason in ``problem``."""
    return AppendTable(
        spark, f"{out_dir}/quarantine", f"{CORRECTIONS.ddl}, problem string"
    )


def get_vitals_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{out_dir}/{VITALS.name}",
        f"{VITALS.ddl}, correction_id bigint",
        KEY_COLS,
    )


def get_panel_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/{PANEL.name}", PANEL.ddl, KEY_COLS)


def _drop_superseded_corrections(batch_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the batch's latest correction per key, unless the ledger has a newer one.

    A correction already recorded in the ledger is kept, so replaying a batch is idempotent.
    """
    latest_corrections = get_latest_corrections(batch_df)
    last_applied = (
        prune_by_patient_ranges(ledger, batch_df)
        .join(latest_corrections, list(KEY_COLS), "left_semi")
        .groupBy(*KEY_COLS)
        .agg(F.max(correction_precedence()).alias("applied"))
    )
    is_current = col("applied").isNull() | (correction_precedence() >= col("applied"))
    return latest_corrections.join(last_applied, list(KEY_COLS), "left").filter(
        is_current
    )


def _merge_correction_stream(
    target_table: KeyedTable,
    build_initial_df: Callable[[], DataFrame],
    transform_upserts: Callable[[DataFrame], DataFrame],
    corrections: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Initialize ``target_table`` once, then merge each batch's non-superseded corrections by key.

    ``transform_upserts`` converts the latest upserts into rows of the target table.
    """
    spark = corrections.sparkSession
    ledger = KeyedTable(spark, f"{out_dir}/ledger", _LEDGER_SCHEMA, KEY_COLS)
    quarantine = get_corrections_quarantine_table(spark, out_dir)
    if target_table.next_batch() == 0:
        with limit_codegen_method_size(spark):
            target_table.upsert(0, build_initial_df())

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.withColumn(
            "problem", correction_rejection_reason()
        ).filter("problem IS NOT NULL")
        latest_corrections = _drop_superseded_corrections(batch_df, ledger.versions())
        writes = [
            lambda: target_table.upsert(
                batch_id + 1,
                transform_upserts(filter_upserts(latest_corrections)),
                cleared=latest_corrections,
            ),
            lambda: ledger.upsert(
                batch_id,
                latest_corrections.select(*KEY_COLS, "issued_at", "correction_id"),
            ),
            lambda: quarantine.append(batch_id, rejected_df),
        ]
        with cached(latest_corrections):
            run_concurrently(spark, writes)

    for_each_batch(corrections, out_dir, merge_batch)
    return target_table.read()


def correct_vitals(
    vitals: DataFrame, corrections: DataFrame, out_dir: str
) -> DataFrame:
    """Store vitals, merge a stream of corrections into them, and return the table.

    An upsert replaces all rows for its key and records its ``correction_id``; a delete removes them.
    """
    return _merge_correction_stream(
        get_vitals_table(vitals.sparkSession, out_dir),
        lambda: vitals.withColumn("correction_id", lit(None).cast("bigint")),
        lambda upserts: upserts.select(*VITALS.columns, "correction_id"),
        corrections,
        out_dir,
    )


def correct_panel(cohort: Cohort, corrections: DataFrame, out_dir: str) -> DataFrame:
    """Store a cohort's panel, update it incrementally from a stream of corrections, and return it.

    Each batch recomputes the join only for corrected hours. Corrections can affect any stay, so
    labs and patients are bucketed by id once, and each batch reads only the buckets it needs.
    """
    patients = BucketedTable(cohort.patients, f"{out_dir}/patients_by_id")
    labs = BucketedTable(cohort.labs, f"{out_dir}/labs_by_id")

    def build_panel_rows(upserts: DataFrame) -> DataFrame:
        vitals = upserts.select(*VITALS.columns)
        return join_panel(Cohort(patients.near(vitals), vitals, labs.near(vitals)))

    return _merge_correction_stream(
        get_panel_table(corrections.sparkSession, out_dir),
        lambda: join_panel(cohort),
        build_panel_rows,
        corrections,
        out_dir,
    )


def merge_vitals_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the change log of upserts and deletes into a stored vitals table in micro-batches.

    Runs :func:`correct_vitals` on the vitals and corrections in ``data_dir``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "corrected-vitals")
    corrections = replay(spark, data_dir, CORRECTIONS, out_dir, batches)
    return correct_vitals(read_table(spark, data_dir, VITALS), corrections, out_dir)


def refresh_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Apply vitals corrections to a stored hourly panel without a full rebuild.

    Runs :func:`correct_panel` on the cohort and corrections in ``data_dir``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "corrected-panel")
    corrections = replay(spark, data_dir, CORRECTIONS, out_dir, batches)
    return correct_panel(read_cohort(spark, data_dir), corrections, out_dir)
