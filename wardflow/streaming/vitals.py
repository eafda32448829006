"""Streaming jobs for incoming vitals files: append to the panel and validate rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from wardflow.functions.values import sql_value, without_nan
from wardflow.operators.panel import build_batch_panel
from wardflow.operators.reshape import aggregate_report_rows, union_by_name
from wardflow.operators.rules import breaks_any, broken_rule_ids
from wardflow.operators.skew import KeySample
from wardflow.plans.quality.catalogue import ROW_RULES, UNIQUE_VITALS
from wardflow.plans.quality.validation import rule_status
from wardflow.runtime import (
    cached,
    run_concurrently,
    resolve_output_dir,
    limit_codegen_method_size,
)
from wardflow.schema import (
    HOUR_COL,
    KEY_COLS,
    LABS,
    PANEL,
    PATIENT_COL,
    PATIENTS,
    VITALS,
)
from wardflow.sources.stored import AppendTable, KeyedTable
from wardflow.sources.tables import Cohort, read_tables
from wardflow.streaming.replay import replay
from wardflow.streaming.runner import DEFAULT_BATCHES, for_each_batch

_REPORT_SCHEMA = "rule_id string, violations bigint, status string, rows_seen bigint"
# Wrapping the key in a struct makes equality null-safe for its fields.
_DUPLICATE_KEYS_SCHEMA = (
    f"key struct<{PATIENT_COL}: bigint, {HOUR_COL}: int>, surplus bigint"
)
_RULES = ROW_RULES[VITALS]
_HARD_RULES = [rule for rule in _RULES if not rule.soft]


def append_to_panel(cohort: Cohort, out_dir: str) -> DataFrame:
    """Join streaming vitals to static labs and patients, and append the result to ``hourly_panel``.

    The join is stateless, so late rows are never dropped. It is replanned for each batch, so a
    small batch is broadcast and the hot keys of a large one are salted.
    """
    panel_table = AppendTable(
        cohort.labs.sparkSession, f"{out_dir}/{PANEL.name}", PANEL.ddl
    )
    labs_sample = KeySample(cohort.labs, KEY_COLS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with limit_codegen_method_size(batch_df.sparkSession):
            panel_table.append(
                batch_id, build_batch_panel(batch_df, cohort, labs_sample)
            )

    for_each_batch(cohort.vitals, out_dir, write_batch)
    return panel_table.read()


def get_vitals_quarantine_table(spark: SparkSession, out_dir: str) -> AppendTable:
    """Return the table of rows quarantined by :func:`validate_vitals`, with violated ``rule_ids``."""
    return AppendTable(
        spark, f"{out_dir}/quarantine", f"{VITALS.ddl}, rule_ids array<string>"
    )


def validate_vitals(vitals: DataFrame, out_dir: str) -> DataFrame:
    """Keep running violation counts for vitals-only rules and quarantine rows that fail a hard rule.

    Each batch writes a new ``report``. Duplicates are detected however far apart they arrive, so
    the stream keeps a count for every key and records duplicate keys in ``repeated_keys``.
    """
    spark = vitals.sparkSession
    report_table = AppendTable(spark, f"{out_dir}/report", _REPORT_SCHEMA)
    duplicate_keys_table = KeyedTable(
        spark, f"{out_dir}/repeated_keys", _DUPLICATE_KEYS_SCHEMA, ["key"]
    )
    quarantine = get_vitals_quarantine_table(spark, out_dir)

    # Unlike dropDuplicates, a count partially aggregates a hot key's rows before the shuffle.
    duplicate_counts = vitals.groupBy(*KEY_COLS).count().filter("count > 1")
    duplicate_keys = duplicate_counts.select(
        struct(*KEY_COLS).alias("key"), (col("count") - 1).alias("surplus")
    )
    # Every row is counted, but only invalid rows need their original values, with NaN preserved.
    flagged_df = without_nan(
        vitals.withColumn("offender", struct(*VITALS.columns))
    ).select(when(breaks_any(_RULES), col("offender")).alias("offender"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_vitals = without_nan(
            batch_df.filter("surplus IS NULL").select("offender", "offender.*")
        )
        rejected_df = batch_vitals.filter(
            col("offender").isNotNull() & breaks_any(_HARD_RULES)
        ).select("offender.*", broken_rule_ids(_HARD_RULES).alias("rule_ids"))
        writes = [
            partial(quarantine.append, batch_id, rejected_df),
            partial(
                duplicate_keys_table.upsert,
                batch_id,
                batch_df.filter("surplus > 0").drop("offender"),
            ),
        ]
        with cached(batch_df):
            run_concurrently(spark, writes)
            previous_report = report_table.read([batch_id - 1] if batch_id else [])
            report_table.append(
                batch_id,
                _update_report(
                    previous_report, batch_vitals, duplicate_keys_table.read()
                ),
            )

    for_each_batch(
        union_by_name([flagged_df, duplicate_keys]), out_dir, write_batch, "update"
    )
    return report_table.read(report_table.batches()[-1:])


def _update_report(
    previous_report: DataFrame, batch_vitals: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Add a batch to the running counts for row-level rules and recompute the duplicate count."""
    is_uniqueness_rule = col("rule_id") == UNIQUE_VITALS.rule_id
    count_exprs = {
        rule.rule_id: f"count_if(offender IS NOT NULL AND {rule.broken})"
        for rule in _RULES
    }
    report_rows = (
        {
            "rule_id": sql_value(rule_id),
            "violations": count_expr,
            "rows_seen": "count(*)",
        }
        for rule_id, count_expr in {UNIQUE_VITALS.rule_id: "0L", **count_exprs}.items()
    )
    partial_counts = [
        previous_report.withColumn(
            "violations", when(~is_uniqueness_rule, col("violations"))
        ),
        aggregate_report_rows(batch_vitals, report_rows),
        duplicate_keys.selectExpr(
            f"'{UNIQUE_VITALS.rule_id}' AS rule_id", "surplus AS violations"
        ),
    ]
    return (
        union_by_name(partial_counts)
        .groupBy("rule_id")
        .agg(
            F.sum("violations").alias("violations"),
            F.sum("rows_seen").alias("rows_seen"),
        )
        .withColumn("status", rule_status())
    )


def stream_build_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append to a stored hourly panel as vitals files arrive.

    Runs :func:`append_to_panel` on the tables in ``data_dir``, with vitals as the streaming source.
    """
    out_dir = resolve_output_dir(spark, out_dir, "live-panel")
    patients, labs = read_tables(spark, data_dir, PATIENTS, LABS)
    vitals = replay(spark, data_dir, VITALS, out_dir, batches)
    return append_to_panel(Cohort(patients, vitals, labs), out_dir)


def stream_validate_vitals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Validate vitals as they arrive to detect faulty senders early.

    Runs :func:`validate_vitals` on the vitals in ``data_dir``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "live-validation")
    return validate_vitals(replay(spark, data_dir, VITALS, out_dir, batches), out_dir)
