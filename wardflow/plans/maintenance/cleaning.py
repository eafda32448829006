"""Quarantine or repair invalid rows so that a cohort passes validation without discarding any."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from wardflow.functions.values import finite_or_null, holds, without_nan
from wardflow.operators.ordering import compute_exact_quantiles
from wardflow.operators.skew import is_broadcastable, salted_join
from wardflow.operators.stays import tagged_rows
from wardflow.plans.quality.verdicts import first_failure, judge_stays
from wardflow.runtime import run_concurrently, materialize, resolve_output_dir
from wardflow.schema import (
    COHORT_TABLES,
    KEY_COLS,
    PATIENT_COL,
    SUPPORT_DEVICES,
    VITALS,
    TableSchema,
)
from wardflow.sources.tables import (
    read_cohort,
    read_table,
    validate_version_dir,
    write_table,
)

REASON_COL = "quarantine_reason"
NO_PATIENT_ID = "no_patient_id"


def publish_valid_stays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate each stay independently, publish the valid ones, and return the per-stay results.

    ``published`` is a data directory that passes validation. All other rows are written unchanged
    to ``quarantine``, with their stay's first failed rule as ``quarantine_reason``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "valid-stays")
    published_dir, quarantine_dir = (
        validate_version_dir(spark, data_dir, f"{out_dir}/{name}")
        for name in ("published", "quarantine")
    )
    cohort = read_cohort(spark, data_dir, keep_extras=True)
    has_id = col(PATIENT_COL).isNotNull()

    stay_checks_df = judge_stays(
        without_nan(tagged_rows(cohort.tables())).filter(has_id)
    )
    results_df = write_table(
        stay_checks_df.withColumn("first_rule", first_failure(strict)).selectExpr(
            PATIENT_COL,
            "first_rule IS NULL AS published",
            "first_rule",
            *(f"{table.name}_rows" for table in COHORT_TABLES),
        ),
        f"{out_dir}/verdicts.parquet",
    )
    rejected_df = results_df.filter("NOT published").select(
        PATIENT_COL, col("first_rule").alias("_rule")
    )

    def split_and_write(table: TableSchema, df: DataFrame) -> None:
        reason = when(has_id, col("_rule")).otherwise(NO_PATIENT_ID)
        flagged_df = salted_join(df, rejected_df, [PATIENT_COL], "left")
        if not is_broadcastable(rejected_df):
            # Reuse one shuffle for both outputs. With a broadcast join, a second scan is cheaper.
            flagged_df = materialize(flagged_df)
        outputs = {
            published_dir: flagged_df.filter(reason.isNull()),
            quarantine_dir: flagged_df.filter(reason.isNotNull()).withColumn(
                REASON_COL, reason
            ),
        }
        write_tasks = (
            partial(
                write_table,
                output_df.drop("_rule"),
                f"{target_dir}/{table.name}.parquet",
            )
            for target_dir, output_df in outputs.items()
        )
        run_concurrently(spark, write_tasks)

    run_concurrently(
        spark, [partial(split_and_write, table, df) for table, df in cohort.tables()]
    )
    return results_df


def repair_oxygen_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a new version of vitals in which no oxygen device has zero flow; return the repairs.

    Zero flow on a support device is treated as unrecorded and imputed with that device's median
    positive flow. If the table has no positive flow for the device, the device is set to ``none``.
    """
    out_dir = validate_version_dir(
        spark, data_dir, resolve_output_dir(spark, out_dir, "repaired")
    )
    vitals = read_table(spark, data_dir, VITALS, keep_extras=True)
    device = col("oxygen_device")
    flow = col("oxygen_flow")
    on_support = device.isin(*SUPPORT_DEVICES)

    positive_flow_df = vitals.filter(on_support & (finite_or_null("oxygen_flow") > 0))
    medians = compute_exact_quantiles(
        positive_flow_df, ["oxygen_device"], "oxygen_flow", {"median": 0.5}
    ).collect()
    imputed_flow = coalesce(
        *(when(device == name, median) for name, median in medians), lit(0.0)
    )
    new_device = when(imputed_flow > 0, device).otherwise("none")

    needs_repair = holds(on_support & (flow == 0))
    repairs = {
        "oxygen_device": when(needs_repair, new_device).otherwise(device),
        "oxygen_flow": when(needs_repair, imputed_flow).otherwise(flow),
    }
    write_table(vitals.withColumns(repairs), f"{out_dir}/{VITALS.name}.parquet")
    return vitals.filter(needs_repair).select(
        *KEY_COLS,
        device.alias("old_device"),
        new_device.alias("new_device"),
        imputed_flow.alias("new_flow"),
    )
