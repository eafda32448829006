"""Merge the releases that pass all checks into one cohort."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from wardflow.operators.ordering import with_running_totals
from wardflow.operators.panel import count_panel_rows
from wardflow.operators.skew import salted_join
from wardflow.plans.releases.workflow import verify_and_validate_releases
from wardflow.runtime import run_concurrently, resolve_output_dir
from wardflow.schema import LABEL_COL, PATIENT_COL, RELEASE_COL, RELEASE_FILES
from wardflow.sources.folders import open_folders
from wardflow.sources.release_csv import good_records
from wardflow.sources.tables import Cohort, validate_version_dir, write_table

SOURCE_PATIENT_COL = "source_patient_id"


def pool_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stays of all verified, valid releases to one data directory with surrogate IDs.

    IDs start at 1 and are ordered by release, then source patient ID, so later releases do not
    change existing IDs. ``origins`` maps them to the source IDs, and ``left_out`` lists rejected
    releases with the reason. Records with a null ID and extra columns are dropped. Returns each
    stay's ID mapping and panel row counts.
    """
    out_dir = validate_version_dir(
        spark, data_dir, resolve_output_dir(spark, out_dir, "pooled")
    )

    def filter_by_release(release_ids: DataFrame | None, df: DataFrame) -> DataFrame:
        return (
            df
            if release_ids is None
            else salted_join(df, release_ids, [RELEASE_COL], "left_semi")
        )

    outcomes, records = verify_and_validate_releases(
        open_folders(spark, data_dir, RELEASE_FILES), filter_by_release
    )
    write_table(outcomes.filter("reason IS NOT NULL"), f"{out_dir}/left_out.parquet")

    source_keys = [RELEASE_COL, SOURCE_PATIENT_COL]
    source_cohort = good_records(records.filter(isnotnull(PATIENT_COL)))
    cohort = Cohort(
        *(df.withColumnRenamed(PATIENT_COL, SOURCE_PATIENT_COL) for df in source_cohort)
    )
    stays = cohort.patients.select(*source_keys, lit(1).alias("stays"))
    ranked_stays = with_running_totals(stays, list(map(col, source_keys)), ["stays"])
    id_mapping = write_table(
        ranked_stays.selectExpr(*source_keys, f"stays_before + 1 AS {PATIENT_COL}"),
        f"{out_dir}/origins.parquet",
    )
    write_tasks = (
        partial(
            write_table,
            salted_join(df, id_mapping, source_keys, "left").select(*table.columns),
            f"{out_dir}/{table.name}.parquet",
        )
        for table, df in cohort.tables()
    )
    row_counts = (
        count_panel_rows(Cohort(*run_concurrently(spark, write_tasks)))
        .groupBy(PATIENT_COL)
        .agg(
            expr("sum(rows) AS panel_rows"),
            expr(f"sum(rows * {LABEL_COL}) AS positive_rows"),
        )
    )
    return id_mapping.join(row_counts, PATIENT_COL).select(
        *id_mapping.columns, "panel_rows", "positive_rows"
    )
