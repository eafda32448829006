"""Change log between the source vitals and the corrected version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.changes import (
    diff_versions,
    filter_upserts,
    get_latest_corrections,
)
from wardflow.operators.skew import salted_join
from wardflow.runtime import resolve_output_dir
from wardflow.schema import CORRECTIONS, KEY_COLS, VITALS
from wardflow.sources.tables import read_tables, write_table


def vitals_version_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return which hours the corrections add, remove or modify, and in which columns.

    Only corrected keys can differ, so the rest of the table is never compared.
    """
    vitals, corrections = read_tables(spark, data_dir, VITALS, CORRECTIONS)
    latest_corrections_df = get_latest_corrections(corrections)
    old_df = salted_join(
        vitals, latest_corrections_df.select(*KEY_COLS), KEY_COLS, "left_semi"
    )
    changes_df = diff_versions(
        old_df, filter_upserts(latest_corrections_df).select(*VITALS.columns), KEY_COLS
    )
    return write_table(
        changes_df, f"{resolve_output_dir(spark, out_dir, 'diff')}/change_log.parquet"
    )
