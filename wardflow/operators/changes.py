"""Change data capture for hourly rows: resolve corrections and diff table versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from wardflow.functions.values import holds, without_nan
from wardflow.operators.reshape import union_by_name
from wardflow.schema import HOUR_COL, KEY_COLS, PATIENT_COL

UPSERT, DELETE = "upsert", "delete"


def correction_rejection_reason() -> Column:
    """Return the reason a correction is rejected, or null if it is valid."""
    return when(
        col(PATIENT_COL).isNull() | col(HOUR_COL).isNull(), "incomplete_key"
    ).when(~holds(col("change_type").isin(UPSERT, DELETE)), "unknown_change_type")


def correction_precedence() -> Column:
    """Return the sort key for corrections: the latest takes precedence, then the highest id."""
    return struct("issued_at", "correction_id")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each key, without the free-text ``reason``."""
    value_cols = [
        name for name in corrections.columns if name not in (*KEY_COLS, "reason")
    ]
    return (
        corrections.filter(correction_rejection_reason().isNull())
        .groupBy(*KEY_COLS)
        .agg(max_by(struct(*value_cols), correction_precedence()).alias("winner"))
        .select(*KEY_COLS, "winner.*")
    )


def filter_upserts(corrections: DataFrame) -> DataFrame:
    return corrections.filter(col("change_type") == UPSERT)


def diff_versions(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key whose rows differ between two versions, compared as multisets.

    Null and NaN are treated as equal. For a modified key, ``changed_columns`` lists the columns
    that vary across its old and new rows. The diff uses two aggregations instead of a join, so
    neither hot keys nor heavily duplicated rows overload a single task.
    """
    value_cols = [name for name in old_df.columns if name not in key_cols]

    def name_if_changed(name: str) -> Column:
        has_multiple_values = f"min({name}) != max({name})"
        is_partly_null = f"count({name}) NOT IN (0, count(*))"
        return when(expr(f"{has_multiple_values} OR {is_partly_null}"), name)

    combined_df = union_by_name(
        [
            old_df.withColumn("_is_new", lit(False)),
            new_df.withColumn("_is_new", lit(True)),
        ]
    )
    kind_sql = (
        "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' END"
    )
    return (
        without_nan(combined_df)
        .groupBy(*key_cols, *value_cols)
        .agg(
            count_if(~col("_is_new")).alias("_before"),
            count_if("_is_new").alias("_after"),
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("_before").alias("rows_before"),
            F.sum("_after").alias("rows_after"),
            bool_or(col("_before") != col("_after")).alias("differs"),
            array_compact(array(*map(name_if_changed, value_cols))).alias("varying"),
        )
        .filter("differs")
        .selectExpr(
            *key_cols,
            f"coalesce({kind_sql}, 'modified') AS change_kind",
            "rows_before",
            "rows_after",
            f"if({kind_sql} IS NULL, varying, array()) AS changed_columns",
        )
    )
