"""Key audits: duplicates, orphan patient ids, unmatched hours, stay length mismatches and gaps."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit

from wardflow.functions.values import sql_value, without_nan
from wardflow.operators.reshape import struct_array_sql, union_by_name
from wardflow.operators.stays import (
    bad_count_sql,
    bad_end_sql,
    bad_start_sql,
    stay_lengths,
    tagged_rows,
)
from wardflow.schema import HOUR_COL, KEY_COLS, LAST_HOUR, PATIENT_COL, SERIES_TABLES
from wardflow.sources.tables import read_cohort, read_tables

_WORD_BITS = 64


def _unpivot_series(build_exprs: Callable[[str], Mapping[str, str]]) -> Column:
    """Unpivot a row with columns for both series into one row per series."""
    series_exprs = (
        {"table_name": sql_value(series.name), **build_exprs(series.name)}
        for series in SERIES_TABLES
    )
    return inline(expr(struct_array_sql(series_exprs)))


def _read_rows_with_patient_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_rows(read_cohort(spark, data_dir).tables()).filter(
        col(PATIENT_COL).isNotNull()
    )


def _table_row_counts(*table_names: str) -> list[Column]:
    return [
        expr(f"count_if(table_name = '{name}') AS {name}_rows") for name in table_names
    ]


def find_orphan_ids(series: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the distinct non-null ids in a series that are missing from the patients table."""
    return (
        series.select(PATIENT_COL)
        .dropna()
        .distinct()
        .join(patients, PATIENT_COL, "left_anti")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each table, including null keys.

    A ``versions`` count of 1 means exact duplicates; a higher count means conflicting rows.
    """
    duplicate_dfs = (
        without_nan(df)
        .groupBy(*table.columns)
        .count()
        .groupBy(*table.key)
        .agg((F.sum("count") - 1).alias("surplus_rows"), count("*").alias("versions"))
        .filter("surplus_rows > 0")
        .withColumn("table_name", lit(table.name))
        for table, df in read_cohort(spark, data_dir).tables()
    )
    return union_by_name(duplicate_dfs).select(
        "table_name", *KEY_COLS, "surplus_rows", "versions"
    )


def patient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each series, return ids only in the series (``orphan``) or only in patients (``no_rows``)."""
    return (
        _read_rows_with_patient_id(spark, data_dir)
        .groupBy(PATIENT_COL)
        .agg(*_table_row_counts("patients", "vitals", "labs"))
        .select("*", _unpivot_series(lambda series: {"series_rows": f"{series}_rows"}))
        .filter("(patients_rows > 0) != (series_rows > 0)")
        .selectExpr(
            "table_name",
            PATIENT_COL,
            "if(series_rows > 0, 'orphan', 'no_rows') AS problem",
            "series_rows",
        )
    )


def key_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys present in only one series, which the panel join silently drops."""
    return (
        tagged_rows(zip(SERIES_TABLES, read_tables(spark, data_dir, *SERIES_TABLES)))
        .groupBy(*KEY_COLS)
        .agg(*_table_row_counts("vitals", "labs"))
        .filter("vitals_rows = 0 OR labs_rows = 0")
        .selectExpr(
            *KEY_COLS,
            "if(labs_rows = 0, 'vitals_only', 'labs_only') AS side",
            "vitals_rows + labs_rows AS row_count",
        )
    )


def stay_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series' row count and first and last hour against the recorded length of stay."""

    def build_audit_exprs(series: str) -> dict[str, str]:
        return {
            PATIENT_COL: PATIENT_COL,
            "row_count": f"{series}_rows",
            "first_hour": f"{series}_first",
            "last_hour": f"{series}_last",
            "bad_count": bad_count_sql(series),
            "bad_start": bad_start_sql(series),
            "bad_end": bad_end_sql(series),
        }

    lengths_df = stay_lengths(_read_rows_with_patient_id(spark, data_dir))
    return lengths_df.select(_unpivot_series(build_audit_exprs)).filter("row_count > 0")


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous ranges of expected hours missing from each series, per known stay.

    A stay's hours are aggregated into a two-word bitmap, so only one small row per stay is shuffled.
    """

    def build_hour_bitmap(series: str) -> Column:
        is_present = f"table_name = '{series}' AND {HOUR_COL} BETWEEN 0 AND {LAST_HOUR}"
        bit_mask = f"shiftleft(1L, {HOUR_COL} % {_WORD_BITS})"
        word_exprs = (
            f"bit_or(if({is_present} AND {HOUR_COL} div {_WORD_BITS} = {word_index}, {bit_mask}, 0L))"
            for word_index in range(LAST_HOUR // _WORD_BITS + 1)
        )
        return expr(f"array({', '.join(word_exprs)}) AS {series}")

    def build_missing_hours_exprs(series: str) -> dict[str, str]:
        is_missing = f"getbit({series}[int(h div {_WORD_BITS})], h % {_WORD_BITS}) = 0"
        return {"absent": f"filter(sequence(0, last_hour), h -> {is_missing})"}

    gap_starts = "filter(absent, (h, i) -> get(absent, i - 1) IS DISTINCT FROM h - 1)"
    gap_ends = "filter(absent, (h, i) -> get(absent, i + 1) IS DISTINCT FROM h + 1)"
    return (
        _read_rows_with_patient_id(spark, data_dir)
        .groupBy(PATIENT_COL)
        .agg(
            F.max("los_hours").alias("los_hours"),
            *(build_hour_bitmap(series.name) for series in SERIES_TABLES),
        )
        .filter("los_hours >= 1")
        .withColumn("last_hour", expr(f"least(los_hours - 1, {LAST_HOUR})"))
        .select(PATIENT_COL, _unpivot_series(build_missing_hours_exprs))
        .selectExpr(
            "table_name",
            PATIENT_COL,
            f"inline(arrays_zip({gap_starts}, {gap_ends})) AS (from_hour, to_hour)",
        )
        .withColumn("hours_missing", expr("to_hour - from_hour + 1"))
    )
