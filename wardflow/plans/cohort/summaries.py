"""Descriptive statistics per column, per hour of the stay and per stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from wardflow.functions.values import (
    any_true,
    finite_or_null,
    nullify_non_finite,
    sql_array,
    sql_value,
)
from wardflow.operators.correlation import compute_pairwise_correlations
from wardflow.operators.hourly import drop_null_keys, filter_valid_hours
from wardflow.operators.ordering import compute_exact_medians, compute_exact_quantiles
from wardflow.operators.panel import join_panel
from wardflow.operators.reshape import aggregate_report_rows, union_by_name
from wardflow.schema import (
    HOUR_COL,
    KEY_COLS,
    LABS,
    ML_READY,
    PATIENT_COL,
    PATIENTS,
    SCORE_COL,
    SERIES_TABLES,
    SUPPORT_DEVICES,
    VITALS,
    TableSchema,
)
from wardflow.sources.tables import read_cohort, read_tables

NUMERIC_COLUMNS = {
    PATIENTS: ["age", "comorbidity_index", "baseline_risk_score", "los_hours"],
    VITALS: [*VITALS.measures, "mobility_score"],
    LABS: LABS.measures,
}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each column's finite values."""

    def build_summary_exprs(table: TableSchema, name: str) -> dict[str, str]:
        return {
            "table_name": sql_value(table.name),
            "column_name": sql_value(name),
            "value_count": f"count({name})",
            "mean_value": f"avg({name})",
            "stddev_value": f"stddev_samp({name})",
            "min_value": f"min({name})",
            "max_value": f"max({name})",
        }

    stats_dfs, unpivoted_dfs = [], []
    for table, df in read_cohort(spark, data_dir).tables():
        names = NUMERIC_COLUMNS[table]
        finite_df = nullify_non_finite(df, names)
        stats_dfs.append(
            aggregate_report_rows(
                finite_df, (build_summary_exprs(table, name) for name in names)
            )
        )
        unpivoted_dfs.append(finite_df.unpivot([], names, "column_name", "value"))
    quartiles_df = compute_exact_quantiles(
        union_by_name(unpivoted_dfs), ["column_name"], "value", QUARTILES
    )
    return (
        union_by_name(stats_dfs)
        .join(quartiles_df, "column_name", "left")
        .select(
            "table_name",
            "column_name",
            "value_count",
            "mean_value",
            "stddev_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def approx_measure_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    sketch_size: int = 4096,
) -> DataFrame:
    """Compute approximate percentiles of each measure for each hour of the stay.

    Uses KLL sketches to avoid shuffling raw readings. Results are exact for up to ``sketch_size``
    values. Beyond that, the rank error is about 0.07% at the default sketch size.
    """

    def build_sketch_exprs(name: str) -> dict[str, str]:
        return {
            "measure": sql_value(name),
            "value_count": f"count({name})",
            "sketch": f"kll_sketch_agg_double({name}, {sketch_size})",
        }

    sketches_df = union_by_name(
        aggregate_report_rows(
            nullify_non_finite(filter_valid_hours(df), table.measures),
            map(build_sketch_exprs, table.measures),
            [HOUR_COL],
        )
        for table, df in zip(
            SERIES_TABLES, read_tables(spark, data_dir, *SERIES_TABLES)
        )
    )
    fractions_sql = sql_array(percent / 100 for percent in percents)
    percentile_cols = (
        col("bands")[i].alias(f"p{percent:02d}") for i, percent in enumerate(percents)
    )
    return (
        sketches_df.filter("value_count > 0")
        .withColumn(
            "bands", expr(f"kll_sketch_get_quantile_double(sketch, {fractions_sql})")
        )
        .select("measure", HOUR_COL, "value_count", *percentile_cols)
    )


def stay_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vitals and labs into one row per known stay for patient-level analysis."""
    patients, vitals, labs = read_cohort(spark, data_dir)
    vitals = nullify_non_finite(drop_null_keys(vitals), VITALS.measures)

    vitals_summary_df = (
        vitals.groupBy(*KEY_COLS)
        .agg(
            any_true(col("nurse_alert") == 1).alias("alerted"),
            any_true(col("oxygen_device").isin(*SUPPORT_DEVICES)).alias("on_oxygen"),
            F.min("spo2_pct").alias("spo2_pct"),
            F.min("systolic_bp").alias("systolic_bp"),
        )
        .groupBy(PATIENT_COL)
        .agg(
            count("*").alias("vitals_hours"),
            count_if("alerted").alias("alert_hours"),
            count_if("on_oxygen").alias("oxygen_hours"),
            F.min("spo2_pct").alias("min_spo2_pct"),
            F.min("systolic_bp").alias("min_systolic_bp"),
        )
    )
    medians_df = compute_exact_medians(
        vitals, [PATIENT_COL], "heart_rate", "median_heart_rate"
    )

    risk = finite_or_null(SCORE_COL)
    creatinine = finite_or_null("creatinine")
    hour_tiebreaker = -col(HOUR_COL).cast("bigint")
    peak_risk = F.max(
        when(risk.isNotNull(), struct(risk.alias("value"), hour_tiebreaker, HOUR_COL))
    )
    last_creatinine = F.max(
        when(creatinine.isNotNull(), struct(HOUR_COL, creatinine.alias("value")))
    )
    labs_summary_df = (
        drop_null_keys(labs)
        .groupBy(PATIENT_COL)
        .agg(
            F.max(finite_or_null("lactate")).alias("max_lactate"),
            peak_risk["value"].alias("peak_risk"),
            peak_risk[HOUR_COL].alias("peak_risk_hour"),
            last_creatinine["value"].alias("last_creatinine"),
        )
    )

    count_cols = ["vitals_hours", "alert_hours", "oxygen_hours"]
    stays_df = patients.select(PATIENT_COL).dropna().distinct()
    # All inputs are already partitioned by patient, so the sort-merge joins add no shuffle.
    for summary_df in (vitals_summary_df, medians_df, labs_summary_df):
        stays_df = stays_df.join(summary_df.hint("merge"), PATIENT_COL, "left")
    return stays_df.fillna(0, count_cols).select(
        PATIENT_COL,
        *count_cols,
        "median_heart_rate",
        "min_spo2_pct",
        "min_systolic_bp",
        *labs_summary_df.columns[1:],
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among numeric features and the target to detect redundancy and leakage."""
    numeric_cols = [name for name, dtype in ML_READY.types.items() if dtype != "string"]
    return compute_pairwise_correlations(
        join_panel(read_cohort(spark, data_dir)), numeric_cols
    )
