"""Trend features for each measure, computed without look-ahead to later hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope, try_divide

from wardflow.functions.values import finite_or_null
from wardflow.operators.hourly import (
    drop_null_keys,
    mean_readings,
    aggregate_matched_hours,
    filter_valid_hours,
)
from wardflow.operators.timeline import History, with_history
from wardflow.schema import (
    HOUR_COL,
    KEY_COLS,
    LAST_HOUR,
    PATIENT_COL,
    SERIES_TABLES,
    VITALS,
)
from wardflow.sources.tables import read_table, read_tables

TREND_MEASURES = ("heart_rate", "systolic_bp", "lactate")

# Weights double with every half-life; this limit keeps them well below floating-point overflow.
_MAX_HALF_LIVES = 720


def compute_rolling_trends(
    vitals: DataFrame,
    labs: DataFrame,
    measures: Sequence[str] = TREND_MEASURES,
    hours: int = 6,
) -> DataFrame:
    """Compute each measure's value, one-hour change, and rolling mean, min, max and slope.

    Returns one row per patient-hour present in both series. The window is time-based rather than
    row-based and covers the last ``hours`` hours.
    """

    def build_trend_columns(history: History) -> dict[str, Column]:
        columns = {}
        for name in measures:
            value = col(name)
            columns[f"{name}_change"] = value - history.previous_hour(value)
            columns[f"{name}_mean"] = history.trailing(avg(value))
            columns[f"{name}_min"] = history.trailing(F.min(value))
            columns[f"{name}_max"] = history.trailing(F.max(value))
            columns[f"{name}_slope"] = history.trailing(
                regr_slope(value, history.clock)
            )
        return columns

    hourly_df = aggregate_matched_hours(vitals, labs, *mean_readings(measures)).select(
        *KEY_COLS, *measures
    )
    suffixes = ("", "_change", "_mean", "_min", "_max", "_slope")
    return with_history(hourly_df, hours - 1, build_trend_columns).select(
        *KEY_COLS, *(name + suffix for name in measures for suffix in suffixes)
    )


def trend_features(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = TREND_MEASURES,
    hours: int = 6,
) -> DataFrame:
    """Compute physiologic trends per patient-hour: change, and rolling mean, min, max and slope."""
    return compute_rolling_trends(
        *read_tables(spark, data_dir, *SERIES_TABLES), measures, hours
    )


def smoothed_vitals(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ("heart_rate", "respiratory_rate", "spo2_pct"),
    half_life_hours: float = 3,
) -> DataFrame:
    """Smooth each stay's vitals with an exponentially weighted moving average that decays hourly.

    Weights that grow with the hour give the same ratios as weights that decay with age, which
    reduces the recurrence to two cumulative sums over at most 72 hours per stay.
    """
    if half_life_hours * _MAX_HALF_LIVES < LAST_HOUR:
        raise ValueError(
            f"half_life_hours must be at least {LAST_HOUR / _MAX_HALF_LIVES:.2f}"
        )
    hourly_df = (
        filter_valid_hours(drop_null_keys(read_table(spark, data_dir, VITALS)))
        .groupBy(*KEY_COLS)
        .agg(
            *(F.sum(finite_or_null(name)).alias(f"{name}_sum") for name in measures),
            *(count(finite_or_null(name)).alias(f"{name}_count") for name in measures),
        )
        .withColumn("weight", F.pow(2.0, col(HOUR_COL) / half_life_hours))
    )
    cumulative_window = (
        Window.partitionBy(PATIENT_COL)
        .orderBy(HOUR_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def weighted_cumsum(column: str) -> Column:
        return F.sum(col(column) * col("weight")).over(cumulative_window)

    smoothed_cols = (
        try_divide(
            weighted_cumsum(f"{name}_sum"), weighted_cumsum(f"{name}_count")
        ).alias(f"{name}_smoothed")
        for name in measures
    )
    return hourly_df.select(*KEY_COLS, *smoothed_cols)
