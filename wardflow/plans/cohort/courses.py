"""Trends in measurements and oxygen support during a stay and before an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    element_at,
    lit,
    when,
)

from wardflow.functions.labels import (
    EVENT_HOUR,
    has_event_within_horizon,
    hours_to_event,
)
from wardflow.functions.values import sql_value
from wardflow.operators.hourly import (
    get_event_hours,
    drop_null_keys,
    mean_readings,
    get_patient_outcomes,
    with_event_hour,
    filter_valid_hours,
)
from wardflow.operators.reshape import aggregate_report_rows, union_by_name
from wardflow.operators.skew import salted_join
from wardflow.operators.timeline import with_history
from wardflow.schema import (
    HOUR_COL,
    KEY_COLS,
    OXYGEN_DEVICES,
    PATIENT_COL,
    PATIENTS,
    VITALS,
    TableSchema,
)
from wardflow.sources.tables import read_cohort, read_tables


def hourly_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hourly trajectory of each measurement, grouped by deterioration outcome.

    Readings are averaged per patient-hour first, so each patient counts once per hour.
    """
    cohort = read_cohort(spark, data_dir)
    outcomes = get_patient_outcomes(cohort.patients).select(PATIENT_COL, "deteriorated")

    def build_row_spec(name: str) -> dict[str, str]:
        return {
            "measure": sql_value(name),
            "patient_count": f"count({name})",
            "mean_value": f"avg({name})",
            "stddev_value": f"stddev_samp({name})",
        }

    def compute_trajectories(table: TableSchema, df: DataFrame) -> DataFrame:
        hourly_means = (
            filter_valid_hours(drop_null_keys(df))
            .groupBy(*KEY_COLS)
            .agg(*mean_readings(table.measures))
        )
        row_specs = map(build_row_spec, table.measures)
        return aggregate_report_rows(
            hourly_means.join(outcomes, PATIENT_COL),
            row_specs,
            ["deteriorated", HOUR_COL],
        )

    return (
        union_by_name(compute_trajectories(table, df) for table, df in cohort.series())
        .filter("patient_count > 0")
        .select(
            "measure",
            "deteriorated",
            HOUR_COL,
            "patient_count",
            "mean_value",
            "stddev_value",
        )
    )


def pre_event_drift(
    spark: SparkSession, data_dir: str, lookback: int = 24
) -> DataFrame:
    """Compute each measurement's mean change from admission in the hours before an event."""
    cohort = read_cohort(spark, data_dir)
    events = get_event_hours(cohort.patients)
    at_admission = col(HOUR_COL) == 0
    within_lookback = hours_to_event().between(0, lookback)
    # This window runs after aggregation, so each patient has at most lookback + 2 rows.
    patient_window = Window.partitionBy(PATIENT_COL)

    def build_row_spec(name: str) -> dict[str, str]:
        return {
            "measure": sql_value(name),
            "patient_count": f"count({name}_change)",
            "mean_value": f"avg(if({name}_change IS NULL, NULL, {name}))",
            "mean_change": f"avg({name}_change)",
        }

    def compute_drift(table: TableSchema, df: DataFrame) -> DataFrame:
        change_exprs = {
            f"{name}_change": col(name)
            - F.max(when(at_admission, col(name))).over(patient_window)
            for name in table.measures
        }
        pre_event_df = (
            salted_join(df.filter(col(HOUR_COL) >= 0), events, [PATIENT_COL])
            .filter(at_admission | within_lookback)
            .groupBy(*KEY_COLS, EVENT_HOUR)
            .agg(*mean_readings(table.measures))
            .withColumns(change_exprs)
            .filter(within_lookback)
            .withColumn("hours_before", hours_to_event().cast("int"))
        )
        return aggregate_report_rows(
            pre_event_df, map(build_row_spec, table.measures), ["hours_before"]
        )

    return (
        union_by_name(compute_drift(table, df) for table, df in cohort.series())
        .filter("patient_count > 0")
        .select("measure", "hours_before", "patient_count", "mean_value", "mean_change")
    )


def oxygen_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hour-to-hour oxygen device transitions and how many precede an event.

    If an hour has multiple devices, the highest support level is used. Transitions across missing
    hours are not counted.
    """
    patients, vitals = read_tables(spark, data_dir, PATIENTS, VITALS)
    devices = lit(list(OXYGEN_DEVICES))
    hourly_levels = (
        drop_null_keys(vitals)
        .filter(col("oxygen_device").isin(*OXYGEN_DEVICES))
        .groupBy(*KEY_COLS)
        .agg(
            F.max(array_position(devices, col("oxygen_device")).cast("int")).alias(
                "level"
            )
        )
    )
    transitions = with_history(
        hourly_levels,
        1,
        lambda history: {"from_level": history.previous_hour(col("level"))},
    )
    from_level_total = F.sum("transitions").over(Window.partitionBy("from_level"))
    return (
        with_event_hour(transitions.filter("from_level IS NOT NULL"), patients)
        .groupBy("from_level", "level")
        .agg(
            count("*").alias("transitions"),
            count_if(has_event_within_horizon()).alias("before_event"),
        )
        .select(
            element_at(devices, col("from_level")).alias("from_device"),
            element_at(devices, col("level")).alias("to_device"),
            "transitions",
            (col("transitions") / from_level_total).alias("from_share"),
            "before_event",
        )
    )
