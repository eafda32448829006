"""Deterioration prevalence and time-to-event analysis by patient subgroup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    grouping_id,
    lit,
    product,
    sequence,
    try_subtract,
    when,
)

from wardflow.functions.values import holds
from wardflow.schema import EARLY_EVENT_COL, EVENT_COL, HOUR_COL, LAST_HOUR, PATIENTS
from wardflow.sources.tables import read_table


def outcome_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event and early event rates by age decade, gender and admission type, with subtotals.

    ``rolled_up`` is the grouping ID bitmask that distinguishes subtotals from null values. It adds
    4, 2 and 1 when age band, gender and admission type, respectively, are rolled up.
    """
    strata = ["age_band", "gender", "admission_type"]
    count_exprs = {
        "stays": count("*"),
        "event_stays": count_if(col(EVENT_COL) == 1),
        "early_stays": count_if(col(EARLY_EVENT_COL) == 1),
    }
    # Pre-aggregate because cube replicates its input once per grouping set.
    stratum_counts = (
        read_table(spark, data_dir, PATIENTS)
        .withColumn("age_band", floor(col("age") / 10) * 10)
        .groupBy(*strata)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        stratum_counts.cube(*strata)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .selectExpr(
            "rolled_up",
            *strata,
            *count_exprs,
            "event_stays / stays AS event_rate",
            "early_stays / stays AS early_rate",
        )
    )


def with_follow_up(patients: DataFrame) -> DataFrame:
    """Add ``end_hour`` and ``is_event``: a stay ends at its event, or is censored in its last hour.

    Rows with a null or out-of-range end hour are dropped.
    """
    is_event = holds(col(EVENT_COL) == 1)
    end_hour = when(is_event, col("deterioration_hour")).otherwise(
        try_subtract("los_hours", lit(1))
    )
    follow_up_df = patients.withColumns({"end_hour": end_hour, "is_event": is_event})
    return follow_up_df.filter(col("end_hour").between(0, LAST_HOUR))


def event_free_survival(
    spark: SparkSession, data_dir: str, stratum: str = "admission_type"
) -> DataFrame:
    """Compute the hourly hazard and Kaplan-Meier event-free survival for each stratum."""
    end_hour_counts = (
        with_follow_up(read_table(spark, data_dir, PATIENTS))
        .groupBy(stratum, "end_hour")
        .agg(count("*").alias("stays"), count_if("is_event").alias("events"))
    )
    cumulative_window = Window.partitionBy(stratum).orderBy(HOUR_COL)
    return (
        end_hour_counts.withColumn(HOUR_COL, explode(sequence(lit(0), "end_hour")))
        .groupBy(stratum, HOUR_COL)
        .agg(
            F.sum("stays").alias("at_risk"),
            F.expr(f"sum(if(end_hour = {HOUR_COL}, events, 0))").alias("event_count"),
            F.expr(f"sum(if(end_hour = {HOUR_COL}, stays - events, 0))").alias(
                "censored_count"
            ),
        )
        .withColumn("hazard", col("event_count") / col("at_risk"))
        .withColumn("survival", product(1 - col("hazard")).over(cumulative_window))
    )
