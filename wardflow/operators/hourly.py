"""Aggregate raw time series to one row per patient-hour and look up patient outcomes.

Most analyses start here. Partial aggregation runs before the shuffle, so even a heavily skewed
patient id is reduced to one row per hour before any join or window.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from wardflow.functions.labels import EVENT_HOUR, recorded_event_hour
from wardflow.functions.values import any_true, finite_or_null
from wardflow.operators.reshape import union_by_name
from wardflow.schema import EVENT_COL, HOUR_COL, KEY_COLS, LAST_HOUR, PATIENT_COL


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null patient id or hour."""
    return df.filter(f"{PATIENT_COL} IS NOT NULL AND {HOUR_COL} IS NOT NULL")


def filter_valid_hours(df: DataFrame) -> DataFrame:
    """Keep rows whose hour is between 0 and ``LAST_HOUR``, inclusive."""
    return df.filter(col(HOUR_COL).between(0, LAST_HOUR))


def mean_readings(measures: Iterable[str]) -> list[Column]:
    """Build aggregates that average each measure's finite readings, aliased to the measure name."""
    return [avg(finite_or_null(name)).alias(name) for name in measures]


def aggregate_patient_hours(
    vitals: DataFrame, labs: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per patient-hour in either series, with ``vitals_rows`` and ``labs_rows``.

    The aggregates can reference columns from both series. Aggregating their union takes one
    shuffle, whereas aggregating each separately would also require a sort-merge join.
    """
    combined_df = union_by_name(
        [
            vitals.withColumn("_is_vitals", lit(True)),
            labs.withColumn("_is_vitals", lit(False)),
        ]
    )
    counts = [
        expr("count_if(_is_vitals) AS vitals_rows"),
        expr("count_if(NOT _is_vitals) AS labs_rows"),
    ]
    return drop_null_keys(combined_df).groupBy(*KEY_COLS).agg(*counts, *aggregates)


def has_vitals_and_labs() -> Column:
    """Check whether a row from :func:`aggregate_patient_hours` has both vitals and labs."""
    return expr("vitals_rows > 0 AND labs_rows > 0")


def aggregate_matched_hours(
    vitals: DataFrame, labs: DataFrame, *aggregates: Column
) -> DataFrame:
    """Apply :func:`aggregate_patient_hours` and keep the hours present in both series."""
    return aggregate_patient_hours(vitals, labs, *aggregates).filter(
        has_vitals_and_labs()
    )


def build_patient_lookup(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Build a lookup table with one row per non-null patient id, for joining to a series.

    The id is returned as an aggregate to force a separate shuffle on this side of the join.
    Spark only splits a skewed join when both sides are read directly from a shuffle.
    """
    return (
        df.filter(col(PATIENT_COL).isNotNull())
        .groupBy(col(PATIENT_COL).alias("_id"))
        .agg(F.max(PATIENT_COL).alias(PATIENT_COL), *aggregates)
        .drop("_id")
    )


def get_patient_outcomes(patients: DataFrame) -> DataFrame:
    """Return each known patient's earliest ``event_hour`` (or null) and ``deteriorated`` flag."""
    return build_patient_lookup(
        patients,
        F.min(recorded_event_hour()).alias(EVENT_HOUR),
        any_true(col(EVENT_COL) == 1).alias("deteriorated"),
    )


def get_event_hours(patients: DataFrame) -> DataFrame:
    """Return the earliest ``event_hour`` for each patient who has one."""
    return get_patient_outcomes(patients.filter("deterioration_hour >= 0")).select(
        PATIENT_COL, EVENT_HOUR
    )


def with_event_hour(hourly_df: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``event_hour`` to aggregated rows, null if the patient is unknown or has no event."""
    return hourly_df.join(get_event_hours(patients), PATIENT_COL, "left")
