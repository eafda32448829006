"""Alternative prediction targets: multi-horizon labels and user-defined events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from wardflow.functions.labels import EVENT_HOUR, horizon_label, hours_to_event
from wardflow.functions.values import any_true, without_nan
from wardflow.operators.hourly import (
    build_patient_lookup,
    aggregate_matched_hours,
    with_event_hour,
)
from wardflow.operators.timeline import with_history
from wardflow.schema import (
    HORIZON_HOURS,
    HOUR_COL,
    KEY_COLS,
    PATIENT_COL,
    SERIES_TABLES,
)
from wardflow.sources.tables import read_cohort, read_tables


def multi_horizon_labels(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (1, 6, 12, 24)
) -> DataFrame:
    """Return a label per horizon, the hours to event and an at-risk flag for each patient-hour."""
    patients, vitals, labs = read_cohort(spark, data_dir)
    return with_event_hour(aggregate_matched_hours(vitals, labs), patients).select(
        *KEY_COLS,
        *(
            horizon_label(hours).alias(f"deterioration_next_{hours}h")
            for hours in horizons
        ),
        hours_to_event().alias("hours_to_event"),
        coalesce(hours_to_event() > 0, lit(True)).alias("at_risk"),
    )


def custom_event_labels(
    spark: SparkSession,
    data_dir: str,
    vitals_condition: str = "systolic_bp < 100",
    labs_condition: str = "lactate > 2",
    sustained_hours: int = 2,
    horizon: int = HORIZON_HOURS,
) -> DataFrame:
    """Derive a custom event from vitals and labs, and label the preceding hours.

    An hour matches if any vitals row satisfies the SQL predicate ``vitals_condition`` and any labs
    row satisfies ``labs_condition``. A patient's event is the first hour that completes a run of
    ``sustained_hours`` consecutive matches. The default is low blood pressure with raised lactate.
    """
    vitals, labs = map(without_nan, read_tables(spark, data_dir, *SERIES_TABLES))
    hourly_df = aggregate_matched_hours(
        vitals.select(*KEY_COLS, expr(vitals_condition).alias("vitals_met")),
        labs.select(*KEY_COLS, expr(labs_condition).alias("labs_met")),
        (any_true(col("vitals_met")) & any_true(col("labs_met"))).alias(
            "condition_met"
        ),
    ).select(*KEY_COLS, "condition_met")

    streaks_df = with_history(
        hourly_df.filter("condition_met"),
        sustained_hours - 1,
        lambda history: {"streak": history.trailing(count("*"))},
    )
    sustained_df = streaks_df.filter(col("streak") == sustained_hours)
    events_df = build_patient_lookup(sustained_df, F.min(HOUR_COL).alias(EVENT_HOUR))
    return hourly_df.join(events_df, PATIENT_COL, "left").withColumn(
        f"event_next_{horizon}h", horizon_label(horizon)
    )
