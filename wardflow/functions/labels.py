"""Label expressions for the prediction target: whether an event occurs within a horizon."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from wardflow.functions.values import holds
from wardflow.schema import HORIZON_HOURS, HOUR_COL

EVENT_HOUR = "event_hour"


def hours_to_event(
    event_hour_col: str = EVENT_HOUR, hour: Column | None = None
) -> Column:
    """Return the hours until the event, as a bigint to avoid overflow on out-of-range hours."""
    return col(event_hour_col).cast("bigint") - (
        col(HOUR_COL) if hour is None else hour
    )


def has_event_within_horizon(
    horizon: int = HORIZON_HOURS,
    event_hour_col: str = EVENT_HOUR,
    hour: Column | None = None,
) -> Column:
    """Return true if an event occurs 1 to ``horizon`` hours later, otherwise false (never null)."""
    return holds(hours_to_event(event_hour_col, hour).between(1, horizon))


def horizon_label(
    horizon: int = HORIZON_HOURS,
    event_hour_col: str = EVENT_HOUR,
    hour: Column | None = None,
) -> Column:
    """Return :func:`has_event_within_horizon` as a 0/1 label."""
    return has_event_within_horizon(horizon, event_hour_col, hour).cast("int")


def recorded_event_hour() -> Column:
    """Return the patient's event hour, replacing the negative "no event" sentinel with null."""
    return when(col("deterioration_hour") >= 0, col("deterioration_hour"))


def recorded_label(horizon: int = HORIZON_HOURS) -> Column:
    """Return the label for a time-series row joined to the patients table."""
    is_positive = recorded_event_hour().isNotNull() & has_event_within_horizon(
        horizon, "deterioration_hour"
    )
    return is_positive.cast("int")
