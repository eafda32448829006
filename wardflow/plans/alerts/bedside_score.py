"""A points-based early warning score, used as the rule-based baseline for trained models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, max_by, when

from wardflow.errors import MissingInputError
from wardflow.functions.labels import horizon_label
from wardflow.operators.hourly import (
    drop_null_keys,
    with_event_hour,
    filter_valid_hours,
)
from wardflow.schema import (
    CONSCIOUSNESS,
    HOUR_COL,
    KEY_COLS,
    LABEL_COL,
    PATIENT_COL,
    PATIENTS,
    SUPPORT_DEVICES,
    VALID_RANGES,
    VITALS,
)
from wardflow.sources.tables import create_empty_df, read_table, read_tables

# National Early Warning Score 2 bands (Royal College of Physicians, 2017), as
# (inclusive upper bound, points) pairs.
POINT_BANDS = {
    "respiratory_rate": ((8, 3), (11, 1), (20, 0), (24, 2), (math.inf, 3)),
    "spo2_pct": ((91, 3), (93, 2), (95, 1), (math.inf, 0)),
    "systolic_bp": ((90, 3), (100, 2), (110, 1), (219, 0), (math.inf, 3)),
    "heart_rate": ((40, 3), (50, 1), (90, 0), (110, 1), (130, 2), (math.inf, 3)),
    "temperature_c": ((35, 3), (36, 1), (38, 0), (39, 1), (math.inf, 2)),
}
OXYGEN_POINTS = 2
# ACVPU scale: alert, newly confused, responds to voice, responds to pain, unresponsive.
CONSCIOUSNESS_POINTS = {"A": 0, "C": 3, "V": 3, "P": 3, "U": 3}
# Consciousness is checked only every few hours, so each check is forward-filled for this many
# hours, including the hour of the check.
CHECK_VALIDITY_HOURS = 12


def _band_points(col_name: str, bands: Sequence[tuple[float, int]]) -> Column:
    value = col(col_name)
    points = coalesce(
        *(when(value <= upper_bound, points) for upper_bound, points in bands)
    )
    return when(value.between(*VALID_RANGES[col_name]), points)


def _compute_consciousness_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points from the latest valid, unexpired check for each patient-hour."""
    try:
        checks = read_table(spark, data_dir, CONSCIOUSNESS)
    except MissingInputError:
        checks = create_empty_df(spark, CONSCIOUSNESS)
    level = col("consciousness")
    points = coalesce(
        *(when(level == code, n) for code, n in CONSCIOUSNESS_POINTS.items())
    )
    return (
        filter_valid_hours(drop_null_keys(checks))
        .filter(level.isin(*CONSCIOUSNESS_POINTS))
        .groupBy(PATIENT_COL, col(HOUR_COL).alias("checked"))
        .agg(F.max(points).alias("points"))
        .withColumn(
            HOUR_COL,
            expr(f"explode(sequence(checked, checked + {CHECK_VALIDITY_HOURS - 1}))"),
        )
        .groupBy(*KEY_COLS)
        .agg(max_by("points", "checked").alias("consciousness"))
    )


def early_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient-hour from vital signs and oxygen support, with a risk band and label.

    If an hour has multiple readings, each sign uses its highest points. Missing or invalid signs
    add no points, and ``signs_scored`` counts how many of the seven were scored. Consciousness
    comes from the latest check within twelve hours, if ``consciousness_checks`` is in ``data_dir``.
    """
    patients, vitals = read_tables(spark, data_dir, PATIENTS, VITALS)
    device = col("oxygen_device")
    point_exprs = [
        *(_band_points(name, bands) for name, bands in POINT_BANDS.items()),
        when(device.isin(*SUPPORT_DEVICES), OXYGEN_POINTS).when(device == "none", 0),
    ]
    sign_names = [*POINT_BANDS, "oxygen", "consciousness"]
    sign_points = list(map(col, sign_names))
    hourly_scores = (
        drop_null_keys(vitals)
        .groupBy(*KEY_COLS)
        .agg(
            *(
                F.max(points).alias(name)
                for name, points in zip(sign_names, point_exprs)
            )
        )
        .join(_compute_consciousness_points(spark, data_dir), list(KEY_COLS), "left")
        .select(
            *KEY_COLS,
            sum(coalesce(points, lit(0)) for points in sign_points).alias("points"),
            sum(points.isNotNull().cast("int") for points in sign_points).alias(
                "signs_scored"
            ),
            greatest(*sign_points).alias("worst_sign"),
        )
    )
    risk_band = (
        when(col("points") >= 7, "high")
        .when(col("points") >= 5, "medium")
        .when(col("worst_sign") == 3, "low_medium")
        .when(col("signs_scored") > 0, "low")
    )
    return with_event_hour(hourly_scores, patients).select(
        *KEY_COLS,
        "points",
        "signs_scored",
        risk_band.alias("risk_band"),
        horizon_label().alias(LABEL_COL),
    )
