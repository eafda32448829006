"""Fill gaps to restore the documented grain of the series: one complete row per hour of each stay."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    isnull,
    last,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from wardflow.functions.values import finite_or_null, sql_array
from wardflow.operators.hourly import (
    drop_null_keys,
    build_patient_lookup,
    filter_valid_hours,
)
from wardflow.operators.ordering import compute_lower_medians
from wardflow.operators.reshape import union_by_name
from wardflow.operators.skew import salted_join
from wardflow.runtime import (
    run_concurrently,
    resolve_output_dir,
    stage,
    limit_codegen_method_size,
)
from wardflow.schema import (
    HOUR_COL,
    KEY_COLS,
    LABS,
    LAST_HOUR,
    OXYGEN_DEVICES,
    PANEL,
    PATIENT_COL,
    SERIES_TABLES,
    VALID_RANGES,
    VITALS,
)
from wardflow.sources.tables import (
    Cohort,
    read_cohort,
    validate_version_dir,
    write_table,
)

FILL_COLUMNS = (*VITALS.values, *LABS.values)

_FILL_VALID_RANGES = {
    **VALID_RANGES,
    "oxygen_flow": (0, float("inf")),
    "nurse_alert": (0, 1),
}

# Maximum number of readings per stay to sort in memory.
_MAX_STAY_READINGS = 2_000
# Number of readings one task can sort without spilling.
_READINGS_PER_TASK = 300_000


def fill_hourly_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write gap-filled vitals and labs, and return them combined with a list of imputed columns.

    An hour's value is the lower median of its valid readings. Missing values are forward-filled
    within the stay, and leading gaps are imputed with the cohort's lower median. Alerts are never
    forward-filled, and rows without an oxygen device get zero flow.
    """
    out_dir = validate_version_dir(
        spark, data_dir, resolve_output_dir(spark, out_dir, "filled")
    )
    with limit_codegen_method_size(spark):
        forward_filled_df = stage(
            _forward_fill(_build_hourly_observations(read_cohort(spark, data_dir))),
            "hours",
        )
    is_filled = {name: col(f"{name}_is_filled") for name in FILL_COLUMNS}
    observed_exprs = {name: when(~is_filled[name], col(name)) for name in FILL_COLUMNS}
    unpivoted_df = _unpivot_readings(forward_filled_df.withColumns(observed_exprs))
    cohort_medians = dict(
        compute_lower_medians(unpivoted_df, ["column_no"], "value").collect()
    )

    fill_exprs = {
        name: coalesce(name, lit(cohort_medians.get(i)))
        for i, name in enumerate(FILL_COLUMNS)
    }
    fill_exprs["nurse_alert"] = coalesce(observed_exprs["nurse_alert"], lit(0))
    support_level = fill_exprs["oxygen_device"].cast("int")
    fill_exprs["oxygen_device"] = device = element_at(
        F.expr(sql_array(OXYGEN_DEVICES)), support_level
    )
    fill_exprs["oxygen_flow"] = when(device == "none", 0.0).otherwise(
        fill_exprs["oxygen_flow"]
    )
    filled_names = array_compact(
        array(*(when(is_filled[name], name) for name in FILL_COLUMNS))
    )
    typed_cols = (
        expr.cast(PANEL.types[name]).alias(name) for name, expr in fill_exprs.items()
    )
    filled_df = forward_filled_df.select(
        *KEY_COLS, *typed_cols, filled_names.alias("filled_columns")
    )
    run_concurrently(
        spark,
        [
            partial(
                write_table,
                filled_df.select(*table.columns),
                f"{out_dir}/{table.name}.parquet",
            )
            for table in SERIES_TABLES
        ],
    )
    return filled_df


def _valid_numeric_reading(name: str) -> Column:
    """Return a reading as a number, or null if invalid. Devices are encoded by support level."""
    if name == "oxygen_device":
        return F.expr(
            f"double(nullif(array_position({sql_array(OXYGEN_DEVICES)}, {name}), 0))"
        )
    return when(col(name).between(*_FILL_VALID_RANGES[name]), finite_or_null(name))


def _unpivot_readings(df: DataFrame) -> DataFrame:
    return df.select(
        *KEY_COLS, posexplode(array(*FILL_COLUMNS)).alias("column_no", "value")
    )


def _build_hourly_observations(cohort: Cohort) -> DataFrame:
    """Return one row per expected hour of each stay, with each column's lower median or null.

    Readings are shuffled once, by patient, and the result keeps that partitioning. Skewed stays
    are pre-aggregated to their medians with a method that scales to any number of readings.
    """
    readings_df = filter_valid_hours(
        drop_null_keys(union_by_name([cohort.vitals, cohort.labs]))
    )
    readings_df = readings_df.select(
        *KEY_COLS, *(_valid_numeric_reading(name).alias(name) for name in FILL_COLUMNS)
    )
    counts_df = readings_df.groupBy(PATIENT_COL).count()
    skewed_keys_df = stage(
        counts_df.filter(col("count") > _MAX_STAY_READINGS).select(PATIENT_COL),
        "crowded",
    )
    non_skewed_df = salted_join(readings_df, skewed_keys_df, [PATIENT_COL], "left_anti")
    skewed_df = salted_join(readings_df, skewed_keys_df, [PATIENT_COL], "left_semi")
    medians_df = compute_lower_medians(
        _unpivot_readings(skewed_df), [*KEY_COLS, "column_no"], "value"
    ).selectExpr(
        *KEY_COLS,
        *(
            f"if(column_no = {i}, value, NULL) AS {name}"
            for i, name in enumerate(FILL_COLUMNS)
        ),
    )
    last_hour = least(F.max("los_hours") - 1, lit(LAST_HOUR)).alias("last_hour")
    expected_hours_df = build_patient_lookup(
        cohort.patients.filter("los_hours > 0"), last_hour
    ).select(
        PATIENT_COL, explode(sequence(lit(0), "last_hour")).alias(HOUR_COL), "last_hour"
    )

    parallelism = readings_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, (cohort.vitals.count() + cohort.labs.count()) // _READINGS_PER_TASK
    )
    median_exprs = (
        f"get(sort_array({name}), (size({name}) - 1) div 2) AS {name}"
        for name in FILL_COLUMNS
    )
    return (
        union_by_name([non_skewed_df, medians_df, expected_hours_df])
        .repartition(num_partitions, PATIENT_COL)
        .groupBy(*KEY_COLS)
        .agg(
            F.max("last_hour").alias("last_hour"),
            *(collect_list(c).alias(c) for c in FILL_COLUMNS),
        )
        .filter("last_hour IS NOT NULL")
        .selectExpr(*KEY_COLS, *median_exprs)
    )


def _forward_fill(observed_df: DataFrame) -> DataFrame:
    """Forward-fill each column within a stay and flag the values that were originally null."""
    cumulative_window = (
        Window.partitionBy(PATIENT_COL)
        .orderBy(HOUR_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return observed_df.select(
        *KEY_COLS,
        *(
            last(name, ignorenulls=True).over(cumulative_window).alias(name)
            for name in FILL_COLUMNS
        ),
        *(isnull(name).alias(f"{name}_is_filled") for name in FILL_COLUMNS),
    )
