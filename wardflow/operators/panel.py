"""Build the labeled hourly panel by joining vitals, labs and patient records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from wardflow.functions.labels import recorded_label
from wardflow.functions.values import without_nan
from wardflow.operators.hourly import aggregate_matched_hours
from wardflow.operators.ordering import with_running_totals
from wardflow.operators.pruning import prune_by_patient_ranges
from wardflow.operators.skew import KeySample, salted_join
from wardflow.operators.slices import SLICE_COL, range_partition_cohort
from wardflow.schema import (
    KEY_COLS,
    LABEL_COL,
    LABS,
    ML_READY,
    PANEL,
    PATIENT_COL,
    PATIENTS,
    VITALS,
)
from wardflow.sources.tables import Cohort

# Up to this many rows, a top-k is cheaper than sorting the patients table.
TOP_K_LIMIT = 10_000


def join_panel(
    cohort: Cohort,
    scope: Sequence[str] = (),
    known_only: bool = False,
    labs_sample: KeySample | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Join vitals to labs on patient and hour, then add the patient attributes and label.

    Hours present in only one series are dropped, null keys never match and duplicate keys fan
    out. Rows for unknown patients are kept with null attributes unless ``known_only`` is set.
    NaN becomes null. Extra columns pass through, suffixed with ``_x`` or ``_y`` on a name
    collision.

    ``scope`` lists additional join keys that separate independent cohorts. Each series is sampled
    once to detect hot keys for both joins; multi-batch jobs can pass ``labs_sample`` to reuse it.
    Set ``in_place`` to skip salting when the tables are already evenly partitioned by ``scope``.
    """

    def join(
        left: DataFrame, right: DataFrame, keys: list[str], how: str, *samples
    ) -> DataFrame:
        if in_place:
            return left.join(right.hint("merge"), keys, how)
        return salted_join(left, right, keys, how, *samples)

    patients, vitals, labs = map(without_nan, cohort)
    hour_keys = [*scope, *KEY_COLS]
    patient_keys = [*scope, PATIENT_COL]
    samples = [KeySample(vitals, hour_keys), labs_sample or KeySample(labs, hour_keys)]
    vitals, labs = _suffix_overlapping_columns(
        vitals, labs, hour_keys, VITALS.columns, LABS.columns
    )
    readings = join(vitals, labs, hour_keys, "inner", samples[:1], samples[1])
    readings, patients = _suffix_overlapping_columns(
        readings,
        patients,
        patient_keys,
        VITALS.columns + LABS.columns,
        PATIENTS.columns,
    )
    panel = join(
        readings, patients, patient_keys, "inner" if known_only else "left", samples
    )
    return panel.withColumn(LABEL_COL, recorded_label())


def build_batch_panel(
    vitals: DataFrame, cohort: Cohort, labs_sample: KeySample | None = None
) -> DataFrame:
    """Build panel rows by joining a batch of vitals to a stored cohort's labs and patients."""
    patients, labs = (
        prune_by_patient_ranges(df, vitals) for df in (cohort.patients, cohort.labs)
    )
    return join_panel(Cohort(patients, vitals, labs), labs_sample=labs_sample)


def _suffix_overlapping_columns(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_required: list[str],
    right_required: list[str],
) -> tuple[DataFrame, DataFrame]:
    shared_cols = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }

    def add_suffix(df: DataFrame, required: list[str], suffix: str) -> DataFrame:
        reserved_cols = {*keys, *required}
        return df.toDF(
            *(
                c + suffix if c.lower() in shared_cols and c not in reserved_cols else c
                for c in df.columns
            )
        )

    return add_suffix(left, left_required, "_x"), add_suffix(
        right, right_required, "_y"
    )


def count_panel_rows(cohort: Cohort) -> DataFrame:
    """Return panel row counts by patient and label, in the ``rows`` column.

    Per-key row counts are multiplied, so the join fan-out is never materialized.
    The result can contain multiple rows per patient.
    """
    matched_hours = aggregate_matched_hours(cohort.vitals, cohort.labs)
    patient_counts = cohort.patients.groupBy(PATIENT_COL, "deterioration_hour").agg(
        count("*").alias("patients_rows")
    )
    return matched_hours.join(patient_counts, PATIENT_COL, "left").select(
        PATIENT_COL,
        recorded_label().alias(LABEL_COL),
        expr("vitals_rows * labs_rows * coalesce(patients_rows, 1)").alias("rows"),
    )


def ml_ready(panel: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the features and target, excluding the id and anything known only after the stay."""
    return panel.select(*scope, *ML_READY.columns)


def sort_panel(panel: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sort by patient and hour, breaking ties on the value columns for deterministic output.

    Sorting on the values also lets a hot key span multiple range partitions. Using the input
    partition id as the final sort key does the same for exact duplicates.
    """
    tagged_df = panel.withColumn("_origin", spark_partition_id())
    return tagged_df.orderBy(*scope, *PANEL.columns, "_origin").drop("_origin")


def build_sorted_panel(cohort: Cohort, known_only: bool = False) -> DataFrame:
    """Return the output of :func:`join_panel` in :func:`sort_panel` order.

    The tables are joined and sorted within range partitions to avoid shuffling the wide panel.
    If they cannot be range-partitioned, this falls back to salted joins and a global sort.
    """
    partitioned_cohort = range_partition_cohort(cohort)
    if partitioned_cohort is None:
        return sort_panel(join_panel(cohort, known_only=known_only))
    panel = join_panel(partitioned_cohort, [SLICE_COL], known_only, in_place=True)
    return panel.drop(SLICE_COL).sortWithinPartitions(*PANEL.columns)


def limit_patients(cohort: Cohort, limit: int) -> Cohort:
    """Keep ids up to that of the ``limit``-th patients row, ordered by ascending id, nulls last.

    A negative limit drops that many rows from the end. The filter is a simple comparison, so it
    is pushed down to the scans of all three tables.
    """
    ids = cohort.patients.select(PATIENT_COL)
    if limit < 0:
        limit = max(ids.count() + limit, 0)
    if limit <= TOP_K_LIMIT:
        selected_ids = ids.dropna().orderBy(PATIENT_COL).limit(limit)
    else:
        counts = ids.dropna().groupBy(PATIENT_COL).agg(count("*").alias("n"))
        selected_ids = with_running_totals(counts, [col(PATIENT_COL)], ["n"]).filter(
            col("n_before") < limit
        )
    max_id = selected_ids.agg(F.max(PATIENT_COL)).first()[0]
    return Cohort(*(table.filter(col(PATIENT_COL) <= lit(max_id)) for table in cohort))
