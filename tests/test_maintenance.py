"""Test oxygen row repair, reconciliation, CSV export, version diffs and gap filling."""

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    make_df,
    patient,
    make_valid_cohort,
    vitals_row,
    write_tables,
)
from tests.support.work import executed_plans, get_shuffle_columns
from wardflow.operators.changes import diff_versions
from wardflow.plans.maintenance.cleaning import (
    repair_oxygen_rows,
)
from wardflow.plans.maintenance.exchange import export_cohort_csv, reconcile
from wardflow.plans.maintenance.filling import fill_hourly_series
from wardflow.schema import HOUR_COL, KEY_COLS, PATIENT_COL, VITALS
from wardflow.sources.tables import read_cohort


def test_oxygen_repair_imputes_median_flow_or_clears_device(spark, tmp_path):
    readings = [
        ("mask", 0.0),
        ("niv", 0.0),
        ("mask", 4.0),
        ("mask", 8.0),
        ("niv", float("inf")),
    ]
    rows = [
        vitals_row(1, hour, oxygen_device=device, oxygen_flow=flow)
        for hour, (device, flow) in enumerate(readings)
    ]
    repairs_df = repair_oxygen_rows(spark, write_tables(tmp_path, {VITALS: rows}))
    assert sorted(collect_rows(repairs_df)) == [
        (1, 0, "mask", "mask", 6.0),
        (1, 1, "niv", "none", 0.0),
    ]


def test_reconcile_detects_value_in_wrong_column(spark, small_dir):
    cohort = read_cohort(spark, small_dir)
    source, target = (
        cohort._replace(vitals=make_df(spark, VITALS, [{col_name: 20.0}]))
        for col_name in ("heart_rate", "respiratory_rate")
    )
    assert collect_rows(reconcile(source, target).filter("NOT same_content")) == [
        ("vitals", 1, 1, False)
    ]


def test_reconcile_compares_extra_columns_and_normalizes_null_markers_only_for_csv(
    spark, small_dir
):
    cohort = read_cohort(spark, small_dir)

    def find_mismatched_tables(source_col, target_col, **options):
        cohorts = (
            cohort._replace(labs=cohort.labs.withColumn("a.b", col))
            for col in (source_col, target_col)
        )
        return [
            row[0]
            for row in collect_rows(reconcile(*cohorts, **options))
            if not row[-1]
        ]

    null_marker = lit("NA")
    null_value = lit(None).cast("string")
    assert find_mismatched_tables(lit(1), lit("2"), through_csv=True) == ["labs"]
    assert find_mismatched_tables(null_marker, null_value) == ["labs"]
    assert find_mismatched_tables(null_marker, null_value, through_csv=True) == []


def test_csv_export_preserves_typed_extra_columns(spark, tmp_path):
    extra_exprs = (
        "timestamp_micros(1700000000123456) AS seen",
        "0.1D AS dose",
        "true AS fasting",
    )
    for table, rows in make_valid_cohort(patient(1)).items():
        extended_df = make_df(spark, table, rows).selectExpr("*", *extra_exprs)
        extended_df.write.parquet(f"{tmp_path}/{table.name}.parquet")
    assert [row[-1] for row in collect_rows(export_cohort_csv(spark, tmp_path))] == [
        True
    ] * 3


def test_versions_are_compared_as_multisets(spark):
    unchanged_row = vitals_row(1, 0, heart_rate=None)
    duplicated_row = vitals_row(1, 1)
    old_rows = [
        unchanged_row,
        duplicated_row,
        duplicated_row,
        vitals_row(1, 2),
        vitals_row(1, 3),
    ]
    modified_row = vitals_row(1, 3, spo2_pct=None, nurse_alert=1)
    new_rows = [
        unchanged_row | {"heart_rate": float("nan")},
        duplicated_row,
        modified_row,
        vitals_row(1, 4),
    ]
    changes_df = diff_versions(
        make_df(spark, VITALS, old_rows), make_df(spark, VITALS, new_rows), KEY_COLS
    )
    assert sorted(collect_rows(changes_df)) == [
        (1, 1, "modified", 2, 1, []),
        (1, 2, "removed", 1, 0, []),
        (1, 3, "modified", 1, 1, ["spo2_pct", "nurse_alert"]),
        (1, 4, "added", 0, 1, []),
    ]


def test_gap_filling_shuffles_readings_once_and_computes_medians_for_any_stay_size(
    spark, tmp_path
):
    cohort = make_valid_cohort(patient(1, 3), patient(2, 3))
    cohort[VITALS] = [
        vitals_row(1, 1, heart_rate=rate) for rate in (90.0, 60.0, 70.0, 80.0, 999.0)
    ]
    cohort[VITALS] += [vitals_row(2, 0, heart_rate=100 + i / 32) for i in range(3202)]
    with executed_plans(spark) as plans:
        filled_df = fill_hourly_series(spark, write_tables(tmp_path, cohort))
        rates = collect_rows(filled_df.select(PATIENT_COL, HOUR_COL, "heart_rate"))
    assert sorted(rates) == [
        (stay, hour, rate) for stay, rate in ((1, 70), (2, 150)) for hour in range(3)
    ]
    assert sum(len(columns) > 16 for columns in get_shuffle_columns(plans)) == 1
