"""Test the physical plan properties that jobs need to scale to large tables."""

import re
from pathlib import Path

import pytest

from tests.support.files import write_folder
from tests.support.settings import session_settings
from tests.support.tables import patient, write_tables
from wardflow.operators.hourly import with_event_hour
from wardflow.plans.alerts import thresholds
from wardflow.plans.quality import keys, violations
from wardflow.plans.releases.panels import build_release_panels
from wardflow.plans.views import publish
from wardflow.schema import HOUR_COL, PATIENT_COL, PATIENTS
from wardflow.sources.tables import read_table


@pytest.fixture(autouse=True)
def without_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 9999,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def get_file_scans(plan):
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_score_scan_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir, plan_of
):
    plan = plan_of(thresholds.threshold_sweep(spark, small_dir))
    (labs_scan,) = (scan for scan in get_file_scans(plan) if "labs.parquet" in scan)
    assert (
        "struct<patient_id:bigint,hour_from_admission:int,sepsis_risk_score:double>"
        in labs_scan
    )
    assert "LessThanOrEqual(sepsis_risk_score,1.0)" in labs_scan


def test_patient_limit_is_pushed_down_to_every_scan(spark, small_dir, plan_of):
    scans = get_file_scans(
        plan_of(publish.hourly_panel(spark, small_dir, max_patients=5))
    )
    assert ["LessThanOrEqual(patient_id" in scan for scan in scans] == [True] * 3


def test_violation_samples_are_limited_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(violations.violation_samples(spark, small_dir))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)


def test_release_filter_is_pushed_down_to_every_scan(
    spark, small_dir, plan_of, tmp_path
):
    for _ in range(2):
        panels_df = build_release_panels(spark, small_dir, tmp_path)
    scans = get_file_scans(plan_of(panels_df.filter("release_id = 3")))
    assert scans and all("EqualTo(release_id,3)" in scan for scan in scans)


def test_event_hour_lookup_supports_aqe_skew_join(spark, plan_of, tmp_path):
    patients_df = read_table(
        spark, write_tables(tmp_path, {PATIENTS: [patient(1, 20, 9)]}), PATIENTS
    )
    hours_df = spark.range(60_000, numPartitions=20).selectExpr(
        f"if(id % 3 = 0, id, 1) AS {PATIENT_COL}", f"int(id) AS {HOUR_COL}"
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_settings):
        joined_df = with_event_hour(hours_df, patients_df)
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)
