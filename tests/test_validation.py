"""Test cohort validation on cases small enough to verify by hand."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import collect_rows
from tests.support.files import snapshot_files, write_folder
from tests.support.releases import PATHS, make_edited_files, make_two_stay_cohort
from tests.support.tables import patient, make_valid_cohort, vitals_row, write_tables
from wardflow.errors import MissingInputError
from wardflow.plans.quality.validation import (
    RuleFailure,
    ValidationResult,
    validate,
    validate_dataset,
)
from wardflow.schema import LABS, PATIENTS, VITALS


def test_valid_cohort_passes_with_missing_readings(spark, tmp_path):
    cohort = make_valid_cohort(
        patient(1, 12, 0), patient(2, 72, 12), patient(3, age=None)
    )
    cohort[VITALS][0]["heart_rate"] = math.nan
    assert validate(
        spark, write_tables(tmp_path, cohort), strict=True
    ) == ValidationResult(None, ())


def test_soft_rule_warns_by_default_and_fails_in_strict_mode(spark, tmp_path):
    write_folder(tmp_path, make_edited_files((VITALS, 0, {"oxygen_device": "nasal"})))
    files_before = snapshot_files(tmp_path)
    assert validate(spark, tmp_path / "data") == ValidationResult(
        None, (RuleFailure("R30", 1),)
    )
    assert validate(spark, tmp_path / "data", strict=True) == ValidationResult(
        RuleFailure("R30", 1), ()
    )
    assert snapshot_files(tmp_path) == files_before


def test_key_rules_count_duplicate_rows_and_distinct_ids(spark, tmp_path):
    cohort = make_two_stay_cohort()
    cohort[PATIENTS] += [cohort[PATIENTS][0]] * 2 + [patient(None)] * 2
    cohort[VITALS] += [vitals_row(9, 0), vitals_row(9, 0), vitals_row(None, 0)]
    report_df = validate_dataset(spark, write_tables(tmp_path, cohort)).filter(
        "violations > 0"
    )
    assert collect_rows(report_df.select("rule_id", "violations", "first_failure")) == [
        ("R02", 3, True),
        ("R18", 1, False),
        ("R19", 1, False),
        ("R43", 3, False),
        ("R44", 1, False),
    ]


def test_rules_are_skipped_for_table_with_missing_columns(spark, tmp_path):
    files = make_edited_files((PATIENTS, 0, {"gender": "f"}))
    write_folder(
        tmp_path,
        files | {PATHS[LABS]: files[PATHS[LABS]].replace(b"lactate", b"other")},
    )
    report_df = validate_dataset(spark, tmp_path / "data").filter("status != 'pass'")
    skipped_rule_ids = [f"R{number}" for number in (*range(34, 44), 45, 47, 50, 51)]
    assert collect_rows(report_df.select("rule_id", "violations", "status")) == [
        ("R04", 1, "fail"),
        ("R33", 1, "fail"),
        *((rule_id, None, "skipped") for rule_id in skipped_rule_ids),
    ]


def test_empty_file_reports_all_columns_missing(spark, tmp_path):
    write_folder(tmp_path, make_edited_files() | {PATHS[PATIENTS]: b""})
    assert validate(spark, tmp_path / "data").failure == RuleFailure("R01", 10)


def test_rule_failures_include_sample_violations_and_missing_columns(spark, tmp_path):
    files = make_edited_files((VITALS, 3, {"oxygen_device": "nasal"}))
    write_folder(
        tmp_path,
        files | {PATHS[LABS]: files[PATHS[LABS]].replace(b"lactate", b"other")},
    )
    result = validate(spark, tmp_path / "data")
    assert str(result.failure).splitlines()[1:] == ["  lactate is missing"]
    assert result.warnings[0].samples == ("patient 1, hour 3: 0.0",)

    cohort = make_valid_cohort(patient(4, gender="f"), patient(5, gender=None))
    failure = validate(spark, write_tables(tmp_path, cohort)).failure
    assert failure.samples == ("patient 4: 'f'", "patient 5: no value")


@pytest.mark.parametrize(
    ("fitting", "misfit"), [([4.0, math.nan], 4.9), (["4", "NA"], "4.9")]
)
def test_lossy_cast_raises_instead_of_rounding(spark, tmp_path, fitting, misfit):
    cohort = make_valid_cohort(patient(1))
    write_tables(tmp_path, cohort)

    def validate_with_scores(scores):
        rows = [
            row | {"mobility_score": score}
            for row, score in zip(cohort[VITALS], scores * 12)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "vitals.parquet")
        return validate(spark, tmp_path, strict=True)

    assert validate_with_scores(fitting).passed
    with pytest.raises(
        Exception, match="vitals.mobility_score is not of type int: 4.9"
    ):
        validate_with_scores([*fitting, misfit])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="patients"):
        validate(spark, tmp_path)
