"""Tests for published views, labels, the patient limit, and CSV cohort ingestion."""

import csv
import io
import math
import random

import pytest

from tests.support.awkward import EDGE_CASE_STRINGS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import read_csv_parts, write_folder
from tests.support.releases import (
    PATHS,
    make_cohort_files,
    make_edited_files,
    to_csv,
    make_two_stay_cohort,
)
from tests.support.settings import session_settings
from tests.support.tables import patient, make_valid_cohort, write_tables
from wardflow.errors import MissingColumnsError, MissingInputError
from wardflow.functions.csv_text import cells
from wardflow.operators import panel as panel_operators
from wardflow.plans.views.publish import build_views, hourly_panel
from wardflow.schema import (
    HOUR_COL,
    KEY_COLS,
    LABEL_COL,
    LABS,
    ML_READY,
    PANEL,
    PATIENT_COL,
    PATIENTS,
    VITALS,
)
from wardflow.sources.csv_files import read_view
from wardflow.sources.csv_records import number_records, read_records
from wardflow.sources.tables import read_table


def test_label_is_positive_for_twelve_hours_before_event(spark, tmp_path):
    stays = {1: (12, -1), 2: (12, 0), 3: (12, 1), 4: (24, 12), 5: (24, 13), 6: (72, 71)}
    cohort = make_valid_cohort(*(patient(n, *stay) for n, stay in stays.items()))
    positive_df = hourly_panel(spark, write_tables(tmp_path, cohort)).filter(
        f"{LABEL_COL} = 1"
    )
    hours = {3: [0], 4: range(12), 5: range(1, 13), 6: range(59, 71)}
    assert sorted(collect_rows(positive_df.select(*KEY_COLS))) == [
        (n, t) for n in hours for t in hours[n]
    ]


def test_rerun_overwrites_views(spark, small_dir, tmp_path):
    build_views(spark, small_dir, tmp_path)
    build_views(spark, small_dir, tmp_path, max_patients=0)
    for view in (PANEL, ML_READY):
        assert read_csv_parts(tmp_path / view.name) == (view.columns, [])


def test_view_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    cohort = make_valid_cohort(patient(2**63 - 1, 72))
    texts = [text for text in EDGE_CASE_STRINGS if text] + [
        '"',
        '""',
        ' "a" ',
        "\t",
        "x" * 100_000,
    ]
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        1e-4,
        2e23,
    ]
    for row, text, number in zip(cohort[VITALS], texts * 9, numbers * 11):
        row |= {"oxygen_device": text, "heart_rate": number}
    panel_df = build_views(
        spark, write_tables(tmp_path / "in", cohort), tmp_path / "out [1]"
    )
    reloaded_df = read_view(spark, tmp_path / "out [1]" / PANEL.name, PANEL)
    assert sorted(collect_rows(reloaded_df)) == sorted(collect_rows(panel_df))


@pytest.mark.parametrize("top_k_limit", [0, 100])
def test_patient_limit_counts_rows_in_id_order(
    spark, tmp_path, monkeypatch, top_k_limit
):
    monkeypatch.setattr(panel_operators, "TOP_K_LIMIT", top_k_limit)
    cohort = make_valid_cohort(*map(patient, (9, 1, 5, 3, 2)))
    cohort[PATIENTS] = [*map(patient, (9, None, 3, 5, 3, 2))]
    data_dir = write_tables(tmp_path, cohort)
    expected = {
        None: {1, 2, 3, 5, 9},
        0: set(),
        3: {2, 3},
        99: {2, 3, 5, 9},
        -2: {2, 3, 5},
        -9: set(),
    }
    for limit, ids in expected.items():
        assert {
            row[0] for row in collect_rows(hourly_panel(spark, data_dir, limit))
        } == ids


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, line_end):
    cohort = make_two_stay_cohort()
    cohort[LABS][0] |= {"lactate": None, "creatinine": -math.inf}
    cohort[VITALS][0]["oxygen_device"] = ' a "b",\r\nc \\'
    expected = collect_rows(
        hourly_panel(spark, write_tables(tmp_path / "parquet", cohort))
    )

    cohort[LABS][0] |= {"lactate": "N/A", HOUR_COL: "0.0", "wbc_count": " 75e-1 "}
    files = make_cohort_files(cohort, lineterminator=line_end)
    files[PATHS[LABS]] = (
        b"\xef\xbb\xbf" + to_csv(cohort[LABS], LABS.columns[::-1]) + b"\n"
    )
    write_folder(tmp_path, files)
    csv_df = hourly_panel(spark, tmp_path / "data")
    assert csv_df.dtypes == list(PANEL.types.items())
    assert_same_rows(collect_rows(csv_df), expected)


def test_extra_columns_are_included_in_panel_but_not_ml_ready_view(spark, tmp_path):
    files = make_edited_files(
        (
            VITALS,
            0,
            {"origin": "monitor", "bed.no": "4", "SpO2_pct": "other", "age": "new"},
        ),
        (LABS, 0, {"origin": "bench"}),
        (PATIENTS, 0, {"ward": "B"}),
    )
    write_folder(tmp_path, files)
    first_row = build_views(spark, tmp_path / "data", tmp_path / "out").first().asDict()
    extras = {
        name: value for name, value in first_row.items() if name not in PANEL.types
    }
    assert extras == {
        "origin_x": "monitor",
        "bed.no": "4",
        "SpO2_pct.14": "other",
        "age_x": "new",
        "origin_y": "bench",
        "ward": "B",
    }
    assert read_csv_parts(tmp_path / "out" / ML_READY.name)[0] == ML_READY.columns
    assert (
        read_view(spark, tmp_path / "out" / PANEL.name, PANEL).first().asDict()
        == first_row
    )


@pytest.mark.parametrize("longest_field", [0, 300])
def test_parses_records_across_splits_with_mixed_line_endings(
    spark, tmp_path, longest_field
):
    rng = random.Random(longest_field)

    def make_random_field():
        tokens = rng.choices(
            ['""', ",", "\n", "\r\n", "é"], k=rng.randint(0, longest_field)
        )
        return rng.choice(["none", '5" tube', '"a,""b"""', f'"{"".join(tokens)}"'])

    line_endings = ["\n", "\r\n", "\n\r\n"]
    text = (
        "".join(
            f"{make_random_field()},{make_random_field()}{rng.choice(line_endings)}"
            for _ in range(60)
        )
        + "last,one"
    )
    write_folder(tmp_path, {"mixed [1].csv": text.encode("utf-8-sig")})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "250"}):
        records = read_records(spark, [tmp_path / "mixed [1].csv"])
        assert records.select("split").distinct().count() > 3
        actual = collect_rows(
            number_records(records).select("record_no", cells(records.record))
        )
    assert sorted(actual) == list(
        enumerate(filter(None, csv.reader(io.StringIO(text, newline=""))))
    )


def test_quoted_line_break_does_not_affect_other_values(spark, tmp_path):
    lines = make_edited_files((VITALS, 0, {"oxygen_device": "two\nlines"}))[
        PATHS[VITALS]
    ].split(b"\n")
    mixed_endings_csv = b"\n".join(lines[:9]) + b"\n" + b"\r\n".join(lines[9:])
    vitals_df = read_table(
        spark, write_folder(tmp_path, {VITALS.csv_name: mixed_endings_csv}), VITALS
    )
    counts = vitals_df.groupBy("oxygen_device", "nurse_alert").count()
    assert sorted(collect_rows(counts)) == [("none", 0, 25), ("two\nlines", 0, 1)]


def test_error_identifies_missing_input_or_column(spark, tmp_path):
    files = make_edited_files()
    labs_csv = files.pop(PATHS[LABS])
    write_folder(tmp_path, files)
    with pytest.raises(MissingInputError, match=LABS.csv_name):
        build_views(spark, tmp_path / "data", tmp_path / "out")
    write_folder(tmp_path, {PATHS[LABS]: labs_csv.replace(b"lactate", b"Lactate")})
    with pytest.raises(MissingColumnsError, match="labs lacks the columns lactate"):
        build_views(spark, tmp_path / "data", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_type_mismatch_raises_error(spark, tmp_path):
    write_folder(tmp_path, make_edited_files((VITALS, 3, {"mobility_score": "2.5"})))
    with pytest.raises(
        Exception, match="vitals.mobility_score is not of type int: 2.5"
    ):
        read_table(spark, tmp_path / "data", VITALS).collect()


def test_wrong_field_count_raises_error_despite_column_pruning(spark, tmp_path):
    write_folder(
        tmp_path, {LABS.csv_name: make_edited_files()[PATHS[LABS]] + b"1,2,3\n"}
    )
    with pytest.raises(Exception, match="labs has a ragged record: 1,2,3"):
        read_table(spark, tmp_path, LABS).select(PATIENT_COL).collect()


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    rows = make_two_stay_cohort()[LABS]
    parts = {
        "a.csv": to_csv(rows, LABS.columns),
        "b.csv": to_csv(rows, LABS.columns[::-1]),
    }
    write_folder(tmp_path / LABS.csv_name, parts)
    with pytest.raises(Exception, match="header"):
        read_table(spark, tmp_path, LABS).collect()
