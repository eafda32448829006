"""Test jobs against hand-computed results for short stays, including edge cases."""

import math

import pytest

from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import (
    START_TIME,
    labs_row,
    message_row,
    patient,
    vitals_row,
    write_tables,
)
from wardflow.plans.alerts import bedside_score, calibration, episodes, thresholds
from wardflow.plans.cohort import courses, outcomes
from wardflow.plans.features import labels, sequences, trends
from wardflow.plans.maintenance.filling import fill_hourly_series
from wardflow.plans.quality import drift, keys
from wardflow.schema import (
    CONSCIOUSNESS,
    FEED,
    HOUR_COL,
    KEY_COLS,
    LABEL_COL,
    LABS,
    PATIENTS,
    SCORE_COL,
    VITALS,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given rows. The patients, vitals and labs tables default to empty."""

    def run_job(job, patients=(), vitals=(), labs=(), extra_tables=None, **options):
        tables = {
            PATIENTS: patients,
            VITALS: vitals,
            LABS: labs,
            **(extra_tables or {}),
        }
        return job(spark, write_tables(tmp_path, tables), **options)

    return run_job


def make_vitals_and_labs(hours, stay=1):
    return {
        "vitals": [vitals_row(stay, hour, heart_rate=60.0 + hour) for hour in hours],
        "labs": [labs_row(stay, hour) for hour in hours],
    }


def make_scored_labs(*hours_and_scores, stay=1):
    return [
        labs_row(stay, hour, **{SCORE_COL: score}) for hour, score in hours_and_scores
    ]


def assert_result_rows(result_df, expected):
    assert_same_rows(collect_rows(result_df), expected)


def test_trend_windows_use_hour_ranges_not_row_counts(run):
    rates = [(0, 70.0), (1, 80.0), (1, 100.0), (2, math.nan), (6, 100.0), (12, 50.0)]
    vitals = [vitals_row(1, hour, heart_rate=rate) for hour, rate in rates]
    result_df = run(
        trends.trend_features,
        vitals=vitals,
        labs=make_vitals_and_labs(range(13))["labs"],
    )
    expected = [
        (0, 70.0, None, 70.0, 70.0, 70.0, None),
        (1, 90.0, 20.0, 80.0, 70.0, 90.0, 20.0),
        (2, None, None, 80.0, 70.0, 90.0, 20.0),
        (6, 100.0, None, 95.0, 90.0, 100.0, 2.0),
        (12, 50.0, None, 50.0, 50.0, 50.0, None),
    ]
    assert_result_rows(result_df.select(result_df.columns[1:8]), expected)


def test_smoothing_uses_three_hour_half_life(run):
    rates = [(0, None), (1, 60.0), (4, 90.0), (7, 100.0), (7, 100.0), (72, 0.0)]
    vitals = [vitals_row(1, hour, heart_rate=rate) for hour, rate in rates]
    result_df = run(trends.smoothed_vitals, vitals=vitals).select(
        HOUR_COL, "heart_rate_smoothed"
    )
    assert_result_rows(result_df, [(0, None), (1, 60.0), (4, 80.0), (7, 260 / 2.75)])


def test_sequence_windows_do_not_span_gaps(run):
    hours = [*range(7), *range(8, 13)]
    result_df = run(
        sequences.sequence_windows, [patient(1, 13, 6)], **make_vitals_and_labs(hours)
    )
    expected = [
        (5, [60.0, 61.0, 62.0, 63.0, 64.0, 65.0], 1),
        (6, [61.0, 62.0, 63.0, 64.0, 65.0, 66.0], 0),
    ]
    assert_result_rows(
        result_df.select(HOUR_COL, "heart_rate_sequence", LABEL_COL), expected
    )


def test_stay_sequences_pad_missing_hours_with_nulls(run):
    vitals = make_vitals_and_labs([-1, 0, 2, 72])["vitals"]
    labs = make_vitals_and_labs([2, 3])["labs"]
    readings = (
        [60.0, None, 62.0, None],
        [97.0, None, 97.0, None],
        [None, None, 1.1, 1.1],
    )
    expected = (1, 4, *readings, [False, False, True, False], [1, 1, 0, 0])
    assert_result_rows(
        run(sequences.stay_sequences, [patient(1, 12, 2)], vitals, labs), [expected]
    )


def test_custom_event_requires_two_consecutive_hours_breaching_both_thresholds(run):
    readings = {0: (99.0, 2.1), 2: (99.0, 2.1), 3: (100.0, 2.1), 4: (99.0, 2.0)}
    readings |= dict.fromkeys([13, 14, 15], (99.0, 2.1))
    vitals = [
        vitals_row(1, hour, systolic_bp=pressure)
        for hour, (pressure, _) in readings.items()
    ]
    labs = [
        labs_row(1, hour, lactate=lactate) for hour, (_, lactate) in readings.items()
    ]
    expected = [(0, True, 0), (2, True, 1), (3, False, 1), (4, False, 1)]
    expected += [(13, True, 1), (14, True, 0), (15, True, 0)]
    result_df = run(labels.custom_event_labels, vitals=vitals, labs=labs)
    assert_result_rows(
        result_df, [(1, hour, is_met, 14, label) for hour, is_met, label in expected]
    )


def test_missing_hours_finds_leading_interior_and_trailing_gaps(run):
    vitals = make_vitals_and_labs([1, 2, 2, 5, 10, 12])["vitals"]
    stays = [patient(1, 12), patient(2, 500), patient(3, 0)]
    expected = [("vitals", 1, 0, 0, 1), ("vitals", 1, 3, 4, 2), ("vitals", 1, 6, 9, 4)]
    expected += [("vitals", 1, 11, 11, 1), ("labs", 1, 0, 11, 12)]
    expected += [("vitals", 2, 0, 71, 72), ("labs", 2, 0, 71, 72)]
    assert_result_rows(run(keys.missing_hours, stays, vitals), expected)


def test_survival_handles_event_at_admission_and_tied_discharge(run):
    stays = [
        patient(1, 12, 0),
        patient(2, 12, 2),
        patient(3, 3),
        patient(4, 12, 3),
        patient(5, 99),
    ]
    expected = [(0, 4, 1, 0, 0.25, 0.75), (1, 3, 0, 0, 0.0, 0.75)]
    expected += [(2, 3, 1, 1, 1 / 3, 0.5), (3, 1, 1, 0, 1.0, 0.0)]
    assert_result_rows(
        run(outcomes.event_free_survival, stays).drop("admission_type"), expected
    )


def test_pre_event_drift_uses_per_patient_admission_baseline(run):
    rates = [(1, 0, 100.0), (2, 0, 60.0), (2, 2, 90.0), (2, 3, 200.0), (3, 1, 70.0)]
    vitals = [vitals_row(stay, hour, heart_rate=rate) for stay, hour, rate in rates]
    stays = [patient(1, 12, 0), patient(2, 12, 2), patient(3, 12, 1)]
    result_df = run(courses.pre_event_drift, stays, vitals).filter(
        "measure = 'heart_rate'"
    )
    assert_result_rows(
        result_df.drop("measure"), [(0, 2, 95.0, 15.0), (2, 1, 60.0, 0.0)]
    )


def test_lead_time_uses_twelve_hour_pre_event_window(run):
    stays = [patient(1, 30, 20), patient(2, 12, 0), patient(3, 12, 5)]
    labs = make_scored_labs(
        (7, 0.9), (8, 0.5), (19, 0.9), (20, 0.9)
    ) + make_scored_labs((0, 0.9), stay=2)
    labs += make_scored_labs((3, 0.49), (4, 1.5), (5, 0.9), stay=3)
    expected = [(1, 20, 2, True, 12), (2, 0, 0, False, None), (3, 5, 1, False, None)]
    assert_result_rows(run(episodes.lead_time, stays, labs=labs), expected)


def test_best_threshold_breaks_cost_ties_with_higher_threshold(run):
    labs = make_scored_labs((0, 0.2), (1, 0.9), (2, 0.5), (3, 0.5), (4, 0.1))
    result_df = run(thresholds.best_threshold, [patient(1, 12, 2)], labs=labs).filter(
        "miss_cost < 9"
    )
    assert_result_rows(
        result_df, [(1, 0.9, 1, 0, 1), (2, 0.9, 1, 0, 2), (5, 0.2, 0, 2, 2)]
    )


def test_calibration_bins_are_left_closed_and_last_bin_includes_upper_edge(run):
    labs = make_scored_labs(
        (0, 1.0), (1, 0.9), (2, 0.3), (3, math.nextafter(0.3, 0)), (4, 0.0), (5, 1.01)
    )
    result_df = run(calibration.calibration_curve, [patient(1, 12, 1)], labs=labs)
    expected = [
        (0, 1, 0, 0.0, 0.0, 0.0),
        (2, 1, 0, 0.3, 0.0, 0.09),
        (3, 1, 0, 0.3, 0.0, 0.09),
    ]
    expected += [(9, 2, 1, 0.95, 0.5, 0.405)]
    assert_result_rows(
        result_df,
        expected
        + [(empty_bin, 0, 0, None, None, None) for empty_bin in (1, 4, 5, 6, 7, 8)],
    )


def test_net_benefit_weights_false_alerts_by_threshold_odds(run):
    labs = make_scored_labs((0, 0.5), (1, 0.2), (2, 0.1), (3, 0.1))
    options = {"labs": labs, "threshold_pcts": [10, 20, 50, 75]}
    expected = [(10, 1 / 6, 1 / 6, False), (20, 0.1875, 0.0625, True)]
    expected += [(50, 0.25, -0.5, True), (75, 0.0, -2.0, False)]
    assert_result_rows(
        run(thresholds.decision_curve, [patient(1, 12, 1)], **options), expected
    )


def test_early_warning_points_at_band_boundaries(run):
    points_by_sign = {
        "respiratory_rate": {8: 3, 9: 1, 11: 1, 12: 0, 20: 0, 21: 2, 24: 2, 25: 3},
        "spo2_pct": {91: 3, 92: 2, 93: 2, 94: 1, 95: 1, 96: 0},
        "systolic_bp": {90: 3, 91: 2, 100: 2, 101: 1, 110: 1, 111: 0, 219: 0, 220: 3},
        "heart_rate": {
            40: 3,
            41: 1,
            50: 1,
            51: 0,
            90: 0,
            91: 1,
            110: 1,
            111: 2,
            130: 2,
            131: 3,
        },
        "temperature_c": {
            35: 3,
            35.1: 1,
            36: 1,
            36.1: 0,
            38: 0,
            38.1: 1,
            39: 1,
            39.1: 2,
        },
        "oxygen_device": {"none": 0, "nasal": 2},
    }
    cases = [
        ({sign: value}, points)
        for sign, scale in points_by_sign.items()
        for value, points in scale.items()
    ]
    vitals = [vitals_row(1, hour, **reading) for hour, (reading, _) in enumerate(cases)]
    result_df = run(bedside_score.early_warning_scores, vitals=vitals)
    expected = [
        (hour, points, 6, "low_medium" if points == 3 else "low")
        for hour, (_, points) in enumerate(cases)
    ]
    assert_result_rows(
        result_df.select(HOUR_COL, "points", "signs_scored", "risk_band"), expected
    )


def test_consciousness_level_is_forward_filled_for_up_to_twelve_hours(run):
    levels = [(1, "A"), (1, "V"), (2, "drowsy"), (3, "A"), (20, "C")]
    assessments = [dict(zip(CONSCIOUSNESS.columns, (1, *level))) for level in levels]
    vitals = [vitals_row(1, hour) for hour in (0, 1, 3, 32)]
    vitals += [
        vitals_row(1, 2, spo2_pct=93),
        vitals_row(1, 31, spo2_pct=93, heart_rate=120),
    ]
    result_df = run(
        bedside_score.early_warning_scores,
        vitals=vitals,
        extra_tables={CONSCIOUSNESS: assessments},
    )
    expected = [
        (0, 0, 6, "low"),
        (1, 3, 7, "low_medium"),
        (2, 5, 7, "medium"),
        (3, 0, 7, "low"),
    ]
    expected += [(31, 7, 7, "high"), (32, 0, 6, "low")]
    assert_result_rows(
        result_df.select(HOUR_COL, "points", "signs_scored", "risk_band"), expected
    )


def test_gaps_are_forward_filled_with_cohort_lower_median_fallback(run, tmp_path):
    vitals = [
        vitals_row(1, 1, heart_rate=rate, nurse_alert=1) for rate in (90.0, 70.0, 999.0)
    ]
    vitals += [vitals_row(2, 0, heart_rate=60.0, oxygen_flow=4.0), vitals_row(2, 1)]
    stays = [patient(1, 3), patient(2, 1)]
    result_df = run(fill_hourly_series, stays, vitals, out_dir=tmp_path / "v2")
    selected_cols = [*KEY_COLS, "heart_rate", "nurse_alert", "oxygen_flow"]
    expected = [(1, 0, 60.0, 0, 0.0), (1, 1, 70.0, 1, 0.0), (1, 2, 70.0, 0, 0.0)]
    expected += [(2, 0, 60.0, 0, 0.0)]
    fill_counts_df = result_df.selectExpr(
        *selected_cols, "lactate", "size(filled_columns)"
    )
    assert_result_rows(
        fill_counts_df,
        [(*row, None, fill_count) for row, fill_count in zip(expected, (16, 6, 16, 6))],
    )
    written = run_sql(tmp_path / "v2", f"SELECT {', '.join(selected_cols)} FROM vitals")
    assert_same_rows(collect_rows(written), expected)


def test_feed_drift_distance_can_peak_just_below_a_feed_value(run):
    labs = [labs_row(1, 0, lactate=value) for value in (1.0, 2.0, 2.0, 3.0, math.inf)]
    feed = [message_row(1, "labs", 7, 0, lactate=3.0)] * 2 + [
        message_row(2, "vitals", 7, 0)
    ]
    result_df = run(drift.feed_drift, labs=labs, extra_tables={FEED: feed})
    expected = [("lactate", START_TIME.date(), 4, 1, 1.0, 0.75)]
    expected += [("heart_rate", START_TIME.date(), 0, 1, None, None)]
    assert_result_rows(
        result_df.filter("measure IN ('lactate', 'heart_rate')"), expected
    )
