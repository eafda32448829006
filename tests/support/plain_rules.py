"""Pure Python reference implementation of the validation rules, applied to lists of rows."""

import math
from collections import defaultdict

from wardflow.schema import (
    CATEGORIES,
    EARLY_EVENT_COL,
    EVENT_COL,
    HOUR_COL,
    LABS,
    PATIENT_COL,
    VALID_RANGES,
    VITALS,
)


def _is_invalid(column, value):
    if column in VALID_RANGES:
        low, high = VALID_RANGES[column]
        return value is not None and (value < low or value > high)
    return value not in CATEGORIES.get(column, (0, 1))


def _check_columns(row, first_rule, columns):
    return {
        rule: _is_invalid(name, row[name])
        for rule, name in enumerate(columns, first_rule)
    }


def _check_patient_row(row):
    columns = [
        "age",
        "gender",
        "comorbidity_index",
        "admission_type",
        "baseline_risk_score",
    ]
    outcome = (
        row[name]
        for name in (EVENT_COL, EARLY_EVENT_COL, "deterioration_hour", "los_hours")
    )
    event, early_event, event_hour, los_hours = (
        math.nan if value is None else value for value in outcome
    )
    return _check_columns(
        row, 3, [*columns, "los_hours", EVENT_COL, EARLY_EVENT_COL]
    ) | {
        11: event != 1 and event_hour != -1,
        12: event == 1 and not event_hour >= 0,
        13: event == 1 and not event_hour < los_hours,
        14: early_event == 1 and event != 1,
        15: early_event == 1 and not 0 <= event_hour <= 12,
        16: event == 1 and 0 <= event_hour <= 12 and early_event != 1,
    }


def _check_vitals_row(row):
    flow = math.nan if row["oxygen_flow"] is None else row["oxygen_flow"]
    on_room_air = row["oxygen_device"] == "none"
    return (
        _check_columns(row, 20, VITALS.columns[1:9])
        | {
            28: not flow >= 0,
            29: on_room_air and flow != 0,
            30: not on_room_air and flow <= 0,
        }
        | _check_columns(row, 31, ["mobility_score", "nurse_alert"])
    )


def _check_series(patients, series, rules):
    hours_by_patient = defaultdict(list)
    for row in series:
        hours_by_patient[row[PATIENT_COL]].append(row[HOUR_COL])
    has_duplicates = any(
        len(set(hours)) < len(hours) for hours in hours_by_patient.values()
    )
    hours_by_patient.pop(None, None)
    patient_ids = {row[PATIENT_COL] for row in patients} - {None}
    non_null_hours = {
        pid: [hour for hour in hours if hour is not None]
        for pid, hours in hours_by_patient.items()
    }
    stay_lengths = [
        (row[PATIENT_COL], row["los_hours"])
        for row in patients
        if row[PATIENT_COL] in hours_by_patient
    ]
    violation_flags = (
        has_duplicates,
        not set(hours_by_patient) <= patient_ids,
        set(hours_by_patient) != patient_ids,
        any(len(hours_by_patient[pid]) != los_hours for pid, los_hours in stay_lengths),
        any(min(hours, default=None) != 0 for hours in non_null_hours.values()),
        any(
            max(non_null_hours[pid], default=math.nan) + 1 != los_hours
            for pid, los_hours in stay_lengths
        ),
    )
    return dict(zip(rules, violation_flags))


def find_row_violations(table, row):
    """Return the IDs of the row-level rules that the row violates."""
    if table is LABS:
        checks = _check_columns(row, 36, LABS.columns[1:])
    else:
        checks = _check_vitals_row(row) if table is VITALS else _check_patient_row(row)
    return {f"R{rule:02d}" for rule, is_violated in checks.items() if is_violated}


def find_rule_violations(patients, vitals, labs):
    """Return the IDs of all violated rules, excluding the required-column checks."""
    keys = [
        {(row[PATIENT_COL], row[HOUR_COL]) for row in series}
        for series in (vitals, labs)
    ]
    checks = [
        {
            2: len({row[PATIENT_COL] for row in patients}) < len(patients),
            43: keys[0] != keys[1],
        },
        *map(_check_patient_row, patients),
        *map(_check_vitals_row, vitals),
        *(_check_columns(row, 36, LABS.columns[1:]) for row in labs),
        _check_series(patients, vitals, (18, 19, 44, 46, 48, 49)),
        _check_series(patients, labs, (34, 35, 45, 47, 50, 51)),
    ]
    return {
        f"R{rule:02d}"
        for results in checks
        for rule, is_violated in results.items()
        if is_violated
    }
