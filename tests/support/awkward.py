"""Generators for a small synthetic cohort and feed that cover data quality edge cases.

One hot key accounts for a third of the rows. The data includes nulls, NaN, infinities, exact and
conflicting duplicates, values at and just outside every bound, hours near the 32-bit limits and
across timeline block boundaries, and strings that stress CSV quoting and escaping.
"""

import math
import random
from datetime import timedelta
from tests.support.tables import (
    correction_row,
    labs_row,
    message_row,
    patient,
    vitals_row,
)
from wardflow.schema import (
    CATEGORIES,
    HOUR_COL,
    LABS,
    OXYGEN_DEVICES,
    PATIENT_COL,
    SCORE_COL,
    TYPICAL_RANGES,
    VALID_RANGES,
    VITALS,
)

HOT_ID = 1
INT_MAX = 2**31 - 1

# Deliberately corrupted text.
EDGE_CASE_STRINGS = ["", " F", "ed", "none ", "Ｆ", "😀", 'say "no", twice']
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "a\rb", "\\", "#"]
EDGE_CASE_SCORES = [
    0.0,
    -0.0,
    1.0,
    0.5,
    0.3,
    0.7,
    0.9,
    math.nextafter(0.9, 0),
    math.nextafter(0.5, 0),
]


def _pick_edge_case_value(rng, column, dtype):
    if dtype == "string":
        return rng.choice([None, *EDGE_CASE_STRINGS])
    if dtype == "bigint":
        return rng.choice([None, 9000 + rng.randrange(14)])
    low, high = VALID_RANGES.get(column, (0, 1))
    boundary_values = [low - 1, low, high, high + 1]
    if dtype == "int":
        return rng.choice([None, None, INT_MAX, -INT_MAX - 1, 12, 13, *boundary_values])
    return rng.choice(
        [None, math.nan, math.inf, -math.inf, -0.0, *map(float, boundary_values)]
    )


def _corrupt_row(rng, table, row, rate):
    overrides = {
        c: _pick_edge_case_value(rng, c, dtype)
        for c, dtype in table.types.items()
        if rng.random() < rate
    }
    return row | overrides


def _generate_typical_values(rng, columns):
    return {name: round(rng.uniform(*TYPICAL_RANGES[name]), 1) for name in columns}


def _generate_vitals_row(rng, patient_id, hour):
    device = rng.choice(OXYGEN_DEVICES)
    flow = (
        0.0
        if device in ("none", "niv") or rng.random() < 0.1
        else float(rng.randint(1, 40))
    )
    values = _generate_typical_values(rng, VITALS.measures) | {
        "oxygen_device": device,
        "oxygen_flow": flow,
    }
    values |= {
        "mobility_score": rng.randint(0, 4),
        "nurse_alert": int(rng.random() < 0.3),
    }
    return vitals_row(patient_id, hour, **values)


def _generate_labs_row(rng, patient_id, hour):
    score = rng.choice([rng.choice(EDGE_CASE_SCORES), rng.random(), 0.75])
    return labs_row(
        patient_id,
        hour,
        **_generate_typical_values(rng, LABS.measures) | {SCORE_COL: score}
    )


def _generate_patient_row(rng, patient_id, los_hours, event_hour):
    return patient(
        patient_id,
        los_hours,
        event_hour,
        age=rng.randint(18, 90),
        gender=rng.choice(CATEGORIES["gender"]),
        comorbidity_index=rng.randint(0, 8),
        admission_type=rng.choice(CATEGORIES["admission_type"]),
        baseline_risk_score=rng.choice([0.5, round(rng.random(), 2)]),
    )


def _inject_delivery_faults(rng, table, row, rate):
    """Randomly drop, corrupt or duplicate the row, or add a conflicting version of it."""
    delivered_row = _corrupt_row(rng, table, row, rate)
    outcomes = [
        [],
        [delivered_row, delivered_row],
        [delivered_row, _corrupt_row(rng, table, row, 0.3)],
        [delivered_row],
    ]
    return rng.choices(outcomes, [rate, rate, rate, 1])[0]


def _generate_corrections(rng, vitals):
    keys = [(row[PATIENT_COL], row[HOUR_COL]) for row in rng.sample(vitals, 120)] + [
        (555, 0),
        (3, 71),
    ]
    keys = [key for key in keys if key[0] != HOT_ID]
    rows = [
        correction_row(-i, 0, "upsert", 0, 0) | row
        for i, row in enumerate(rng.sample(vitals, 30) + [vitals[-4]], start=1)
        if row[PATIENT_COL] != HOT_ID or row[HOUR_COL] == 4
    ]
    for correction_id in rng.sample(range(1, 5000), 200):
        change_type = rng.choices(["upsert", "delete", "UPSERT", None], [12, 6, 1, 1])[
            0
        ]
        key = rng.choice(keys)
        values = _corrupt_row(rng, VITALS, _generate_vitals_row(rng, *key), 0.05)
        rows += [
            correction_row(correction_id, rng.randrange(6), change_type, *key) | values
        ]
    return rows + rng.sample(rows, 20)


def _generate_feed(rng):
    hour = timedelta(hours=1)
    epsilon = timedelta(microseconds=1)
    delays = [
        0 * hour,
        6 * hour,
        6 * hour + epsilon,
        -epsilon,
        -24 * hour,
        30 * hour,
        3 * hour,
        hour / 7,
    ]
    clock_offsets = [0 * hour, epsilon, hour, hour + epsilon, -hour, hour / 3]
    events = []
    for patient_id in range(2, 22):
        admission_offset, los_hours = rng.randrange(30) * hour, rng.randint(3, 30)
        patient_events = [
            (kind, t) for t in range(los_hours) for kind in ("vitals", "labs")
        ]
        patient_events = rng.sample(
            patient_events, len(patient_events) * 4 // 5
        ) + rng.sample(patient_events, 3)
        for _ in range(rng.choice([0, 0, 1, 2])):
            patient_events.append(("deterioration", rng.randrange(-2, los_hours)))
        patient_events += [(rng.choice(["discharge", "Vitals", "selftest"]), los_hours)]
        events += [
            (kind, patient_id, t, admission_offset + t * hour)
            for kind, t in patient_events
        ]
    events += [("labs", 30, INT_MAX - t, hour) for t in (0, 12, 13)]
    for kind in rng.choices(["vitals", "labs"], [9, 1], k=len(events) // 2):
        events.append((kind, HOT_ID, rng.randrange(2), rng.randrange(50) * hour))

    rows = []
    for message_id, (kind, patient_id, t, observed_offset) in enumerate(
        rng.sample(events, len(events))
    ):
        observed_offset += rng.choices(clock_offsets, [8, 1, 1, 1, 1, 1])[0]
        delay = rng.choices(delays, [4, 4, 1, 1, 1, 1, 4, 8])[0]
        row = message_row(message_id, kind, patient_id, t, observed_offset, delay)
        row["vital_values"] = _corrupt_row(
            rng, VITALS, _generate_vitals_row(rng, patient_id, t), 0.05
        )
        row["lab_values"] = _corrupt_row(
            rng, LABS, _generate_labs_row(rng, patient_id, t), 0.05
        )
        if rng.random() < 0.08:
            row[
                rng.choice(
                    [PATIENT_COL, HOUR_COL, "observed_at", "vital_values", "lab_values"]
                )
            ] = None
        rows.append(row)
    return rows + rng.sample(rows, 100)
