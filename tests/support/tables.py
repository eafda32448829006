"""Build valid rows with per-test overrides and write them to a data directory.

All patients and readings are synthetic.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardflow.schema import (
    EARLY_EVENT_COL,
    EVENT_COL,
    HOUR_COL,
    LABS,
    PATIENT_COL,
    PATIENTS,
    VITALS,
)

START_TIME = datetime(2025, 3, 9, tzinfo=UTC)
DEFAULT_DELAY = timedelta(minutes=5)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    series.values_struct: pa.struct(
        {n: _ARROW_TYPES[series.types[n]] for n in series.values}
    )
    for series in (VITALS, LABS)
}


def make_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_parquet(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path, row_group_size=400)


def write_tables(data_dir, rows_by_table):
    for table, rows in rows_by_table.items():
        write_parquet(Path(data_dir, f"{table.name}.parquet"), table, rows)
    return str(data_dir)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def patient(patient_id, los_hours=12, event_hour=-1, **changes):
    return {
        PATIENT_COL: patient_id,
        "age": 60,
        "gender": "F",
        "comorbidity_index": 2,
        "admission_type": "ED",
        "baseline_risk_score": 0.25,
        "los_hours": los_hours,
        EVENT_COL: int(event_hour >= 0),
        EARLY_EVENT_COL: int(0 <= event_hour <= 12),
        "deterioration_hour": event_hour,
    } | changes


def vitals_row(patient_id, hour, **changes):
    defaults = (80.0, 16.0, 97.0, 36.8, 120.0, 75.0, "none", 0.0, 3, 0)
    return (
        {PATIENT_COL: patient_id, HOUR_COL: hour}
        | dict(zip(VITALS.values, defaults))
        | changes
    )


def labs_row(patient_id, hour, **changes):
    defaults = (7.5, 1.1, 0.9, 12.0, 13.5, 0.1)
    return (
        {PATIENT_COL: patient_id, HOUR_COL: hour}
        | dict(zip(LABS.values, defaults))
        | changes
    )


def make_valid_cohort(*patients):
    """Build a cohort with complete, normal hourly vitals and labs for each patient row."""
    keys = [
        (row[PATIENT_COL], hour) for row in patients for hour in range(row["los_hours"])
    ]
    return {
        PATIENTS: list(patients),
        VITALS: [vitals_row(*key) for key in keys],
        LABS: [labs_row(*key) for key in keys],
    }


def correction_row(correction_id, minute, change_type, patient_id, hour, **changes):
    issued_at = START_TIME + timedelta(minutes=minute)
    metadata = {
        "correction_id": correction_id,
        "issued_at": issued_at,
        "change_type": change_type,
    }
    return metadata | vitals_row(patient_id, hour, **changes)


def message_row(
    message_id,
    kind,
    patient_id,
    hour,
    observed_offset=None,
    delay=DEFAULT_DELAY,
    **values,
):
    """Build a feed message observed ``observed_offset`` (default ``hour`` hours) after ``START_TIME``."""
    observed_at = START_TIME + (
        timedelta(hours=hour) if observed_offset is None else observed_offset
    )
    return {
        "message_id": message_id,
        PATIENT_COL: patient_id,
        HOUR_COL: hour,
        "kind": kind,
        "observed_at": observed_at,
        "received_at": observed_at + delay,
        "vital_values": (
            vitals_row(patient_id, hour, **values) if kind == "vitals" else None
        ),
        "lab_values": labs_row(patient_id, hour, **values) if kind == "labs" else None,
    }
