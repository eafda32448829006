"""Table schemas, column names and value constraints for a cohort."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

PATIENT_COL = "patient_id"
HOUR_COL = "hour_from_admission"
KEY_COLS = (PATIENT_COL, HOUR_COL)
SCORE_COL = "sepsis_risk_score"
EVENT_COL = "deterioration_event"
EARLY_EVENT_COL = "deterioration_within_12h_from_admission"
LABEL_COL = "deterioration_next_12h"

HORIZON_HOURS = 12
LAST_HOUR = 71


@dataclass(frozen=True, eq=False)
class TableSchema:
    """A table's name, required columns with their Spark types, and primary key."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    csv_name: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.types if name not in self.key]

    @property
    def measures(self) -> list[str]:
        """The columns that hold continuous measurements."""
        return [name for name, dtype in self.types.items() if dtype == "double"]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def values_struct(self) -> str:
        """The struct type string for the non-key columns."""
        return (
            "struct<"
            + ",".join(f"{name}:{self.types[name]}" for name in self.values)
            + ">"
        )

    def missing_from(self, column_names: Iterable[str]) -> list[str]:
        """Return the required columns missing from ``column_names`` (case-sensitive)."""
        return sorted(set(self.types) - set(column_names))


PATIENTS = TableSchema(
    "patients",
    {
        PATIENT_COL: "bigint",
        "age": "int",
        "gender": "string",
        "comorbidity_index": "int",
        "admission_type": "string",
        "baseline_risk_score": "double",
        "los_hours": "int",
        EVENT_COL: "int",
        EARLY_EVENT_COL: "int",
        "deterioration_hour": "int",
    },
    key=(PATIENT_COL,),
    csv_name="patients.csv",
)

VITALS = TableSchema(
    "vitals",
    {
        PATIENT_COL: "bigint",
        HOUR_COL: "int",
        "heart_rate": "double",
        "respiratory_rate": "double",
        "spo2_pct": "double",
        "temperature_c": "double",
        "systolic_bp": "double",
        "diastolic_bp": "double",
        "oxygen_device": "string",
        "oxygen_flow": "double",
        "mobility_score": "int",
        "nurse_alert": "int",
    },
    key=KEY_COLS,
    csv_name="vitals_timeseries.csv",
)

LABS = TableSchema(
    "labs",
    {
        PATIENT_COL: "bigint",
        HOUR_COL: "int",
        "wbc_count": "double",
        "lactate": "double",
        "creatinine": "double",
        "crp_level": "double",
        "hemoglobin": "double",
        SCORE_COL: "double",
    },
    key=KEY_COLS,
    csv_name="labs_timeseries.csv",
)

SERIES_TABLES = (VITALS, LABS)
COHORT_TABLES = (PATIENTS, VITALS, LABS)
COHORT_TYPES = {**VITALS.types, **LABS.types, **PATIENTS.types}

# To avoid leakage, features exclude identifiers and values known only after a stay has ended.
ADMISSION_FEATURES = ("age", "gender", "comorbidity_index", "admission_type")
FEATURES = (HOUR_COL, *VITALS.values, *LABS.values, *ADMISSION_FEATURES)

PANEL = TableSchema("hourly_panel", {**COHORT_TYPES, LABEL_COL: "int"}, key=KEY_COLS)
ML_READY = TableSchema(
    "ml_ready", {name: PANEL.types[name] for name in (*FEATURES, LABEL_COL)}
)

CONSCIOUSNESS = TableSchema(
    "consciousness_checks",
    {PATIENT_COL: "bigint", HOUR_COL: "int", "consciousness": "string"},
    key=KEY_COLS,
)

CORRECTIONS = TableSchema(
    "vitals_corrections",
    {
        "correction_id": "bigint",
        "issued_at": "timestamp",
        "change_type": "string",
        **VITALS.types,
        "reason": "string",
    },
    key=("correction_id",),
)

FEED = TableSchema(
    "bedside_feed",
    {
        "message_id": "bigint",
        PATIENT_COL: "bigint",
        HOUR_COL: "int",
        "kind": "string",
        "observed_at": "timestamp",
        "received_at": "timestamp",
        "vital_values": VITALS.values_struct,
        "lab_values": LABS.values_struct,
    },
    key=("message_id",),
)

RELEASE_COL = "release_id"
DRAFT_COL = "draft_id"
RELEASE_FILES = TableSchema(
    "release_files",
    {RELEASE_COL: "bigint", "path": "string", "content": "binary"},
    (RELEASE_COL, "path"),
)
DRAFT_FILES = TableSchema(
    "draft_files",
    {DRAFT_COL: "bigint", "path": "string", "content": "binary"},
    (DRAFT_COL, "path"),
)

# Oxygen devices in increasing order of support.
OXYGEN_DEVICES = ("none", "nasal", "mask", "hfnc", "niv")
SUPPORT_DEVICES = OXYGEN_DEVICES[1:]

# Allowed values for each categorical column.
CATEGORIES = {
    "gender": ("M", "F"),
    "admission_type": ("ED", "Elective", "Transfer"),
    "oxygen_device": OXYGEN_DEVICES,
}

# Inclusive bounds outside which a value is invalid.
VALID_RANGES = {
    "age": (18, 90),
    "comorbidity_index": (0, 8),
    "baseline_risk_score": (0, 1),
    "los_hours": (12, 72),
    HOUR_COL: (0, LAST_HOUR),
    "heart_rate": (20, 250),
    "respiratory_rate": (4, 80),
    "spo2_pct": (0, 100),
    "temperature_c": (30, 45),
    "systolic_bp": (40, 250),
    "diastolic_bp": (20, 200),
    "mobility_score": (0, 4),
    "wbc_count": (0, 100),
    "lactate": (0, 50),
    "creatinine": (0, 50),
    "crp_level": (0, 1000),
    "hemoglobin": (0, 30),
    SCORE_COL: (0, 1),
}

# Inclusive bounds outside which a measurement is an outlier, though it may still be valid.
TYPICAL_RANGES = {
    "baseline_risk_score": (0.03, 0.98),
    "heart_rate": (40, 180),
    "respiratory_rate": (8, 45),
    "spo2_pct": (70, 100),
    "temperature_c": (35.2, 40.5),
    "systolic_bp": (70, 185),
    "diastolic_bp": (40, 110),
    "oxygen_flow": (0, 60),
    "wbc_count": (2, 30),
    "lactate": (0.5, 8),
    "creatinine": (0.4, 4.5),
    "crp_level": (0, 250),
    "hemoglobin": (7, 17),
    SCORE_COL: (0.02, 1),
}
