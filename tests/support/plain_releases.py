"""Pure Python reference implementation of the release jobs, processing one folder at a time."""

import csv
import hashlib
import io
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cache

from tests.support.plain_rules import find_rule_violations
from tests.support.releases import MANIFEST, PATHS, is_covered, manifest_text
from tests.support.tables import read_table_rows
from wardflow.functions.csv_text import MISSING_MARKERS
from wardflow.schema import (
    COHORT_TYPES,
    HOUR_COL,
    LABEL_COL,
    LABS,
    PATIENT_COL,
    PATIENTS,
    VITALS,
)


@dataclass
class DataFile:
    state: str
    header: list = field(default_factory=list)
    rows: list = field(default_factory=list)
    bad_records: int = 0
    written: list = field(default_factory=list)


@cache
def read_folders(data_dir, table):
    folders = defaultdict(dict)
    for row in read_table_rows(data_dir, table):
        folders[row[table.key[0]]][row["path"]] = row["content"]
    return folders


def _parse_cell(cell, dtype):
    if cell in MISSING_MARKERS:
        return None
    if dtype == "string":
        return cell
    if not re.fullmatch(r"[-+.0-9eE]+", cell.strip(" ")) or not math.isfinite(
        float(cell)
    ):
        raise ValueError(cell)
    if dtype == "double":
        return float(cell)
    number = Decimal(cell)
    limit = 2 ** (31 if dtype == "int" else 63)
    if number != int(number) or not -limit <= number < limit:
        raise ValueError(cell)
    return int(number)


def load(files, table):
    if PATHS[table] not in files:
        return DataFile("absent")
    try:
        text = files[PATHS[table]].decode("utf-8-sig")
        header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    except ValueError:
        return DataFile("unreadable")
    if table.missing_from(header):
        return DataFile("missing_columns", header)
    data_file = DataFile("loaded", header)
    dtypes = dict.fromkeys(header, "string") | table.types
    for record in records:
        try:
            cells = dict(reversed(list(zip(header, record, strict=True))))
            data_file.rows.append(
                {name: _parse_cell(cell, dtypes[name]) for name, cell in cells.items()}
            )
            data_file.written.append(cells)
        except ValueError:
            data_file.bad_records += 1
    return data_file


def expected_validation_result(files, strict):
    """Return the first error (or None) and whether a warning preceded it."""
    data_files = [load(files, table) for table in PATHS]
    if any(file.state == "absent" for file in data_files):
        return "missing_file", False
    if any(file.state == "unreadable" or file.bad_records for file in data_files):
        return "unreadable", False
    violations = find_rule_violations(*(file.rows for file in data_files))
    violations |= {
        rule
        for rule, file in zip(("R01", "R17", "R33"), data_files)
        if file.state != "loaded"
    }
    error = min(violations if strict else violations - {"R30"}, default=None)
    return error, not strict and "R30" in violations and (
        error is None or error > "R30"
    )


def _resolve_extra_column_names(data_files):
    patient_extras, vitals_extras, labs_extras = (
        set(file.header) - set(table.columns) for table, file in zip(PATHS, data_files)
    )
    aliases = {
        (VITALS, name): name + "_x" * (name in labs_extras) for name in vitals_extras
    }
    aliases |= {
        (LABS, name): name + "_y" * (name in vitals_extras) for name in labs_extras
    }
    series_extras = set(aliases.values())
    aliases = {
        source: name + "_x" * (name in patient_extras)
        for source, name in aliases.items()
    }
    aliases |= {
        (PATIENTS, name): name + "_y" * (name in series_extras)
        for name in patient_extras
    }
    return aliases


def expected_panel_header(files):
    data_files = {table: load(files, table) for table in PATHS}
    aliases = _resolve_extra_column_names(data_files.values())
    return [
        aliases.get((table, name), name)
        for table in (VITALS, LABS, PATIENTS)
        for name in dict.fromkeys(data_files[table].header)
        if table is VITALS or name not in table.key
    ] + [LABEL_COL]


def expected_panel_rows(files):
    patients, vitals, labs = data_files = [load(files, table) for table in PATHS]
    if any(file.state != "loaded" or file.bad_records for file in data_files):
        return []
    aliases = _resolve_extra_column_names(data_files)
    labs_by_key = defaultdict(list)
    for row in labs.rows:
        if row[PATIENT_COL] is not None and row[HOUR_COL] is not None:
            labs_by_key[row[PATIENT_COL], row[HOUR_COL]].append(row)
    rows = []
    for vitals_row in vitals.rows:
        patient_rows = [
            row for row in patients.rows if row[PATIENT_COL] == vitals_row[PATIENT_COL]
        ] or [{}]
        for labs_row in labs_by_key[vitals_row[PATIENT_COL], vitals_row[HOUR_COL]]:
            for patient_row in patient_rows:
                row_by_table = {
                    PATIENTS: patient_row,
                    LABS: labs_row,
                    VITALS: vitals_row,
                }
                values = {
                    c: row.get(c)
                    for table, row in row_by_table.items()
                    for c in table.columns
                }
                event_hour = values["deterioration_hour"]
                label = (
                    event_hour is not None
                    and event_hour >= 0
                    and 0 < event_hour - vitals_row[HOUR_COL] <= 12
                )
                cells = (
                    (alias, row_by_table[table].get(name))
                    for (table, name), alias in aliases.items()
                )
                extras = sorted(
                    f"{alias}={cell}" for alias, cell in cells if cell is not None
                )
                rows.append(
                    (*(values[name] for name in COHORT_TYPES), int(label), extras)
                )
    return rows


def expected_checksum_code(files):
    if MANIFEST not in files:
        return 2
    return int(
        re.sub(rb"\r\n?", b"\n", files[MANIFEST]) != manifest_text(files).encode()
    )


def expected_file_statuses(files):
    if MANIFEST not in files:
        return []
    digests_by_path = defaultdict(
        list, {path: [] for path in files if is_covered(path)}
    )
    for line in filter(
        None, re.split(r"[\r\n]", files[MANIFEST].decode(errors="replace"))
    ):
        digests_by_path[line[66:] if re.match(r"[0-9a-f]{64}  .", line) else ""].append(
            line[:64]
        )

    def get_status(path, digests):
        if not path:
            return "malformed"
        if len(digests) != 1:
            return "repeated" if digests else "unlisted"
        if path not in files:
            return "missing"
        return (
            "ok" if hashlib.sha256(files[path]).hexdigest() == digests[0] else "changed"
        )

    return [
        (path, get_status(path, digests), len(digests))
        for path, digests in digests_by_path.items()
    ]


def expected_release_outcome(files, strict=False):
    if code := expected_checksum_code(files):
        return "checksum_failed", "no_manifest" if code == 2 else "mismatch", None, None
    if error := expected_validation_result(files, strict)[0]:
        return "validation_failed", error, None, None
    labels = [row[-2] for row in expected_panel_rows(files)]
    return "published", None, len(labels), sum(labels)
