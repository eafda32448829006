"""Synthetic release folders for tests, many of them intentionally corrupted."""

import csv
import hashlib
import io
import re

from tests.support.tables import patient, make_valid_cohort
from wardflow.schema import (
    DRAFT_COL,
    HOUR_COL,
    LABS,
    PATIENT_COL,
    PATIENTS,
    RELEASE_COL,
    VITALS,
)

MANIFEST = "checksums.sha256"
PATHS = {table: f"data/{table.csv_name}" for table in (PATIENTS, VITALS, LABS)}

OTHER_FILES = {
    "data/Wards.csv": b"ward\n",
    "data/rota.csv": b"a\n",
    "data/Rota.csv": b"b\n",
    "data/_staging.csv": b"",
    "data/.csv": b"\xff\x00",
    "data/Überblick.csv": b"x",
    "data/écarts.csv": b"x",
    "data/İl.csv": b"x",
    "data/iz.csv": b"x",
    "data/😀.csv": b"x",
    "data/Ｚ.csv": b"x",
    "data/night shift [2] 50%.csv": b"x",
    "data/EXPORT.CSV": b"not covered",
    "data/beds.csv.gz": b"not covered",
    "data/archive/patients.csv": b"not covered",
    "docs/data_dictionary.md": b"not covered",
}

NUMBER_SPELLINGS = [
    *(
        "3",
        "3.0",
        " 3 ",
        "+3",
        "3.",
        "03",
        ".3e1",
        "30E-1",
        "-0",
        "0e999999999",
        "2.5",
        "1e-30",
    ),
    *(
        "3.0000000000000000000000001",
        "1e-999999999",
        "1e999",
        "2147483648",
        "9007199254740993.0",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "inf",
        "Infinity",
        "3d",
        "0x3",
        "1_0",
        "３",
    ),
    *(
        "3,5",
        "\t3",
        "3\n",
        " ",
        " NA",
        "na",
        "NA",
        "#N/A N/A",
        "-1.#IND",
        "e3",
        "-",
        ".",
    ),
]


def is_covered(path):
    return path == "data_dictionary.md" or bool(re.fullmatch(r"data/[^/]*\.csv", path))


def manifest_lines(files):
    covered_paths = sorted(
        filter(is_covered, files), key=lambda path: (path.lower(), path)
    )
    return [
        f"{hashlib.sha256(files[path]).hexdigest()}  {path}" for path in covered_paths
    ]


def manifest_text(files):
    return "\n".join(manifest_lines(files)) + "\n"


def signed(files):
    return files | {MANIFEST: manifest_text(files).encode()}


def to_csv(rows, columns, **dialect):
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | dialect)
    writer.writerows([columns, *([row.get(name) for name in columns] for row in rows)])
    return buffer.getvalue().encode()


def make_cohort_files(cohort, **dialect):
    files = {"data_dictionary.md": b"# Columns\n"}
    for table, rows in cohort.items():
        columns = (
            list(dict.fromkeys(name for row in rows for name in row)) or table.columns
        )
        files[PATHS[table]] = to_csv(rows, columns, **dialect)
    return files


def make_two_stay_cohort():
    return make_valid_cohort(patient(1, 14, event_hour=13), patient(2))


def make_edited_files(*edits):
    """Build the files for :func:`make_two_stay_cohort` with (table, row index, changes) edits applied."""
    cohort = make_two_stay_cohort()
    for table, row_index, changes in edits:
        cohort[table][row_index] |= changes
    return make_cohort_files(cohort)


def make_file_rows(id_column, folders):
    return [
        {id_column: folder_id, "path": path, "content": content}
        for folder_id, files in folders.items()
        for path, content in files.items()
    ]


def _generate_csv_variants():
    cohort = make_two_stay_cohort()
    base_files = make_edited_files()
    vitals_path = PATHS[VITALS]
    labs_path = PATHS[LABS]
    warning_edit = (VITALS, 0, {"oxygen_device": "mask"})
    without_lactate = to_csv(
        cohort[LABS], [name for name in LABS.columns if name != "lactate"]
    )
    yield base_files | OTHER_FILES
    yield make_cohort_files(cohort, lineterminator="\r\n", quoting=csv.QUOTE_ALL)
    yield make_cohort_files(dict.fromkeys(cohort, []))
    yield base_files | {vitals_path: to_csv(cohort[VITALS][::-1], VITALS.columns[::-1])}
    yield base_files | {
        vitals_path: b"\xef\xbb\xbf\n\r\n"
        + base_files[vitals_path].replace(b"\n", b"\n\n").rstrip()
    }
    yield base_files | {labs_path: base_files[labs_path].replace(b"\n", b",lactate\n")}
    yield base_files | {labs_path: base_files[labs_path].replace(b"\n", b",,x,x\n")}
    for content in (
        b"",
        b"\n\r\n",
        b"\xef\xbb\xbf",
        b'""',
        b" ",
        base_files[labs_path] + b"\xc3",
    ):
        yield base_files | {labs_path: content}
    for encoding in ("utf-16", "utf-16-le"):
        yield base_files | {labs_path: base_files[labs_path].decode().encode(encoding)}
    for suffix in (b"1,2\n", b'""\n', b" \n", b"1,2,3,4,5,6,7,8,9", b",,,,,,,\n"):
        yield base_files | {labs_path: base_files[labs_path] + suffix}
    yield base_files | {
        vitals_path: base_files[vitals_path].replace(b"spo2_pct", b"SpO2_pct")
    }
    yield base_files | {
        PATHS[PATIENTS]: base_files[PATHS[PATIENTS]].replace(b",age", b", age")
    }
    yield {
        path: content for path, content in base_files.items() if path != labs_path
    } | {vitals_path: b""}
    yield {"NOTES.md": b"nothing else"}
    yield make_edited_files(warning_edit)
    yield make_edited_files(warning_edit) | {labs_path: without_lactate}
    yield make_edited_files(warning_edit, (PATIENTS, 0, {"age": 17})) | {
        labs_path: without_lactate
    }
    yield make_edited_files(warning_edit, (VITALS, 1, {"mobility_score": 5}))
    yield make_edited_files(warning_edit, (VITALS, 1, {"oxygen_flow": 2}))
    yield make_edited_files((VITALS, 1, {HOUR_COL: 0}))
    yield make_edited_files(
        (LABS, 1, {PATIENT_COL: 9}), (VITALS, 1, {PATIENT_COL: 9, "note": "orphan"})
    )
    yield make_edited_files((LABS, 1, {HOUR_COL: 40}))
    yield make_edited_files((LABS, 1, {HOUR_COL: None}), (VITALS, 1, {HOUR_COL: None}))
    yield make_edited_files((PATIENTS, 1, {PATIENT_COL: 1}))
    yield make_edited_files((PATIENTS, 1, {"los_hours": 13}))
    yield make_edited_files(
        (VITALS, 0, {"origin": 'a "quoted", note\r\nover\ntwo lines \\'}),
        (VITALS, 0, {"ward": " A ", "age": "?"}),
        (VITALS, 1, {"origin": "NA", "ward": "é\r"}),
        (LABS, 0, {"origin": None, "bench": "B"}),
        (PATIENTS, 0, {"ward": "C", "origin": "D", "origin_x": "E", "bench": "😀"}),
    )
    yield make_edited_files((VITALS, 0, {"note": '",\r\n' * 30_000}))
    yield make_edited_files((PATIENTS, 0, {f"extra {i}": "a,b" for i in range(3000)}))
    for literal in NUMBER_SPELLINGS:
        yield make_edited_files((PATIENTS, 0, {"comorbidity_index": literal}))
        yield make_edited_files((LABS, 0, {"lactate": literal}))
        yield make_edited_files(
            (LABS, 0, {PATIENT_COL: literal}), (VITALS, 0, {PATIENT_COL: literal})
        )


def _generate_manifest_variants():
    files = make_edited_files() | {"data/_empty.csv": b"", "NOTES.md": b"notes"}
    valid_manifest = signed(files)[MANIFEST]
    lines = valid_manifest.splitlines(keepends=True)
    notes_entry = hashlib.sha256(b"notes").hexdigest().encode() + b"  NOTES.md\n"
    yield files
    for manifest in (
        *(
            valid_manifest.replace(b"\n", line_ending)
            for line_ending in (b"\r\n", b"\r", b"\n\n", b" \n")
        ),
        *(
            valid_manifest + suffix
            for suffix in (
                b"\n",
                lines[-1],
                notes_entry,
                b"\xff\n",
                b"0" * 64 + b"  \xff\n",
            )
        ),
        *(
            b"",
            b"\n",
            valid_manifest[:-1],
            valid_manifest.upper(),
            b"\xef\xbb\xbf" + valid_manifest,
            valid_manifest.replace(b"  ", b" *"),
        ),
        b"".join(lines[::-1]),
        b"".join(lines[1:]),
    ):
        yield files | {MANIFEST: manifest}
    yield signed(files) | {"data_dictionary.md": b"changed"}
    yield signed(files) | {"data/new.csv": b"added"}
    yield signed(files) | {"NOTES.md": b"changed, but not covered"}
    yield {
        path: content
        for path, content in signed(files).items()
        if path != "data/_empty.csv"
    }
    yield from ({MANIFEST: manifest} for manifest in (b"", b"\n", b"\r\n", b"\n\n"))


def make_edge_case_releases():
    folders = [*map(signed, _generate_csv_variants()), *_generate_manifest_variants()]
    return make_file_rows(RELEASE_COL, dict(enumerate(folders, start=-1)))


def make_edge_case_drafts():
    return make_file_rows(
        DRAFT_COL,
        {
            1: make_edited_files() | OTHER_FILES,
            2: make_edited_files(),
            2**40: {"NOTES.md": b"only"},
        },
    )
