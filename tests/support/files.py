"""Helpers for writing test files and inspecting job output without Spark."""

import csv
from pathlib import Path

# Some test fields exceed the csv module's default size limit.
csv.field_size_limit(10_000_000)


def read_csv_parts(directory):
    """Return the header and records of a directory's CSV part files, in filename order."""
    headers, records = set(), []
    for part_path in sorted(Path(directory).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_records = csv.reader(csv_file)
        headers.add(tuple(header))
        records += part_records
    (header,) = headers
    return list(header), records


def write_folder(root, files):
    for path, content in files.items():
        Path(root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, path).write_bytes(content)
    return str(root)


def snapshot_files(directory):
    """Return the bytes of every file under a directory, keyed by relative path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}
