"""Hadoop FileSystem helpers that resolve paths the same way as Spark's readers."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardflow.errors import WardflowError

# Matches Spark output: part files, partition directories, marker files and model artifacts.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*,metadata,stages}"


class FileEntry(NamedTuple):
    path: str
    size: int
    modified_ms: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI for ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_entries(spark: SparkSession, base_dir: str, pattern: str) -> list[FileEntry]:
    """Return the entries under ``base_dir`` that match a glob pattern, sorted by path."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{literal(base_dir)}/{pattern}")
    return sorted(map(_to_file_entry, fs.globStatus(glob_path) or []))


def list_data_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """Recursively list the files at or under ``path``, skipping those Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    data_files = []
    for status in fs.listStatus(hadoop_path):
        if not status.getPath().getName().startswith(("_", ".")):
            entry = _to_file_entry(status)
            data_files += (
                list_data_files(spark, entry.path) if status.isDirectory() else [entry]
            )
    return data_files


def _to_file_entry(status) -> FileEntry:
    return FileEntry(
        status.getPath().toString(), status.getLen(), status.getModificationTime()
    )


def ensure_safe_to_overwrite(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise if it contains anything other than previous Spark output."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        _, glob_path = _resolve_hadoop_path(
            spark, f"{literal(path)}/{_SPARK_OUTPUT_GLOB}"
        )
        if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(glob_path) or []):
            raise WardflowError(
                f"{path} is not the output of an earlier run; it is left as it is"
            )
    return str(path)


def make_directory(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def move(spark: SparkSession, path: str, target_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target_path)[1]):
        raise WardflowError(f"{path} could not be moved to {target_path}")
