"""Batch jobs that checksum, verify, load, validate and publish release directories.

Each directory is a separate cohort. The ``data_dir`` of these jobs contains either a table with
one row per file, or the directories themselves; see :mod:`wardflow.sources.folders`.
"""
