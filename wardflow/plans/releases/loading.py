"""Load release CSV files into typed tables, and report file states and record counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, sort_array

from wardflow.functions.values import sql_value
from wardflow.operators.reshape import aggregate_report_rows, union_by_name
from wardflow.runtime import run_concurrently, resolve_output_dir
from wardflow.schema import COHORT_TABLES, RELEASE_COL, RELEASE_FILES, TableSchema
from wardflow.sources.folders import open_folders
from wardflow.sources.release_csv import (
    good_records,
    is_good_record,
    parse_records,
    read_headers,
    store_records,
)
from wardflow.sources.stored import KeyedTable

QUARANTINE = TableSchema(
    "quarantine",
    {"path": "string", "record_no": "bigint", "reason": "string", "record": "string"},
)


def get_release_table(
    spark: SparkSession, out_dir: str, table: TableSchema
) -> KeyedTable:
    """Return a table keyed by release, so each release can be read or replaced independently.

    Releases share files, since partitioning by release would create millions of small files. Rows
    are sorted by release, so a filter on ``release_id`` can skip data using Parquet statistics.
    """
    return KeyedTable(
        spark,
        f"{out_dir}/{table.name}",
        f"{RELEASE_COL} bigint, {table.ddl}",
        [RELEASE_COL],
    )


def replace_releases(stored: KeyedTable, releases: DataFrame, rows: DataFrame) -> None:
    """Overwrite the data for ``releases`` with ``rows``, clearing releases with no new rows."""
    stored.upsert(
        stored.next_batch(), rows.sortWithinPartitions(RELEASE_COL), cleared=releases
    )


def release_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing each data file's missing required and extra columns."""
    return read_headers(open_folders(spark, data_dir, RELEASE_FILES)).select(
        RELEASE_COL,
        "path",
        sort_array("missing_names").alias("missing_columns"),
        sort_array("extra_names").alias("extra_columns"),
        (size("missing_names") == 0).alias("passed"),
    )


def load_release_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all releases into three typed tables, routing malformed records to ``quarantine``.

    A record is malformed if it has the wrong number of fields or a cell cannot be cast to its
    column's type; data quality rules are not applied. Reloading a release replaces its rows.
    Returns each data file's state and counts.
    """
    out_dir = resolve_output_dir(spark, out_dir, "releases")
    source = open_folders(spark, data_dir, RELEASE_FILES)
    release_ids = source.listing().select(RELEASE_COL).distinct()
    records = store_records(parse_records(source))

    malformed_records = records.filter("problem IS NOT NULL").withColumnRenamed(
        "problem", "reason"
    )
    outputs = dict(good_records(records).tables())
    outputs[QUARANTINE] = malformed_records.select(RELEASE_COL, *QUARANTINE.columns)
    run_concurrently(
        spark,
        [
            partial(
                replace_releases,
                get_release_table(spark, out_dir, table),
                release_ids,
                df,
            )
            for table, df in outputs.items()
        ],
    )

    def build_summary_exprs(table: TableSchema) -> dict[str, str]:
        table_filter = f"table_name = '{table.name}'"
        null_count_sql = " + ".join(f"int({name} IS NULL)" for name in table.columns)
        state_clauses = (
            f"WHEN bool_or({table_filter} AND file_state = '{state}') THEN '{state}'"
            for state in ("unreadable", "missing_columns", "loaded")
        )
        return {
            "table_name": sql_value(table.name),
            "file_state": f"CASE {' '.join(state_clauses)} ELSE 'absent' END",
            "good_records": f"count_if({table_filter} AND is_good)",
            "bad_records": f"count_if({table_filter} AND problem IS NOT NULL)",
            "null_cells": f"sum(if({table_filter} AND is_good, {null_count_sql}, 0))",
        }

    report_input = union_by_name(
        [records.withColumn("is_good", is_good_record()), release_ids]
    )
    return aggregate_report_rows(
        report_input, map(build_summary_exprs, COHORT_TABLES), [RELEASE_COL]
    )
