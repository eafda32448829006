"""Convert a cohort between Parquet (for fast reads) and CSV (for data exchange)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wardflow.functions.csv_text import cast_cell_sql
from wardflow.functions.values import sql_name, sql_value, without_nan
from wardflow.operators.reshape import aggregate_report_rows, union_by_name
from wardflow.runtime import run_concurrently, resolve_output_dir
from wardflow.schema import TableSchema
from wardflow.sources.csv_files import write_csv
from wardflow.sources.tables import (
    Cohort,
    read_cohort,
    validate_version_dir,
    write_table,
)


def export_cohort_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the three tables to a data directory as CSV with headers, and verify the round trip.

    Returns each table's source and target row counts, and whether the contents match.
    """
    out_dir = validate_version_dir(
        spark, data_dir, resolve_output_dir(spark, out_dir, "csv-cohort")
    )
    cohort = read_cohort(spark, data_dir, keep_extras=True)
    run_concurrently(
        spark,
        [
            partial(write_csv, without_nan(df), f"{out_dir}/{table.csv_name}")
            for table, df in cohort.tables()
        ],
    )
    return reconcile(
        cohort, read_cohort(spark, out_dir, keep_extras=True), through_csv=True
    )


def import_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a source cohort as typed Parquet so that downstream jobs can skip CSV parsing.

    Returns each table's source and target row counts, and whether the contents match.
    """
    out_dir = validate_version_dir(
        spark, data_dir, resolve_output_dir(spark, out_dir, "parquet-cohort")
    )
    cohort = read_cohort(spark, data_dir, keep_extras=True)
    write_tasks = (
        partial(write_table, df, f"{out_dir}/{table.name}.parquet")
        for table, df in cohort.tables()
    )
    return reconcile(cohort, Cohort(*run_concurrently(spark, write_tasks)))


def reconcile(source: Cohort, target: Cohort, through_csv: bool = False) -> DataFrame:
    """Compare two cohorts by row counts and sums of row hashes, which avoids shuffling rows.

    All columns are compared, including extra ones. With ``through_csv``, extra columns are cast
    from strings back to their source types, and all missing-value representations compare equal.
    """

    def hash_rows(df: DataFrame, source_types: dict[str, str], sign: int) -> DataFrame:
        df = df.selectExpr(
            *(
                (
                    f"try_cast({sql_name(name)} AS {source_types[name]}) AS {sql_name(name)}"
                    if through_csv and name in source_types
                    else sql_name(name)
                )
                for name in sorted(df.columns)
            )
        )
        hash_args = []
        for name, dtype in df.dtypes:
            value_sql = (
                f"string({sql_name(name)})" if "map<" in dtype else sql_name(name)
            )
            value_sql = (
                cast_cell_sql(value_sql, dtype)
                if through_csv and dtype == "string"
                else value_sql
            )
            # xxhash64 skips nulls, so include a null indicator for each column.
            hash_args += [sql_value(name), value_sql, f"{value_sql} IS NULL"]
        row_hash = expr(f"xxhash64({', '.join(hash_args)})").cast("decimal(28, 0)")
        df = without_nan(df) if through_csv else df
        return df.select(lit(sign).alias("sign"), row_hash.alias("row_hash"))

    def compare_table(
        table: TableSchema, source_df: DataFrame, target_df: DataFrame
    ) -> DataFrame:
        report_exprs = {
            "table_name": sql_value(table.name),
            "source_rows": "count_if(sign > 0)",
            "copied_rows": "count_if(sign < 0)",
            "same_content": "coalesce(sum(sign * row_hash), 0) = 0",
        }
        source_types = dict(source_df.dtypes)
        return aggregate_report_rows(
            union_by_name(
                [
                    hash_rows(source_df, source_types, 1),
                    hash_rows(target_df, source_types, -1),
                ]
            ),
            [report_exprs],
        )

    return union_by_name(
        compare_table(table, source_df, target_df)
        for (table, source_df), target_df in zip(source.tables(), target)
    )
