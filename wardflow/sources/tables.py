"""Read Parquet or CSV input tables from a data directory, and write Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardflow.errors import MissingColumnsError, MissingInputError, WardflowError
from wardflow.functions.csv_text import is_present_sql
from wardflow.functions.values import sql_name
from wardflow.runtime import run_concurrently
from wardflow.schema import COHORT_TABLES, SERIES_TABLES, TableSchema
from wardflow.sources import paths
from wardflow.sources.csv_files import cast_error_sql, read_csv, parse_value_sql


class Cohort(NamedTuple):
    """The three tables that describe a set of hospital stays."""

    patients: DataFrame
    vitals: DataFrame
    labs: DataFrame

    def tables(self) -> Iterator[tuple[TableSchema, DataFrame]]:
        return zip(COHORT_TABLES, self)

    def series(self) -> Iterator[tuple[TableSchema, DataFrame]]:
        return zip(SERIES_TABLES, (self.vitals, self.labs))


def resolve_table_path(spark: SparkSession, data_dir: str, table: TableSchema) -> str:
    """Return a table's file or directory path, preferring ``<name>.parquet`` over CSV."""
    csv_names = (
        dict.fromkeys([table.csv_name, f"{table.name}.csv"]) if table.csv_name else ()
    )
    candidates = [f"{table.name}.parquet", *csv_names]
    for name in candidates:
        if paths.exists(spark, f"{data_dir}/{name}"):
            return f"{data_dir}/{name}"
    raise MissingInputError(
        f"missing input {table.name}: no {' or '.join(candidates)} in {data_dir}"
    )


def read_as_delivered(
    spark: SparkSession, data_dir: str, table: TableSchema
) -> DataFrame:
    """Read a table and conform it to its schema, allowing missing columns. Extras come last."""
    path = resolve_table_path(spark, data_dir, table)
    if path.endswith(".csv"):
        return conform_to_schema(read_csv(spark, path, table), table)
    return conform_to_schema(spark.read.parquet(paths.literal(path)), table)


def conform_to_schema(rows: DataFrame, table: TableSchema) -> DataFrame:
    """Reorder and cast columns to match the schema. An invalid or lossy cast fails the job."""
    source_types = dict(rows.dtypes)
    present_cols = [name for name in table.columns if name in source_types]
    return rows.selectExpr(
        *(
            f"{_strict_cast_sql(table, name, source_types[name])} AS {name}"
            for name in present_cols
        ),
        *(sql_name(name) for name in rows.columns if name not in present_cols),
    )


def _strict_cast_sql(table: TableSchema, col_name: str, source_type: str) -> str:
    target_type = table.types[col_name]
    if source_type == "string" and target_type in ("int", "bigint", "double"):
        value_expr = parse_value_sql(col_name, target_type)
        is_present = is_present_sql(col_name)
    elif source_type not in (target_type, "void") and target_type in ("int", "bigint"):
        integer_expr = f"try_cast({col_name} AS {target_type})"
        value_expr = f"if(try_cast({integer_expr} AS {source_type}) = {col_name}, {integer_expr}, NULL)"
        is_present = f"{col_name} IS NOT NULL AND NOT isnan(double({col_name}))"
    else:
        return f"CAST({col_name} AS {target_type})"
    error_expr = f"raise_error({cast_error_sql(table, col_name, col_name)})"
    return f"coalesce({value_expr}, CASE WHEN {is_present} THEN {error_expr} END)"


def read_table(
    spark: SparkSession, data_dir: str, table: TableSchema, keep_extras: bool = False
) -> DataFrame:
    """Read a table, raising if any required column is missing."""
    df = read_as_delivered(spark, data_dir, table)
    if missing_cols := table.missing_from(df.columns):
        raise MissingColumnsError(
            f"{table.name} lacks the columns {', '.join(missing_cols)}"
        )
    return (
        df if keep_extras or df.columns == table.columns else df.select(*table.columns)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *tables: TableSchema, keep_extras: bool = False
) -> list[DataFrame]:
    """Read several tables, listing their files and loading their schemas concurrently."""
    return run_concurrently(
        spark,
        [partial(read_table, spark, data_dir, table, keep_extras) for table in tables],
    )


def read_cohort(
    spark: SparkSession, data_dir: str, keep_extras: bool = False
) -> Cohort:
    return Cohort(
        *read_tables(spark, data_dir, *COHORT_TABLES, keep_extras=keep_extras)
    )


def validate_version_dir(spark: SparkSession, data_dir: str, version_dir: str) -> str:
    """Return ``version_dir``, or raise if it is ``data_dir``, to avoid overwriting the input."""
    if paths.to_uri(spark, version_dir) == paths.to_uri(spark, data_dir):
        raise WardflowError(
            f"a new version cannot be written over its own input in {data_dir}"
        )
    return version_dir


def write_table(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with Parquet partitioned by the ``folders`` columns, and read it back."""
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(
        paths.ensure_safe_to_overwrite(spark, path), partitionBy=list(folders) or None
    )
    return spark.read.schema(rows.schema).parquet(paths.literal(path))


def create_empty_df(spark: SparkSession, table: TableSchema) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items())
    )
