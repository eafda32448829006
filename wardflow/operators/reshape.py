"""Helpers for unioning DataFrames and reshaping wide aggregates into long-format reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline
from pyspark.sql.types import StructType

from wardflow.functions.values import sql_array


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as fitted coefficients.

    The rows are transferred through Arrow, so reading them does not start a Python worker.
    """
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=schema.names), schema
    )


def expand_by_parameters(
    df: DataFrame, **params: Iterable[str | int | float]
) -> DataFrame:
    """Replicate each row for every combination of parameter values, such as thresholds."""
    for name, values in params.items():
        df = df.withColumn(name, expr(f"explode({sql_array(values)})"))
    return df


def build_parameter_grid(
    spark: SparkSession, **params: Iterable[str | int | float]
) -> DataFrame:
    """Build all parameter combinations. Left join results to this grid to keep empty groups."""
    return expand_by_parameters(spark.range(1, numPartitions=1), **params).drop("id")


def struct_array_sql(struct_specs: Iterable[Mapping[str, str]]) -> str:
    """Build SQL for an array of structs. Each spec maps field names to SQL expressions."""
    structs = (
        ", ".join(f"{sql} AS {name}" for name, sql in spec.items())
        for spec in struct_specs
    )
    return "array(" + ", ".join(f"struct({fields})" for fields in structs) + ")"


def aggregate_report_rows(
    df: DataFrame,
    row_specs: Iterable[Mapping[str, str]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute a report in a single aggregation, returning one row per group and row spec.

    Each spec maps output columns to SQL aggregate expressions. Input rows are scanned once and
    never replicated, regardless of the number of specs. Without grouping columns, every spec
    produces a row even if the input is empty.
    """
    wide_df = df.groupBy(*group_cols).agg(
        expr(struct_array_sql(row_specs)).alias("_lines")
    )
    return wide_df.select(*group_cols, inline("_lines"))
