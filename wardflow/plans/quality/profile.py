"""Column-level profiling of missing values and outliers that the validation rules do not catch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from wardflow.functions.values import sql_value, without_nan
from wardflow.operators.reshape import aggregate_report_rows, union_by_name
from wardflow.schema import TYPICAL_RANGES, TableSchema
from wardflow.sources.tables import read_cohort


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, NaN and empty string values in each column. A cohort should have none."""

    def build_completeness_exprs(table: TableSchema, name: str) -> dict[str, str]:
        value_sql = f"nullif({name}, '')" if table.types[name] == "string" else name
        return {
            "table_name": sql_value(table.name),
            "column_name": sql_value(name),
            "row_count": "count(*)",
            "missing_count": f"count(*) - count({value_sql})",
        }

    counts_df = union_by_name(
        aggregate_report_rows(
            without_nan(df),
            (build_completeness_exprs(table, name) for name in table.columns),
        )
        for table, df in read_cohort(spark, data_dir).tables()
    )
    return counts_df.withColumns(
        {
            "missing_share": try_divide("missing_count", "row_count"),
            "complete": col("missing_count") == 0,
        }
    )


def column_profile(
    spark: SparkSession,
    data_dir: str,
    ranges: Mapping[str, tuple[float, float]] = TYPICAL_RANGES,
) -> DataFrame:
    """Compute each measure's min, max and counts of values below and above its typical range."""

    def build_profile_exprs(table: TableSchema, name: str) -> dict[str, str]:
        low, high = map(sql_value, ranges[name])
        return {
            "table_name": sql_value(table.name),
            "column_name": sql_value(name),
            "value_count": f"count({name})",
            "min_value": f"double(min({name}))",
            "max_value": f"double(max({name}))",
            "below_count": f"count_if({name} < {low})",
            "above_count": f"count_if({name} > {high})",
        }

    profile_dfs = []
    for table, df in read_cohort(spark, data_dir).tables():
        if report_exprs := [
            build_profile_exprs(table, name) for name in table.columns if name in ranges
        ]:
            profile_dfs.append(aggregate_report_rows(without_nan(df), report_exprs))
    return union_by_name(profile_dfs)
