"""Read input tables and write views as CSV files with headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by

from wardflow.errors import MissingColumnsError, UnreadableInputError
from wardflow.functions.csv_text import cells, is_present_sql, cast_cell_sql
from wardflow.functions.values import sql_array, sql_name, sql_value
from wardflow.runtime import stage
from wardflow.schema import TableSchema
from wardflow.sources import paths
from wardflow.sources.csv_records import SPLIT_KEY_COLS, read_records

# Quotes are escaped by doubling, backslashes are literal, and whitespace is never trimmed.
_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Avoid writing a hidden .crc file for each part file on a local or mounted file system.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_MAX_ERROR_MESSAGE_CHARS = 500
_INFINITY_PATTERN = r"(?i)\A *[+-]?inf(inity)? *\z"


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, each with a header. File names follow row order."""
    options = {
        "header": True,
        "emptyValue": "",
        **_CSV_DIALECT_OPTIONS,
        **_TIMESTAMP_FORMAT_OPTIONS,
        **_NO_CHECKSUM_OPTIONS,
    }
    rows.write.mode("overwrite").options(**options).csv(
        paths.ensure_safe_to_overwrite(rows.sparkSession, path)
    )


def read_view(spark: SparkSession, path: str, view: TableSchema) -> DataFrame:
    """Read :func:`write_csv` output using the view's schema. Extra columns are read as strings."""
    options = {"header": True, **_CSV_DIALECT_OPTIONS}
    columns = spark.read.options(**options).csv(paths.literal(path)).columns
    if missing_cols := view.missing_from(columns):
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing_cols)}")
    return (
        spark.read.schema(
            ", ".join(f"{sql_name(c)} {view.types.get(c, 'string')}" for c in columns)
        )
        .options(enforceSchema=False, multiLine=True, mode="FAILFAST", **options)
        .csv(paths.literal(path))
    )


def read_csv(spark: SparkSession, path: str, table: TableSchema) -> DataFrame:
    """Read a CSV file or a directory of part files with the same header, matching columns by name.

    Input splits are parsed once and staged as typed Parquet in the shared directory. Missing-value
    markers become null, and extra columns remain strings. A wrong field count or a failed cast
    fails the job, since a silent null would pass range validation.
    """
    records_df = read_records(spark, [path]).withColumn("cells", cells(col("record")))
    header_row = (
        records_df.filter("split = 0").first()
        or records_df.orderBy(*SPLIT_KEY_COLS, "place").first()
    )
    if header_row is None:
        return spark.range(0).drop("id")
    columns = _deduplicate_column_names(header_row.cells, table)

    error_exprs = [
        f"if(is_valid_utf8(record), NULL, '{table.name} is not UTF-8')",
        f"if(size(cells) = {len(columns)}, NULL, '{table.name} has a ragged record: ' || record)",
    ]
    value_exprs = []
    for position, name in enumerate(columns):
        cell_expr = f"get(cells, {position})"
        dtype = table.types.get(name, "string")
        value_exprs.append(f"{parse_value_sql(cell_expr, dtype)} AS value_{position}")
        if dtype != "string":
            cast_failed = f"value_{position} IS NULL AND {is_present_sql(cell_expr)}"
            error_exprs.append(
                f"if({cast_failed}, {cast_error_sql(table, name, cell_expr)}, NULL)"
            )
    parsed_df = (
        records_df.selectExpr(
            "*", f"cells = {sql_array(header_row.cells)} AS is_header", *value_exprs
        )
        .selectExpr(
            "*",
            f"if(is_header, {error_exprs[0]}, coalesce({', '.join(error_exprs)})) AS fault",
        )
        .drop("record", "cells")
    )
    parsed_df = stage(parsed_df, table.name)
    _validate_parsed_records(parsed_df, table)
    return parsed_df.filter("NOT is_header").selectExpr(
        *(
            f"value_{position} AS {sql_name(name)}"
            for position, name in enumerate(columns)
        )
    )


def parse_value_sql(cell_expr: str, dtype: str) -> str:
    """Return SQL that parses input text as ``dtype``. Unlike in releases, infinity is allowed."""
    if dtype != "double":
        return cast_cell_sql(cell_expr, dtype)
    infinity_expr = f"if({cell_expr} RLIKE {sql_value(_INFINITY_PATTERN)}, try_cast({cell_expr} AS double), NULL)"
    return f"coalesce({cast_cell_sql(cell_expr, dtype)}, {infinity_expr})"


def cast_error_sql(table: TableSchema, col_name: str, value_expr: str) -> str:
    """Return SQL that builds the error message for a failed cast to the column's type."""
    return f"'{table.name}.{col_name} is not of type {table.types[col_name]}: ' || {value_expr}"


def _validate_parsed_records(parsed_df: DataFrame, table: TableSchema) -> None:
    """Raise if any file has a malformed record or a missing, misplaced or repeated header."""
    is_first_split = col("split") == F.min("split").over(Window.partitionBy("file"))
    header_errors_df = (
        parsed_df.groupBy(*SPLIT_KEY_COLS)
        .agg(
            count_if("is_header").alias("n"),
            min_by("is_header", "place").alias("leads"),
        )
        .withColumn("is_first", is_first_split)
        .filter("n != int(is_first) OR leads != is_first")
        .selectExpr(
            f"file || ' must start with the header of {table.name}, and have it once'"
        )
    )
    for errors_df in (header_errors_df, parsed_df.select("fault").dropna()):
        if first_error := errors_df.first():
            raise UnreadableInputError(first_error[0][:_MAX_ERROR_MESSAGE_CHARS])


def _deduplicate_column_names(header: list[str], table: TableSchema) -> list[str]:
    """Suffix empty or duplicate (case-insensitive) column names with their position.

    The first occurrence of each required column keeps its name.
    """
    required_positions = {
        header.index(name) for name in table.columns if name in header
    }
    used_names = {"", *(header[position].lower() for position in required_positions)}
    unique_names = []
    for position, name in enumerate(header):
        while position not in required_positions and name.lower() in used_names:
            name = f"{name}.{position}"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
