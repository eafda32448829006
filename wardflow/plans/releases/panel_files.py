"""Write each release's panel as CSV with a release-specific header, and read the files back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    get,
    isnull,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    transform,
    when,
)

from wardflow.functions import csv_text
from wardflow.operators.panel import sort_panel
from wardflow.operators.reshape import union_by_name
from wardflow.operators.skew import salted_join
from wardflow.plans.releases.panels import join_release_records, build_panel_layouts
from wardflow.runtime import materialize, resolve_output_dir, limit_codegen_method_size
from wardflow.schema import PANEL, RELEASE_COL, RELEASE_FILES, TableSchema
from wardflow.sources.csv_records import number_records, read_records
from wardflow.sources.folders import open_folders, write_text_files
from wardflow.sources.release_csv import good_records, parse_records, store_records
from wardflow.sources.tables import write_table


def view_csv_fields(view: TableSchema) -> Column:
    """Serialize the view's columns as an array of CSV fields."""
    return array(
        *(
            csv_text.field(col(name)) if dtype == "string" else col(name).cast("string")
            for name, dtype in view.types.items()
        )
    )


def with_panel_csv_line(df: DataFrame) -> DataFrame:
    """Add a CSV ``line`` to each :func:`join_release_records` row, in its header's column order."""
    fields = concat(view_csv_fields(PANEL), transform("extra_cells", csv_text.field))
    # Bind the fields to a lambda variable so they are evaluated once, not once per position.
    ordered_fields = transform(
        array(fields),
        lambda values: transform("cell_order", lambda index: get(values, index)),
    )
    return df.withColumn("line", array_join(ordered_fields[0], ",", ""))


def part_file_path(view: TableSchema) -> Column:
    """Return the file path for a ``part`` of a release's view. File names sort in part order."""
    return format_string(
        f"{view.name}/{RELEASE_COL}=%d/part-%09d.csv", RELEASE_COL, "part"
    )


def write_part_files(headers: DataFrame, lines: DataFrame, out_dir: str) -> None:
    """Write each ``file`` as its header line followed by its data lines, sorted by ``place``."""
    sorted_lines = (
        union_by_name([headers, lines])
        .repartition("file")
        .sortWithinPartitions("file", "place")
    )
    write_text_files(sorted_lines, out_dir)


def read_panel_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read panel CSV files, whose headers may differ, into long format with one row per cell.

    Returns ``release_id``, ``file``, ``record_no``, ``column_no``, ``column_name``, ``is_extra``
    and the value in ``whole`` (integer), ``fraction`` (double) or ``text``, by column type.
    """
    records = number_records(materialize(read_records(spark, [path])))
    records = records.select(
        "file", "record_no", csv_text.cells(col("record")).alias("cells")
    )
    headers = materialize(
        records.filter("record_no = 0").selectExpr("file", "cells AS header")
    )
    release_id = regexp_extract("file", rf"/{RELEASE_COL}=(-?\d+)/[^/]+\z", 1).cast(
        "bigint"
    )
    column_type_pairs = ", ".join(
        f"'{name}', '{dtype}'" for name, dtype in PANEL.types.items()
    )
    return (
        salted_join(records.filter("record_no > 0"), headers, ["file"], "left")
        .withColumn(RELEASE_COL, release_id)
        .selectExpr(
            RELEASE_COL, "file", "record_no", "posexplode(arrays_zip(header, cells))"
        )
        .selectExpr(
            "*",
            "col.cells AS cell",
            f"try_element_at(map({column_type_pairs}), col.header) AS kind",
        )
        .selectExpr(
            RELEASE_COL,
            "file",
            "record_no",
            "pos + 1 AS column_no",
            "col.header AS column_name",
            "kind IS NULL AS is_extra",
            f"if(kind IN ('int', 'bigint'), {csv_text.cast_cell_sql('cell', 'bigint')}, NULL) AS whole",
            f"if(kind = 'double', {csv_text.cast_cell_sql('cell', 'double')}, NULL) AS fraction",
            f"if(kind != 'string', NULL, {csv_text.cast_cell_sql('cell', 'string')}) AS text",
        )
    )


def reload_release_panels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each readable release's panel with its extra columns, then reload and profile it.

    Panels are written to ``hourly_panel/release_id=<id>``, overwriting all previous ones. Returns
    each column's row, null and distinct counts and min/max, computed from the written files only.
    """
    out_dir = resolve_output_dir(spark, out_dir, "panel-files")
    records = store_records(parse_records(open_folders(spark, data_dir, RELEASE_FILES)))
    layouts = materialize(build_panel_layouts(records))
    panels = join_release_records(good_records(records, "extra_cells"), layouts)
    with limit_codegen_method_size(spark):
        lines = materialize(
            with_panel_csv_line(sort_panel(panels, [RELEASE_COL])).select(
                RELEASE_COL,
                spark_partition_id().alias("part"),
                monotonically_increasing_id().alias("place"),
                "line",
            )
        )
    parts = lines.select(RELEASE_COL, "part").distinct().join(layouts, RELEASE_COL)
    file_col = part_file_path(PANEL).alias("file")
    panel_dir = f"{out_dir}/{PANEL.name}"
    # Overwrite with an empty table to clear previous output without creating a data file.
    write_table(lines.limit(0), panel_dir, [RELEASE_COL])
    write_part_files(
        parts.select(file_col, col("header_line").alias("line")),
        lines.select(file_col, "place", "line"),
        out_dir,
    )

    group_cols = [RELEASE_COL, "column_no", "column_name", "is_extra"]
    value_counts = (
        read_panel_cells(spark, panel_dir)
        .groupBy(*group_cols, "whole", "fraction", "text")
        .count()
    )
    numeric_value = coalesce(col("whole").cast("double"), "fraction")
    is_null = isnull(numeric_value) & isnull("text")
    return value_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )
