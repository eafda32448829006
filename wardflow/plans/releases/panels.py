"""Build the hourly panels of multiple releases at once, directly from their CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    count,
    expr,
    sort_array,
    transform,
)

from wardflow.functions import csv_text
from wardflow.functions.values import sql_array
from wardflow.operators.panel import join_panel
from wardflow.operators.skew import salted_join
from wardflow.plans.releases.loading import get_release_table, replace_releases
from wardflow.runtime import resolve_output_dir
from wardflow.schema import (
    COHORT_TABLES,
    LABEL_COL,
    LABS,
    PANEL,
    PATIENTS,
    RELEASE_COL,
    RELEASE_FILES,
    VITALS,
    TableSchema,
)
from wardflow.sources.folders import open_folders
from wardflow.sources.release_csv import good_records, parse_records, store_records
from wardflow.sources.tables import Cohort

RELEASE_PANEL = TableSchema(PANEL.name, {**PANEL.types, "extras": "array<string>"})


def _suffix_overlapping_names(names: str, other_names: str, suffix: str) -> Column:
    return expr(
        f"transform({names}, n -> if(array_contains({other_names}, n), n || '{suffix}', n))"
    )


def build_panel_layouts(records: DataFrame) -> DataFrame:
    """Return the panel column layout of each release that loaded without errors.

    ``extra_names`` holds the output names of the extra columns. ``header_line`` lists all columns
    in source file order, and ``cell_order`` gives the index of each one in the standard panel
    columns followed by the extra columns.
    """
    header_aggs = (
        expr(
            f"max(if(table_name = '{table.name}', {name}, NULL)) AS {table.name}_{alias}"
        )
        for table in COHORT_TABLES
        for name, alias in (("extra_names", "names"), ("header", "header"))
    )
    panel_cols = sql_array(PANEL.columns)
    extra_offset = str(len(PANEL.columns))
    index_arrays = []
    for table in (VITALS, LABS, PATIENTS):
        join_keys = sql_array(() if table is VITALS else table.key)
        output_cols = f"array_except({table.name}_header, {join_keys})"
        extra_position = (
            f"{extra_offset} + nullif(array_position({table.name}_names, name), 0)"
        )
        index = (
            f"int(coalesce({extra_position}, array_position({panel_cols}, name))) - 1"
        )
        index_arrays.append(f"transform({output_cols}, name -> {index})")
        extra_offset += f" + size({table.name}_names)"
    index_arrays.append(f"array({PANEL.columns.index(LABEL_COL)})")

    is_error_free = expr("bool_and(file_state = 'loaded' AND problem IS NULL)")
    name_at_index = (
        f"coalesce(get({panel_cols}, n), extra_names[n - {len(PANEL.columns)}])"
    )
    header_names = f"transform(cell_order, n -> {name_at_index})"
    return (
        records.filter("record_no = 0 OR problem IS NOT NULL")
        .groupBy(RELEASE_COL)
        .agg(
            (is_error_free & (count("*") == len(COHORT_TABLES))).alias("is_sound"),
            *header_aggs,
        )
        .filter("is_sound")
        .select(
            RELEASE_COL,
            expr(" || ".join(index_arrays)).alias("cell_order"),
            _suffix_overlapping_names("vitals_names", "labs_names", "_x").alias(
                "vitals_names"
            ),
            _suffix_overlapping_names("labs_names", "vitals_names", "_y").alias(
                "labs_names"
            ),
            "patients_names",
        )
        .select(
            RELEASE_COL,
            "cell_order",
            concat(
                _suffix_overlapping_names(
                    "vitals_names || labs_names", "patients_names", "_x"
                ),
                _suffix_overlapping_names(
                    "patients_names", "vitals_names || labs_names", "_y"
                ),
            ).alias("extra_names"),
        )
        .withColumn(
            "header_line",
            array_join(transform(expr(header_names), csv_text.field), ","),
        )
    )


def join_release_records(cohort: Cohort, layouts: DataFrame) -> DataFrame:
    """Build panel rows for the releases in ``layouts``, with their layout and ``extra_cells``."""
    cohort = Cohort(
        *(
            df.withColumnRenamed("extra_cells", f"{t.name}_cells")
            for t, df in cohort.tables()
        )
    )
    panels = join_panel(cohort, scope=[RELEASE_COL])
    extra_cells = expr(
        "vitals_cells || labs_cells || coalesce(patients_cells, array())"
    )
    panels_with_layout = salted_join(
        panels, layouts, [RELEASE_COL], skewed_like=cohort.vitals
    )
    return panels_with_layout.withColumn("extra_cells", extra_cells)


def release_panels(records: DataFrame) -> DataFrame:
    """Return the panel of each release whose three files loaded with no malformed records.

    Extra columns vary by release, so they are packed into one sorted array of ``name=text``.
    A name on both sides of a join gets the suffix ``_x`` on the left and ``_y`` on the right.
    """
    extras = expr(
        "zip_with(extra_names, extra_cells, (name, cell) -> name || '=' || cell)"
    )
    return join_release_records(
        good_records(records, "extra_cells"), build_panel_layouts(records)
    ).select(
        RELEASE_COL, *PANEL.columns, sort_array(array_compact(extras)).alias("extras")
    )


def build_release_panels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each readable release's panel, replacing its previous rows, and return the table.

    Neither manifests nor data quality rules are checked.
    """
    source = open_folders(spark, data_dir, RELEASE_FILES)
    records = store_records(parse_records(source))
    panel_table = get_release_table(
        spark, resolve_output_dir(spark, out_dir, "panels"), RELEASE_PANEL
    )
    replace_releases(
        panel_table,
        source.listing().select(RELEASE_COL).distinct(),
        release_panels(records),
    )
    return panel_table.read()
