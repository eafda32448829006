"""End-to-end release pipeline: verify checksums, validate the data and publish the views."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    struct,
    when,
)

from wardflow.errors import WardflowError
from wardflow.operators.ordering import with_running_totals
from wardflow.operators.reshape import union_by_name
from wardflow.plans.releases.manifests import (
    MATCHES,
    MISMATCH,
    NO_MANIFEST,
    check_manifests,
    is_manifest_check_input,
)
from wardflow.plans.releases.panel_files import (
    part_file_path,
    view_csv_fields,
    with_panel_csv_line,
    write_part_files,
)
from wardflow.plans.releases.panels import join_release_records, build_panel_layouts
from wardflow.plans.releases.validation import first_error, judge_releases
from wardflow.runtime import materialize, resolve_output_dir, limit_codegen_method_size
from wardflow.schema import (
    KEY_COLS,
    LABEL_COL,
    ML_READY,
    PANEL,
    PATIENT_COL,
    RELEASE_COL,
    RELEASE_FILES,
)
from wardflow.sources.folders import FileTable, FileTree, open_folders
from wardflow.sources.release_csv import good_records, parse_records, store_records
from wardflow.sources.stored import AppendTable

RELEASES_PER_CORE = 2_500
MAX_RELEASES_PER_BATCH = 1_000_000
STAYS_PER_PART = 20_000

_OUTCOMES_SCHEMA = (
    f"{RELEASE_COL} bigint, outcome string, reason string, panel_rows bigint, positive_rows bigint, "
    "strict_mode boolean"
)


def release_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    wave_size: int | None = None,
) -> DataFrame:
    """Run every release through the pipeline and return the outcome of each.

    The outcome is ``checksum_failed``, ``validation_failed`` or ``published``. Only published
    releases have views: sorted CSV files with headers in ``hourly_panel/release_id=<id>`` and
    ``ml_ready/release_id=<id>``. The panel keeps the columns of the source files, including extra
    columns, in their original order.

    Releases are processed in batches of ``wave_size``, by default sized to the cluster. Tasks
    commit each part file atomically, and a batch's outcomes are appended to the ``outcomes`` table
    only after all its parts are committed. A rerun into the same directory processes only releases
    with no outcome, whether new or interrupted, and writes the same parts under the same names.
    """
    out_dir = resolve_output_dir(spark, out_dir, "release-run")
    source = open_folders(spark, data_dir, RELEASE_FILES)
    outcomes = AppendTable(spark, f"{out_dir}/outcomes", _OUTCOMES_SCHEMA)
    if outcomes.batches() and outcomes.read().first().strict_mode != strict:
        raise WardflowError(
            f"{out_dir} was begun with strict={not strict}; use another folder"
        )

    num_cores = spark.sparkContext.defaultParallelism
    wave_size = min(wave_size or num_cores * RELEASES_PER_CORE, MAX_RELEASES_PER_BATCH)
    received_ids = source.listing().select(RELEASE_COL).distinct()
    release_count = wave_size
    while release_count == wave_size:
        pending_ids = received_ids.join(outcomes.read(), RELEASE_COL, "left_anti")
        batch = materialize(pending_ids.orderBy(RELEASE_COL).limit(wave_size))
        release_count, min_id, max_id = batch.agg(
            count("*"), F.min(RELEASE_COL), F.max(RELEASE_COL)
        ).first()
        if release_count:
            batch_outcomes = _process_release_batch(
                source, batch, col(RELEASE_COL).between(min_id, max_id), out_dir, strict
            )
            outcomes.append(
                outcomes.next_batch(),
                batch_outcomes.withColumn("strict_mode", lit(strict)),
            )
    return outcomes.read().drop("strict_mode")


def verify_and_validate_releases(
    source: FileTable | FileTree,
    filter_by_release: Callable[[DataFrame | None, DataFrame], DataFrame],
    id_range: Column | None = None,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Verify and validate releases; return each ``outcome`` and ``reason``, and the valid records.

    ``filter_by_release(release_ids, df)`` filters ``df`` to the given releases, or to all releases
    being checked if ``release_ids`` is None. ``id_range`` is a predicate that covers all releases
    being checked, and is pushed down into the scans.
    """
    id_range = lit(True) if id_range is None else id_range
    digests = source.digests(id_range & is_manifest_check_input()).filter(id_range)
    checksum_results = materialize(check_manifests(filter_by_release(None, digests)))
    result_code = col("result_code")
    verified_ids = checksum_results.filter(result_code == MATCHES).select(RELEASE_COL)

    records = store_records(
        parse_records(source, id_range, partial(filter_by_release, verified_ids))
    )
    errors = judge_releases(verified_ids, records).select(
        RELEASE_COL, first_error(strict).alias("error")
    )
    checksum_error = when(result_code == NO_MANIFEST, "no_manifest").when(
        result_code == MISMATCH, "mismatch"
    )
    outcome = (
        when(result_code != MATCHES, "checksum_failed")
        .when(col("error").isNotNull(), "validation_failed")
        .otherwise("published")
    )
    outcomes = materialize(
        checksum_results.join(errors, RELEASE_COL, "left").select(
            RELEASE_COL,
            outcome.alias("outcome"),
            coalesce(checksum_error, "error").alias("reason"),
        )
    )
    return outcomes, filter_by_release(
        outcomes.filter("reason IS NULL").select(RELEASE_COL), records
    )


def _process_release_batch(
    source: FileTable | FileTree,
    batch: DataFrame,
    id_range: Column,
    out_dir: str,
    strict: bool,
) -> DataFrame:
    def filter_by_release(release_ids: DataFrame | None, df: DataFrame) -> DataFrame:
        # Safe to broadcast: the number of release IDs never exceeds the batch size.
        return df.join(
            broadcast(batch if release_ids is None else release_ids),
            RELEASE_COL,
            "left_semi",
        )

    outcomes, records = verify_and_validate_releases(
        source, filter_by_release, id_range, strict
    )
    return outcomes.join(_publish_release_views(records, out_dir), RELEASE_COL, "left")


def _publish_release_views(records: DataFrame, out_dir: str) -> DataFrame:
    """Write both views of each release, and return its ``panel_rows`` and ``positive_rows``."""
    layouts = materialize(build_panel_layouts(records))
    cohort = good_records(records, "extra_cells")
    stays = cohort.patients.withColumn("stays", lit(1))
    ranked_stays = with_running_totals(
        stays, [col(PATIENT_COL)], ["stays"], [RELEASE_COL]
    )
    patients = ranked_stays.withColumn(
        "part", expr(f"stays_before div {STAYS_PER_PART}")
    )
    panels = with_panel_csv_line(
        join_release_records(cohort._replace(patients=patients), layouts)
    )
    with limit_codegen_method_size(records.sparkSession):
        lines = materialize(
            panels.select(
                RELEASE_COL,
                "part",
                LABEL_COL,
                struct(*KEY_COLS).alias("place"),
                "line",
                array_join(view_csv_fields(ML_READY), ",", "").alias("ml_line"),
            )
        )

    def explode_view_lines(panel_line: Column, ml_line: Column) -> Column:
        line_by_file = create_map(
            part_file_path(PANEL), panel_line, part_file_path(ML_READY), ml_line
        )
        return explode(line_by_file).alias("file", "line")

    # An empty release still gets part 0, which contains only the header.
    parts = materialize(
        union_by_name([lines, layouts.select(RELEASE_COL, lit(0).alias("part"))])
        .groupBy(RELEASE_COL, "part")
        .agg(
            count(LABEL_COL).alias("rows"),
            count_if(col(LABEL_COL) == 1).alias("positives"),
        )
    )
    headers = explode_view_lines(col("header_line"), lit(",".join(ML_READY.columns)))
    write_part_files(
        parts.join(layouts, RELEASE_COL).select(headers),
        lines.select("place", explode_view_lines(col("line"), col("ml_line"))),
        out_dir,
    )
    return parts.groupBy(RELEASE_COL).agg(
        F.sum("rows").alias("panel_rows"), F.sum("positives").alias("positive_rows")
    )
