"""Generate SHA-256 manifests for drafts, and verify the manifests of received releases.

Files are hashed in the tasks that read them, so only digests and paths are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    inline,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from wardflow.runtime import materialize, resolve_output_dir
from wardflow.schema import DRAFT_COL, DRAFT_FILES, RELEASE_COL, RELEASE_FILES
from wardflow.sources.folders import (
    DATA_FOLDER,
    DICTIONARY,
    MANIFEST,
    FileTree,
    open_folders,
    write_text_files,
)

MATCHES, MISMATCH, NO_MANIFEST = 0, 1, 2

_MANIFEST_LINE_PATTERN = r"(?s)\A([0-9a-f]{64})  (.+)\z"


def _is_covered_by_manifest() -> Column:
    """Match the data dictionary and the CSV files directly inside the data directory."""
    return (col("path") == DICTIONARY) | col("path").rlike(
        rf"\A{DATA_FOLDER}/[^/]*\.csv\z"
    )


def is_manifest_check_input() -> Column:
    """Match the files needed for verification: the manifest and the files it covers."""
    return _is_covered_by_manifest() | (col("path") == MANIFEST)


def _manifest_line() -> Column:
    return concat("sha256", lit("  "), "path")


def _manifest_sort_key(path: Column) -> Column:
    return struct(lower(path).alias("folded"), path.alias("exact"))


def file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every received file with its size, its digest and whether manifests cover it."""
    digests = open_folders(spark, data_dir, RELEASE_FILES).digests(lit(True))
    return digests.drop("manifest").withColumn("covered", _is_covered_by_manifest())


def manifest_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every draft's manifest to ``<out_dir>/<draft_id>/checksums.sha256``; return its lines.

    Real folders are signed in place unless ``out_dir`` is given. A rerun writes the same bytes.
    """
    drafts = open_folders(spark, data_dir, DRAFT_FILES)
    if isinstance(drafts, FileTree):
        root = out_dir or data_dir
        prefix = drafts.prefix()
    else:
        root = resolve_output_dir(spark, out_dir, "manifests")
        prefix = concat(DRAFT_COL, lit("/"))

    # A manifest is a single file, so one task must write all its lines; it streams them.
    draft_window = Window.partitionBy(DRAFT_COL).orderBy(
        desc("covered"), _manifest_sort_key(col("path"))
    )
    manifest_lines = materialize(
        drafts.digests(_is_covered_by_manifest())
        .select(DRAFT_COL, "path", "sha256", _is_covered_by_manifest().alias("covered"))
        .withColumn("line_no", row_number().over(draft_window))
        # A draft with no covered files still gets a manifest containing a single empty line.
        .filter("covered OR line_no = 1")
        .withColumn("line", when(col("covered"), _manifest_line()).otherwise(""))
    )
    write_text_files(
        manifest_lines.withColumn("file", concat(prefix, lit(MANIFEST))), root
    )
    return manifest_lines.filter("covered").select(
        DRAFT_COL, "line_no", "path", "sha256", "line"
    )


def check_manifests(digests: DataFrame) -> DataFrame:
    """Verify each release's manifest and return its ``covered_files`` count and ``result_code``.

    A manifest matches the expected text if and only if it is sorted, ends in a newline and has
    the same lines. The first two checks need only the manifest. The third compares expected and
    stored counts per line, which avoids collecting a release's files in a single task.
    """
    text, lines = col("text"), col("lines")
    decoded = try_validate_utf8(col("manifest").cast("string"))
    body = nullif(left(text, length(text) - 1), lit(""))
    sort_keys = transform(
        lines,
        lambda line: _manifest_sort_key(
            regexp_extract(line, _MANIFEST_LINE_PATTERN, 2)
        ),
    )
    is_well_formed = text.endswith("\n") & sort_keys.eqNullSafe(sort_array(sort_keys))
    format_code = when(is_well_formed, MATCHES).when(
        col("manifest").isNotNull(), MISMATCH
    )

    line_counts = (
        digests.withColumn("text", regexp_replace(decoded, r"\r\n?", "\n"))
        .withColumns({"lines": split(body, "\n"), "covered": _is_covered_by_manifest()})
        .withColumn("code", format_code)
        .withColumn(
            "lines", when(col("covered"), array(_manifest_line())).otherwise(lines)
        )
        .select(RELEASE_COL, "covered", "code", explode_outer(lines).alias("line"))
        .groupBy(RELEASE_COL, "line")
        .agg(
            count_if("covered").alias("expected"),
            count_if(~col("covered") & col("line").isNotNull()).alias("stored"),
            F.max("code").alias("code"),
        )
    )
    result_code = (
        when(F.max("code").isNull(), NO_MANIFEST)
        .when(bool_or(col("expected") != col("stored")), MISMATCH)
        .otherwise(F.max("code"))
    )
    return line_counts.groupBy(RELEASE_COL).agg(
        F.sum("expected").cast("int").alias("covered_files"),
        result_code.alias("result_code"),
    )


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a code per release: 0 if its manifest matches, 1 if not, 2 if it is missing."""
    return check_manifests(
        open_folders(spark, data_dir, RELEASE_FILES).digests(is_manifest_check_input())
    )


def verify_checksums(spark: SparkSession, data_dir: str) -> int:
    """Return the highest :func:`manifest_check` result code across one or more releases."""
    max_code = manifest_check(spark, data_dir).agg(F.max("result_code")).first()[0]
    return NO_MANIFEST if max_code is None else max_code


def manifest_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each file relative to its release's manifest.

    A file is ``unlisted``, ``repeated``, ``missing``, ``changed`` or ``ok``. Unparsable manifest
    lines are counted in an additional row with an empty path and the status ``malformed``.
    """
    source = open_folders(spark, data_dir, RELEASE_FILES)
    null_digest = lit(None).cast("string")

    def build_entry(
        path: Column, listed_digest: Column, actual_digest: Column
    ) -> Column:
        return struct(
            path.alias("path"),
            listed_digest.alias("listed"),
            actual_digest.alias("actual"),
        )

    def parse_manifest_line(line: Column) -> Column:
        digest, path = (
            regexp_extract(line, _MANIFEST_LINE_PATTERN, group) for group in (1, 2)
        )
        return build_entry(path, digest, null_digest)

    text = make_valid_utf8(coalesce(col("manifest").cast("string"), lit("")))
    lines = regexp_extract_all(text, lit(r"[^\r\n]+"), 0)
    entries = array_append(
        transform(lines, parse_manifest_line),
        build_entry(col("path"), null_digest, col("sha256")),
    )
    status = (
        when(col("path") == "", "malformed")
        .when(col("line_count") == 0, "unlisted")
        .when(col("line_count") > 1, "repeated")
        .when(col("actual").isNull(), "missing")
        .when(col("actual") != col("listed"), "changed")
        .otherwise("ok")
    )
    manifest_files = source.listing().filter(col("path") == MANIFEST)
    return (
        # Hash every file, because a manifest may also list files it is not required to cover.
        source.digests(lit(True))
        .select(RELEASE_COL, inline(entries))
        .groupBy(RELEASE_COL, "path")
        .agg(
            count("listed").cast("int").alias("line_count"),
            F.max("listed").alias("listed"),
            F.max("actual").alias("actual"),
        )
        .filter((col("line_count") > 0) | _is_covered_by_manifest())
        .join(manifest_files, RELEASE_COL, "left_semi")
        .select(RELEASE_COL, "path", status.alias("status"), "line_count")
    )
