"""Splittable CSV record reader for files of any size, with support for multiline quoted fields.

Spark's text source splits files at line boundaries. Usually each line is a record. If any line
ends inside quotes, the initial quote state of a split is unknown, so each split is evaluated for
both states. One summary row per split is then used to resolve its actual initial state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    is_valid_utf8,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from wardflow.functions import csv_text
from wardflow.runtime import materialize
from wardflow.sources import paths

SPLIT_KEY_COLS = ("file", "split")


def read_records(spark: SparkSession, file_paths: Sequence[str]) -> DataFrame:
    """Return each non-empty ``record`` with its ``file``, ``split`` byte offset, and consecutive
    position within the split (``place``). LF, CRLF and mixed line endings are supported.
    """
    lines_df = spark.read.text(
        list(map(paths.literal, file_paths)), lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    line = col("line")
    if not lines_df.filter(csv_text.ends_inside_quotes(line)).isEmpty():
        return materialize(
            _with_row_position(_merge_multiline_records(_with_row_position(lines_df)))
        )
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return _with_row_position(
        lines_df.filter(~line.isin("", "\r")).select(
            *SPLIT_KEY_COLS, record.alias("record")
        )
    )


def number_records(records_df: DataFrame) -> DataFrame:
    """Assign a per-file ``record_no`` to materialized :func:`read_records` rows; the header is 0."""
    split_stats_df = records_df.groupBy(*SPLIT_KEY_COLS).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    offset = F.sum("n").over(_cumulative_split_window()) - col("n") - col("first")
    offsets_df = split_stats_df.select(*SPLIT_KEY_COLS, offset.alias("shift"))
    return records_df.join(offsets_df, list(SPLIT_KEY_COLS)).selectExpr(
        "file", "place + shift AS record_no", "record"
    )


def _with_row_position(df: DataFrame) -> DataFrame:
    return df.withColumn("place", monotonically_increasing_id())


def _cumulative_split_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("split")


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records delimited by unquoted line breaks, keeping order within splits."""
    line = col("line")
    # Whether a line ends inside quotes (1) or outside (0), for each possible initial state.
    transitions_df = lines_df.withColumns(
        {
            "from_outside": csv_text.ends_inside_quotes(line).cast("int"),
            "from_inside": csv_text.ends_inside_quotes(concat(lit('"'), line)).cast(
                "int"
            ),
        }
    )
    state_cols = ("from_outside", "from_inside")
    line_window = Window.partitionBy(*SPLIT_KEY_COLS).orderBy("place")
    line_states_df = materialize(
        _compose_state_transitions(transitions_df, line_window).withColumns(
            {
                f"ended_{name}": F.sum(1 - col(name)).over(line_window)
                for name in state_cols
            }
        )
    )

    def select_by_state(prefix: str) -> Column:
        return expr(f"if(starts_inside = 1, {prefix}from_inside, {prefix}from_outside)")

    summary_cols = [*state_cols, *(f"ended_{name}" for name in state_cols)]
    split_summaries_df = line_states_df.groupBy(*SPLIT_KEY_COLS).agg(
        *(max_by(c, "place").alias(c) for c in summary_cols)
    )
    initial_states_df = (
        _compose_state_transitions(split_summaries_df, _cumulative_split_window())
        .withColumn(
            "starts_inside", lag("from_outside", 1, 0).over(_cumulative_split_window())
        )
        .withColumn(
            "earlier",
            F.sum(select_by_state("ended_")).over(_cumulative_split_window())
            - select_by_state("ended_"),
        )
        .select(*SPLIT_KEY_COLS, "starts_inside", "earlier")
    )
    record_number = col("earlier") + select_by_state("ended_") + select_by_state("")
    text = concat(array_join("parts.line", "\n"), lit("\n"))
    # Regex functions would replace invalid UTF-8 bytes, hiding them from downstream validation.
    records = when(is_valid_utf8(text), csv_text.split_records(text)).otherwise(
        array(text)
    )
    return (
        line_states_df.join(initial_states_df, list(SPLIT_KEY_COLS))
        .groupBy("file", record_number.alias("number"))
        .agg(sort_array(collect_list(struct("split", "place", "line"))).alias("parts"))
        .select(
            "file", col("parts")[0].split.alias("split"), "number", posexplode(records)
        )
        .repartition(*SPLIT_KEY_COLS)
        .sortWithinPartitions(*SPLIT_KEY_COLS, "number", "pos")
        .select(*SPLIT_KEY_COLS, col("col").alias("record"))
    )


def _compose_state_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition over ``window``.

    A transition preserves the state, toggles it, or resets it to a constant. The result is the
    last reset value (or the initial state if there is none), inverted once per subsequent toggle.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_count = col("flips")
    last_reset = last(
        when(from_outside == from_inside, from_outside + toggle_count), ignorenulls=True
    ).over(window)
    return transitions_df.withColumn(
        "flips", count_if(from_outside > from_inside).over(window)
    ).withColumns(
        {
            "from_outside": (coalesce(last_reset, lit(0)) + toggle_count) % 2,
            "from_inside": (coalesce(last_reset, lit(1)) + toggle_count) % 2,
        }
    )
