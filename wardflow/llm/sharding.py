"""Split documents into contiguous shards of similar byte size, using only DataFrame operations.

Null text counts as zero bytes, documents are never split across shards, and null ids sort last.
Rows with equal sort keys get adjacent positions. Empty input produces empty output. Passthrough
columns named ``size``, ``shard`` or ``slot`` are overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, octet_length, struct

from wardflow.llm.corpus import id_sort_keys, text_or_empty
from wardflow.llm.prefix_sums import compute_prefix_sums

RECORD_HEADER_BYTES = 8


def record_size() -> Column:
    """Return a document's record size in bytes: its UTF-8 text plus a length header."""
    return octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order: Sequence[Column] | None = None,
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the ``carry`` columns of each document with its ``size``, ``shard`` and ``slot``.

    Records are sorted by ``order`` (id by default) and their cumulative size is split into equal
    byte ranges. Each record goes to the shard that contains its midpoint. A shard's size therefore
    differs from the mean by at most one record, and a shard can be empty next to a record larger
    than that mean. ``slot`` is the zero-based index within a shard. Duplicate rows get adjacent
    positions. Only the ``carry`` columns are shuffled, so omit the text if you only need the
    assignment.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    records = docs.select(
        struct(*carry).alias("row"),
        record_size().alias("size"),
        *(
            key.alias(f"order_{index}")
            for index, key in enumerate(order or id_sort_keys())
        ),
    )
    sort_keys = [col(name) for name in records.columns[2:]]
    with_offsets, totals = compute_prefix_sums(
        records, sort_keys, {"bytes": col("size"), "records": lit(1)}
    )

    # Use decimals because a byte offset times the shard count can overflow 64 bits.
    doubled_midpoint = "CAST(2 * bytes + size AS decimal(20, 0))"
    shard = expr(
        f"int({doubled_midpoint} * {n_shards} div {2 * max(totals['bytes'], 1)})"
    )
    sharded = with_offsets.withColumn("shard", shard)
    shard_starts = sharded.groupBy("shard").agg(F.min("records").alias("first_record"))
    passthrough_columns = docs.select(*carry).drop("size", "shard", "slot").columns
    return sharded.join(broadcast(shard_starts), "shard").select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        "size",
        "shard",
        (col("records") - col("first_record")).alias("slot"),
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, order: Sequence[Column] | None = None
) -> None:
    """Write one Parquet file per shard, sorted by slot, under ``path``, which must not exist."""
    sharded = assign_shards(docs, n_shards, order).repartitionById(n_shards, "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
