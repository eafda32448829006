"""Document table readers and column expressions shared by the LLM operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from wardflow.functions.values import sql_name
from wardflow.sources import paths

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(paths.literal(f"{data_dir}/documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(paths.literal(f"{data_dir}/labels.parquet"))


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def text_bytes(name: str = "text") -> Column:
    return text_or_empty(name).cast("binary")


def id_sort_keys() -> list[Column]:
    """Return sort keys for ascending ``doc_id``, nulls last, with a text hash as tiebreaker."""
    return [isnull("doc_id"), col("doc_id"), xxhash64(text_or_empty())]


def content_key(*column_names: str) -> Column:
    """Build a compact, non-null join key from ``doc_id`` and a hash of the given columns.

    The key is deterministic across task retries, and including the id avoids duplicate-text skew.
    """
    columns = [col(sql_name(name)) for name in column_names]
    content_hash = xxhash64(
        *(c.cast("string") for c in columns), *(c.isNull() for c in columns)
    )
    return struct(col("doc_id").alias("doc_id"), content_hash.alias("content"))


def in_fold(folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = docs.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the maximum label
    and the first text in byte order.
    """
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1) & isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
