"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including any extra ones. Null IDs, null or empty
texts, duplicate rows and empty tables are handled as in :mod:`wardflow.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wardflow.llm import jobs
from wardflow.llm.corpus import read_documents
from wardflow.llm.mixing import mix_documents
from wardflow.llm.packing import pack_documents
from wardflow.llm.repeats import strip_repeats
from wardflow.llm.simhash import drop_near_duplicates
from wardflow.runtime import resolve_output_dir, repartition_if_small
from wardflow.sources import paths


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the dataset's toxicity model. Texts with no words are kept."""
    return jobs.toxicity_model(spark, sf_dir).keep_clean(
        repartition_if_small(docs), jobs.SCORE_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages and drop documents that become empty as a result.

    Either the byte or the word threshold is sufficient, so passages of short words are caught too.
    """
    return strip_repeats(docs, jobs.MIN_REPEAT_BYTES, min_words=jobs.MIN_REPEAT_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix. Each document appears zero to two times."""
    return mix_documents(docs, jobs.MIX_CONFIG, position=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, their checksum and its position."""
    return pack_documents(docs, jobs.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run each stage on the ``sf_dir`` corpus, writing a new table per stage under ``out_dir``."""
    output_root = resolve_output_dir(spark, out_dir, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(paths.literal(f"{output_root}/{name}"))
    return docs
