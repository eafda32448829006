"""Report jobs that run the operators with production settings on a data directory's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, crc32, length, lit, lower, lpad, sha2, size

from wardflow.llm.corpus import in_fold, read_documents, read_labels, text_bytes
from wardflow.llm.language_model import fit_language_model
from wardflow.llm.mixing import MixConfig, compute_mix_stats
from wardflow.llm.packing import tokenize_and_split, pack_pieces
from wardflow.llm.repeats import remove_repeats
from wardflow.llm.repetition import apply_repetition_rules
from wardflow.llm.rule_ensemble import fit_rule_ensemble
from wardflow.llm.scratch import materialize_checkpoint
from wardflow.llm.sharding import assign_shards
from wardflow.llm.simhash import find_near_duplicate_groups
from wardflow.llm.toxicity import ToxicityModel, fit_toxicity_model
from wardflow.runtime import repartition_if_small

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 50
NUM_SHARDS = 24
SCORE_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget_share=1.5, max_epochs=2)

# The number of folds, and the fold held out from training, for each model.
TOXICITY_HOLDOUT = {"folds": 4, "fold": 2}
LANGUAGE_HOLDOUT = {"folds": 5, "fold": 1}
QUALITY_HOLDOUT = {"folds": 5, "fold": 0}


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        _load_texts(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is duplicated in the corpus, and a hash of the remainder.

    Removal uses only the byte threshold. ``n_repeated_words`` counts the words in long repeated
    word sequences, removed or not, so duplicate passages of short words are reported too.
    """
    deduped_df = remove_repeats(
        _load_texts(spark, data_dir), MIN_REPEAT_BYTES, mark_words=MIN_REPEAT_WORDS
    )
    n_bytes = length(text_bytes()).cast("long")
    n_repeated_words = aggregate(
        "repeated_word_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in byte-balanced shards, with a checksum of its text.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard shifts
    every byte range.
    """
    passthrough_cols = ["doc_id", crc32(text_bytes()).alias("text_crc32")]
    return assign_shards(
        read_documents(spark, data_dir), NUM_SHARDS, carry=passthrough_cols
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on a directory's documents, excluding labels in the held-out fold."""
    train_labels_df = read_labels(spark, data_dir).filter(~in_fold(**TOXICITY_HOLDOUT))
    return fit_toxicity_model(_load_texts(spark, data_dir), train_labels_df)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out."""
    scored_df = toxicity_model(spark, data_dir).classify(
        _load_texts(spark, data_dir), SCORE_THRESHOLD
    )
    return scored_df.select(
        "doc_id", _is_held_out(TOXICITY_HOLDOUT), "score", "predicted"
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed training sequences, with a checksum."""
    pieces_df = tokenize_and_split(
        _load_texts(spark, data_dir), SEQUENCE_TOKENS
    ).select("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(pieces_df, SEQUENCE_TOKENS)


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under the unigram and recurrent models."""
    docs = _load_texts(spark, data_dir, dealt_once=True)
    model = fit_language_model(docs.filter(~in_fold(**LANGUAGE_HOLDOUT)))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(LANGUAGE_HOLDOUT),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the training mix, along with its source's target."""
    return compute_mix_stats(
        repartition_if_small(read_documents(spark, data_dir)), MIX_CONFIG
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of high quality and whether its label was held out."""
    docs = _load_texts(spark, data_dir)
    model = fit_rule_ensemble(
        docs, read_labels(spark, data_dir).filter(~in_fold(**QUALITY_HOLDOUT))
    )
    scored_df = model.classify(docs, SCORE_THRESHOLD)
    return scored_df.select(
        "doc_id", _is_held_out(QUALITY_HOLDOUT), "score", "predicted"
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition counts, rule outcome and underlying ratios."""
    results_df = apply_repetition_rules(_load_texts(spark, data_dir)).drop("text")
    return results_df.select(
        *sorted(results_df.columns, key=lambda name: name.endswith("_share"))
    )


def _load_texts(
    spark: SparkSession, data_dir: str, dealt_once: bool = False
) -> DataFrame:
    """Load ``doc_id`` and ``text``, repartitioning a small corpus to use all cores.

    The repartition reruns on every pass, unless ``dealt_once`` is set to checkpoint the result.
    """
    docs = read_documents(spark, data_dir)
    partitioned_df = repartition_if_small(docs)
    texts_df = partitioned_df.select("doc_id", "text")
    return (
        materialize_checkpoint(texts_df)
        if dealt_once and partitioned_df is not docs
        else texts_df
    )


def _is_held_out(holdout: dict[str, int]) -> Column:
    return in_fold(**holdout).alias("held_out")
