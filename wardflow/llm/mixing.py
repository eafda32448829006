"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents, repeated up to the maximum number of epochs. A
document's *virtual finish time* is the cumulative word count of its source, including the document
itself, divided by the source's weight. Merging the queues by finish time and stopping at the word
budget gives every source its weighted share, both overall and in any contiguous range of the mix.
When a source is exhausted, its share is redistributed to the others.

Null or empty texts have size 0, and long texts are never truncated. A null source is treated as a
separate source. Duplicate rows and rows with null ids count as separate documents. Ties in finish
time are broken by epoch, then by source. Empty input produces empty output. Extra columns are
preserved unless they share a name with an output column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardflow.llm.corpus import WORD_PATTERN, content_key, text_or_empty
from wardflow.llm.prefix_sums import compute_prefix_sums
from wardflow.llm.scratch import staged
from wardflow.operators.skew import salted_join


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. If it is a sequence, the
    weights are assigned cyclically to the sources in code point order, nulls last. The budget is
    ``budget_share`` times the total word count. Each document is sampled at most ``max_epochs``
    times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a recipe needs weights and a budget of 0 or more, and an epoch"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        if not isinstance(self.weights, Mapping):
            weight_array = array(*(lit(float(weight)) for weight in self.weights))
            return weight_array[(rank % len(self.weights)).cast("int")]
        cases = [
            when(source.eqNullSafe(name), float(w)) for name, w in self.weights.items()
        ]
        return coalesce(*cases, lit(0.0))


def mix_documents(
    docs: DataFrame, config: MixConfig, position: str | None = "position"
) -> DataFrame:
    """Return one row per sampled occurrence, with a consecutive, zero-based ``position``.

    Documents are never split, so a source can miss its target by about one document. A null source
    is treated as a separate source. Texts with no words use no budget and are included if they are
    scheduled before the cutoff.
    """
    sampled_df = (
        _schedule_documents(docs, config).filter("is_taken").select("key", "position")
    )
    keyed_df = docs.select(
        content_key(*docs.columns).alias("key"), struct("*").alias("row")
    )
    mixed_df = salted_join(
        staged(sampled_df, "draws"), keyed_df.dropDuplicates(["key"]), ["key"], "left"
    )
    if position is None:
        return mixed_df.select("row.*")
    passthrough_cols = (
        col("row")[name].alias(name) for name in docs.drop(position).columns
    )
    return mixed_df.select(*passthrough_cols, col("position").alias(position))


def compute_mix_stats(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute per-row word counts for :func:`mix_documents` without shuffling any text.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (the words
    sampled from the row across all epochs) and ``source``.
    """
    stat_cols = ["doc_id", "size", "source_size", "target"]
    sampled_words = F.sum(when(col("is_taken"), col("size")).otherwise(0))
    stats_df = (
        _schedule_documents(docs, config)
        .groupBy("turn", "source", *stat_cols)
        .agg(sampled_words.alias("taken"))
    )
    return stats_df.select(*stat_cols, "taken", "source")


def _schedule_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and epoch, with ``position`` by finish time and ``is_taken``."""
    sizes_df = docs.select(
        "doc_id",
        "source",
        content_key(*docs.columns).alias("key"),
        xxhash64(lit(config.seed), "doc_id", text_or_empty()).alias("draw"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    sizes_df = staged(sizes_df, "sizes")
    # Sort by source so one global prefix sum covers all sources, regardless of skew.
    source_order = [isnull("source"), col("source")]
    cumulative_df, totals = compute_prefix_sums(
        sizes_df, [*source_order, col("draw")], {"words": col("size"), "turn": lit(1)}
    )
    budget = config.budget_share * totals["words"]
    sources_df = compute_prefix_sums(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        source_order,
        {"source_start": col("source_size"), "rank": lit(1)},
    ).rows.withColumn("weight", config.weight(col("source"), col("rank")))
    sources_df = staged(_with_targets(sources_df, budget, config.max_epochs), "sources")

    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source")
    queued_df = salted_join(
        cumulative_df.withColumn("queue", join_key),
        sources_df.withColumn("queue", join_key).drop("source"),
        ["queue"],
        "left",
        skewed_like=sizes_df.select(join_key.alias("queue")),
    ).withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
    cumulative_words = expr("epoch * source_size + words - source_start + size")
    finish_time = coalesce(try_divide(cumulative_words, "weight"), lit(float("inf")))
    schedule_df = compute_prefix_sums(
        queued_df,
        [finish_time, col("epoch"), col("turn")],
        {"spent": col("size"), "position": lit(1)},
    ).rows
    is_sampled = (col("weight") > 0) & (col("spent") + col("size") <= budget)
    return schedule_df.withColumn("is_taken", is_sampled)


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``, each source's word allocation if documents were infinitely divisible."""
    available_words = max_epochs * col("source_size")
    active_df = sources_df.filter("weight > 0").withColumn(
        "dry_at", available_words / col("weight")
    )
    # Redistribute the unused budget of exhausted sources until no more sources are exhausted.
    cutoff_time, prev_n_exhausted = -1.0, None
    while True:
        is_exhausted = col("dry_at") <= cutoff_time
        n_exhausted, exhausted_words, remaining_weight = active_df.agg(
            count_if(is_exhausted),
            F.sum(when(is_exhausted, available_words)),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        if n_exhausted == prev_n_exhausted or remaining_weight is None:
            break
        cutoff_time = max(
            cutoff_time, (budget - (exhausted_words or 0)) / remaining_weight
        )
        prev_n_exhausted = n_exhausted
    return sources_df.withColumn(
        "target", least(available_words, col("weight") * max(cutoff_time, 0.0))
    )
