"""Score whole documents with a recurrent language model trained on the corpus itself.

A token's probability factors as P(class) * P(unit | class) * P(token | unit). The network predicts
the first two factors from all preceding tokens in the document; the third comes from corpus counts.
Suffix units reserve probability mass for unseen words, so every score is finite.

Null or empty text is encoded as just the end token, and the hidden state is carried through texts
of any length. Null ids are kept, and duplicate rows are counted separately. Fitting on an empty
table gives an empty vocabulary. Extra columns pass through unless an output has the same name.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    rint,
    struct,
    xxhash64,
)

from wardflow.llm.batches import (
    TextBatch,
    map_texts,
    lengths_to_offsets,
    make_struct_array,
)
from wardflow.llm.corpus import text_bytes
from wardflow.llm.gru import UNIT_DTYPE, GRUNetwork
from wardflow.llm.prefix_sums import compute_prefix_sums
from wardflow.llm.scratch import staged
from wardflow.llm.vocabulary import (
    ENCODE_CHUNK_BYTES,
    SMOOTHING,
    Shortlist,
    Vocabulary,
    build_vocabulary,
)
from wardflow.operators.skew import salted_join

# Values summed across a shuffle are quantized to this step so that sums are order-independent.
_QUANTIZATION_STEP = 2.0**-32


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    network: GRUNetwork

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document, dropping ``text`` and adding these columns:

        ``n_tokens``; ``n_known``, the number of tokens seen in training; ``base_score``, the log10
        probability under the smoothed unigram counts; and ``score``, the log10 probability under
        the full model. Empty or null text is scored as just the end token. Texts are scored
        map-side; only words outside the shortlist are shuffled, to look up their counts.
        """
        output_cols = ("n_tokens", "n_known", "base_score", "score")
        passthrough_cols = docs.drop("text", *output_cols).columns
        scored_df = docs.select(
            struct("*").dropFields("text").alias("row"),
            _score_with_shortlist(self.vocabulary.shortlist, self.network).alias(
                "part"
            ),
        )
        row_id = monotonically_increasing_id().alias("number")
        scored_df = staged(scored_df.select("row", "part.*", row_id), "scores")

        # The UDF scores words outside the shortlist as unseen; correct those seen in training.
        correction = log10((col("n") + SMOOTHING) / SMOOTHING)
        # Salt the join against skew: a word that was rare or absent in training may be common here.
        unlisted_df = scored_df.select("number", explode("unlisted").alias("token"))
        corrections_df = (
            salted_join(unlisted_df, self.vocabulary.rare, ["token"], "left")
            .groupBy("number")
            .agg(
                count("n").alias("n"),
                F.sum(rint(correction / _QUANTIZATION_STEP)).alias("gain"),
            )
        )
        total_mass = self.vocabulary.n_tokens + SMOOTHING * (
            self.vocabulary.n_types + 1
        )
        log_counts = col("log_counts") + coalesce("gain", lit(0)) * _QUANTIZATION_STEP
        return scored_df.join(corrections_df, "number", "left").select(
            *(col("row")[name].alias(name) for name in passthrough_cols),
            "n_tokens",
            (col("n_listed") + coalesce("n", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
            (log_counts + col("log_context")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    hidden: int = 16,
    classes: int = 16,
    slots: int = 24,
    phases: int = 4,
    shard_tokens: int = 1 << 21,
    learning_rate: float = 0.04,
    max_shortlist: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Build a vocabulary from ``docs`` and train the network for one epoch.

    Documents are shuffled by hash and split into shards of roughly ``shard_tokens`` tokens or fewer.
    In each phase, tasks train replicas of the network on one shard each with truncated
    backpropagation, and Spark averages their weights. The first phase has a single shard, so that
    all replicas start from a shared learned representation. The shards, and therefore the model,
    do not depend on how the input is partitioned.
    """
    if phases < 2:
        raise ValueError("training needs at least two phases")
    vocabulary = build_vocabulary(docs, classes * slots, max_shortlist)
    shortlist = vocabulary.shortlist
    network = GRUNetwork.untrained(
        shortlist.masses.reshape(classes, slots), hidden, seed
    )

    def encode(texts: TextBatch) -> pa.Array:
        encoded = shortlist.encode(texts)
        units = TextBatch(
            encoded.units.view(np.uint8), encoded.bounds * UNIT_DTYPE.itemsize
        )
        return units.to_arrow().cast(pa.binary())

    encoded_df = docs.select(
        xxhash64(lit(seed), "doc_id", text_bytes()).alias("draw"),
        map_texts(text_bytes(), encode, "binary", ENCODE_CHUNK_BYTES).alias("units"),
    )
    n_tokens = length("units") / UNIT_DTYPE.itemsize
    positioned_df = compute_prefix_sums(
        encoded_df, [col("draw")], {"position": n_tokens}
    ).rows

    shards_per_phase = max(
        1, math.ceil(vocabulary.n_tokens / shard_tokens / (phases - 1))
    )
    shard_size = vocabulary.n_tokens // (1 + shards_per_phase * (phases - 1)) + 1
    shard_expr = f"(position div {shard_size} + {shards_per_phase - 1})"
    shards_df = positioned_df.selectExpr(
        "position",
        "units",
        f"int({shard_expr} % {shards_per_phase}) AS copy",
        f"int({shard_expr} div {shards_per_phase}) AS phase",
    )
    shards_df = staged(shards_df, "training-shards", ["phase"])
    for phase in range(phases):
        phase_df = shards_df.filter(col("phase") == phase).repartitionById(
            shards_per_phase, "copy"
        )
        network = _train_and_average(
            network, phase_df, learning_rate * (1 - phase / phases)
        )
    return LanguageModel(vocabulary, network)


def _train_and_average(
    network: GRUNetwork, shards_df: DataFrame, learning_rate: float
) -> GRUNetwork:
    def train_replica(shard: pa.Table) -> pa.Table:
        units = TextBatch.of(shard.sort_by("position")["units"]).data.view(UNIT_DTYPE)
        params = network.trained(units, learning_rate).flat().astype(np.float64)
        quantized = np.rint(params / _QUANTIZATION_STEP).astype(np.int64)
        return pa.table({"weight": np.arange(len(params)), "quanta": quantized})

    replicas_df = shards_df.groupBy("copy").applyInArrow(
        train_replica, "weight long, quanta long"
    )
    mean = F.sum("quanta") / count("*") * _QUANTIZATION_STEP
    mean_weights = (
        replicas_df.groupBy("weight")
        .agg(mean.alias("value"))
        .toArrow()
        .sort_by("weight")
    )
    if not len(mean_weights):
        return network
    return network.with_flat(mean_weights["value"].to_numpy().astype(np.float32))


def _score_with_shortlist(shortlist: Shortlist, network: GRUNetwork) -> Column:
    """Return each text's partial score from the shortlist and network, plus its unlisted words."""

    def score_batch(batch: pa.Array) -> pa.Array:
        documents, log_masses, chunk_stats = [], [], []
        for texts in TextBatch.of(batch).chunks(ENCODE_CHUNK_BYTES):
            tokens, offsets, units, counts = shortlist.encode(texts, with_counts=True)
            documents += np.split(units, offsets[1:-1])
            log_masses.append(
                np.add.reduceat(np.log10(shortlist.masses)[units], offsets[:-1])
            )
            unlisted_offsets = lengths_to_offsets(counts == 0)[offsets]
            chunk_stats.append(
                make_struct_array(
                    n_tokens=np.diff(offsets),
                    n_listed=np.diff(offsets - unlisted_offsets),
                    log_counts=np.add.reduceat(
                        np.log10(counts + SMOOTHING), offsets[:-1]
                    ),
                    unlisted=pa.ListArray.from_arrays(
                        unlisted_offsets.astype(np.int32),
                        tokens.filter(counts == 0).cast(pa.binary()),
                    ),
                )
            )
        log_context = network.log_likelihoods(documents) / math.log(
            10
        ) - np.concatenate(log_masses)
        stats = pa.RecordBatch.from_struct_array(pa.concat_arrays(chunk_stats))
        return stats.append_column(
            "log_context", pa.array(log_context)
        ).to_struct_array()

    schema = (
        "n_tokens long, n_listed long, log_counts double, unlisted array<binary>, "
        "log_context double"
    )
    return arrow_udf(score_batch, schema)(text_bytes())
