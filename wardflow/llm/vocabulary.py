"""Exact corpus token counts, and the mapping from tokens to a recurrent network's units (classes).

A text is tokenized into words, with ASCII letters lowercased, followed by one end token. The most
frequent words get dedicated units. All other words are mapped to a unit by their two-byte suffix,
which captures language, inflection and punctuation. Rare suffixes share the last unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, floor, length, lit, log2, right

from wardflow.llm.batches import TextBatch
from wardflow.llm.corpus import text_bytes
from wardflow.llm.gru import END_UNIT, UNIT_DTYPE
from wardflow.llm.scratch import staged

# Additive smoothing pseudocount, which is also the count of a token not seen in training.
SMOOTHING = 0.5
ENCODE_CHUNK_BYTES = 1 << 22

_NUM_SUFFIXES = 1 << 16
_MAX_BUFFERED_TOKENS = 1 << 20


class EncodedBatch(NamedTuple):
    """Per-token arrays for a chunk of texts. Text ``i`` has tokens ``bounds[i]:bounds[i + 1]``."""

    tokens: pa.Array
    bounds: np.ndarray
    units: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Shortlist:
    """The size-limited part of a vocabulary that every task holds, most frequent tokens first."""

    tokens: pa.Array
    counts: np.ndarray
    own_units: int
    unit_of_ending: np.ndarray
    masses: np.ndarray

    def encode(self, texts: TextBatch, with_counts: bool = False) -> EncodedBatch:
        """Look up each token's unit and, optionally, its count (0 if not in the shortlist)."""
        tokens, bounds = tokenize(texts)
        lookup_tokens = self.tokens if with_counts else self.tokens[: self.own_units]
        ranks = (
            pc.index_in(tokens.to_arrow(), lookup_tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        units = np.where(
            ranks < self.own_units,
            ranks,
            self.unit_of_ending[_compute_suffix_codes(tokens)],
        )
        counts = np.append(self.counts, 0)[ranks]
        return EncodedBatch(tokens.to_arrow(), bounds, units.astype(UNIT_DTYPE), counts)


@dataclass(frozen=True)
class Vocabulary:
    """All token counts: the shortlist, plus the remaining (``token``, ``n``) rows in ``rare``."""

    shortlist: Shortlist
    rare: DataFrame
    n_tokens: int
    n_types: int


def build_vocabulary(docs: DataFrame, n_units: int, max_shortlist: int) -> Vocabulary:
    """Count every token, collecting at most ``max_shortlist`` words and 65,536 suffixes."""
    if not 2 <= n_units <= np.iinfo(UNIT_DTYPE).max:
        raise ValueError("the number of units must be between 2 and 65,535")
    partial_counts = docs.select(text_bytes()).mapInArrow(
        _count_tokens, "token binary, n long"
    )
    counts = staged(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )

    # Add whole log-frequency buckets to the shortlist, most frequent first, while they fit.
    frequency_bucket = floor(8 * log2("n"))
    histogram = counts.groupBy(frequency_bucket).agg(count("*"), F.sum("n")).collect()
    n_types, n_tokens, max_rare_bucket = 0, 0, -1
    for bucket_id, bucket_types, bucket_tokens in sorted(histogram, reverse=True):
        n_types = n_types + bucket_types
        n_tokens = n_tokens + bucket_tokens
        if n_types > max_shortlist:
            max_rare_bucket = max(max_rare_bucket, bucket_id)
    is_word = length("token") > 0
    is_rare = is_word & (frequency_bucket <= max_rare_bucket)

    top_tokens = (
        counts.filter(~is_rare)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    suffixes = counts.filter(is_word).groupBy(_suffix_code_column().alias("ending"))
    suffixes = suffixes.agg(F.sum(col("n") + SMOOTHING).alias("mass")).toArrow()
    return Vocabulary(
        _build_shortlist(top_tokens, suffixes, n_units),
        counts.filter(is_rare),
        n_tokens,
        n_types,
    )


def tokenize(texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
    """Return all tokens and the per-text bounds. The end token is the empty string."""
    words, bounds = texts.lower().words()
    offsets = np.insert(words.offsets, bounds[1:], words.offsets[bounds[1:]])
    return TextBatch(words.data, offsets), bounds + np.arange(len(bounds))


def _build_shortlist(
    top_tokens: pa.Table, suffixes: pa.Table, n_units: int
) -> Shortlist:
    """Assign a third of the units to the end token and top words, and the rest to top suffixes."""
    is_word = pc.greater(pc.binary_length(top_tokens["token"]), 0)
    words = top_tokens.filter(is_word)
    n_end_tokens = pc.sum(
        top_tokens.filter(pc.invert(is_word))["n"], min_count=0
    ).as_py()
    tokens = pa.concat_arrays([pa.array([b""]), *words["token"].chunks]).cast(
        pa.large_binary()
    )
    counts = np.insert(words["n"].to_numpy(), END_UNIT, n_end_tokens)
    n_dedicated = min(max(1, n_units // 3), len(tokens))

    masses = np.full(n_units, SMOOTHING)
    masses[:n_dedicated] += counts[:n_dedicated]
    remaining_mass = np.zeros(_NUM_SUFFIXES)
    remaining_mass[suffixes["ending"].to_numpy()] = suffixes["mass"].to_numpy()
    remaining_mass -= np.bincount(
        _compute_suffix_codes(TextBatch.of(tokens[1:n_dedicated])),
        masses[1:n_dedicated],
        _NUM_SUFFIXES,
    )
    suffix_to_unit = np.empty(_NUM_SUFFIXES, UNIT_DTYPE)
    rank_to_unit = np.minimum(n_dedicated + np.arange(_NUM_SUFFIXES), n_units - 1)
    suffix_to_unit[np.argsort(-remaining_mass, kind="stable")] = rank_to_unit
    masses += np.bincount(suffix_to_unit, remaining_mass, n_units)
    return Shortlist(tokens, counts, n_dedicated, suffix_to_unit, masses)


def _suffix_code_column() -> Column:
    """Encode the last two bytes of ``token`` as an int, matching :func:`_compute_suffix_codes`."""
    return conv(right(F.hex("token"), lit(4)), 16, 10).cast("int")


def _compute_suffix_codes(tokens: TextBatch) -> np.ndarray:
    data = np.concatenate([np.zeros(2, np.uint8), tokens.data])
    ends = tokens.offsets[1:]
    return data[ends + 1] + 256 * (data[ends] * (np.diff(tokens.offsets) > 1)).astype(
        np.int64
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts for a task, flushing whenever the buffer exceeds its limit."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> pa.RecordBatch:
        tokens, counts = pa.concat_arrays(partial_counts).flatten()
        encoded = tokens.dictionary_encode()
        sums = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        return pa.record_batch(
            {"token": encoded.dictionary.cast(pa.binary()), "n": sums}
        )

    buffer = []
    for batch in batches:
        for texts in TextBatch.of(batch.column(0)).chunks(ENCODE_CHUNK_BYTES):
            buffer.append(pc.value_counts(tokenize(texts)[0].to_arrow()))
            if sum(map(len, buffer)) > _MAX_BUFFERED_TOKENS:
                yield merge_counts(buffer)
                buffer = []
    if buffer:
        yield merge_counts(buffer)
