"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines.

Null or empty texts score 0 on all metrics and fail the minimum word count. Long texts are not
truncated. A value exactly at a threshold passes. Rows are processed independently, so null ids,
duplicate rows and empty tables need no special handling. Input columns that share a name with an
output column are overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardflow.llm.batches import (
    RollingHash,
    TextBatch,
    is_space,
    map_texts,
    lengths_to_offsets,
    mix64,
    make_struct_array,
    segment_sums,
)
from wardflow.llm.corpus import text_bytes, with_struct_fields

SYMBOLS = b"#*$%&|<>"
# Window length, in words, used to compute ``n_repeat_words``.
BASE_WINDOW = 3

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for rejecting a text. See :func:`measure_repetition` for the metric definitions.

    The defaults allow a short text to repeat its heading or a licence line.
    """

    min_words: int = 50
    max_repeat_word_pct: int = 50
    max_line_share: float = 0.25
    max_gram_shares: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.35, 5: 0.30, 7: 0.27, 10: 0.25}
    )


def measure_repetition(
    docs: DataFrame, gram_lengths: Sequence[int] = (3, 5, 7, 10)
) -> DataFrame:
    """Add repetition metrics to every row without a shuffle. All are 0 for null or empty text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in SYMBOLS).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated 3-grams, including the first occurrence.
    - ``dup_line_share`` and, for each length N, ``dup_Ngram_share``: the fraction of ``word_chars``
      in lines or N-grams that occurred earlier in the text.
    """
    lengths = sorted(set(gram_lengths))
    if min(lengths, default=1) < 1:
        raise ValueError("an n-gram has at least one word")
    share_cols = ["dup_line_share", *(f"dup_{n}gram_share" for n in lengths)]
    metrics_schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in share_cols),
        ]
    )
    return with_struct_fields(
        docs,
        map_texts(
            text_bytes(), partial(_measure_batch, lengths=lengths), metrics_schema
        ),
    )


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionThresholds | None = None
) -> DataFrame:
    """Add the metrics, ``base_failed`` (too few words or too many repeated words) and ``kept``."""
    limits = limits or RepetitionThresholds()
    base_failed = (col("n_words") < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_word_pct * col("n_words")
    )
    gram_violations = [
        col(f"dup_{n}gram_share") > threshold
        for n, threshold in limits.max_gram_shares.items()
    ]
    is_repetitive = reduce(
        or_, gram_violations, col("dup_line_share") > limits.max_line_share
    )
    flag_cols = {"base_failed": base_failed, "kept": ~(base_failed | is_repetitive)}
    return measure_repetition(docs, list(limits.max_gram_shares)).withColumns(flag_cols)


def _measure_batch(texts: TextBatch, lengths: Sequence[int]) -> pa.Array:
    words, doc_offsets = texts.words()
    word_lengths = segment_sums(_is_utf8_start_byte(words.data), words.offsets)
    word_chars = segment_sums(word_lengths, doc_offsets)
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)

    repeated_chars = {"dup_line_share": dup_line_chars}
    for length, starts, is_first in _find_repeated_ngrams(
        words, doc_offsets, sorted({BASE_WINDOW, *lengths})
    ):
        if length == BASE_WINDOW:
            n_repeat_words = segment_sums(
                _coverage_mask(starts, length, len(words)), doc_offsets
            )
        if length in lengths:
            is_covered = _coverage_mask(starts[~is_first], length, len(words))
            repeated_chars[f"dup_{length}gram_share"] = segment_sums(
                word_lengths * is_covered, doc_offsets
            )
    symbol_positions = np.flatnonzero(_IS_SYMBOL[texts.data])
    return make_struct_array(
        n_words=np.diff(doc_offsets),
        word_chars=word_chars,
        n_symbols=np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        **{
            name: char_counts / np.maximum(word_chars, 1)
            for name, char_counts in repeated_chars.items()
        },
    )


def _find_repeated_ngrams(
    words: TextBatch, doc_offsets: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, the starts of n-grams repeated in a text, and a first-occurrence mask.

    ``lengths`` must be in ascending order.
    """
    doc_indices = np.repeat(np.arange(len(doc_offsets) - 1), np.diff(doc_offsets))
    rolling_hash = RollingHash(mix64(_dictionary_encode(words).astype(np.uint64)))
    starts = np.arange(len(words))
    for length in lengths:
        # An n-gram can only repeat if its prefix does, so reuse the previous length's candidates.
        starts = starts[starts + length <= doc_offsets[doc_indices[starts] + 1]]
        gram_hashes = rolling_hash.spans(starts, starts + length) + doc_indices[
            starts
        ].astype(np.uint64)
        codes = pa.array(gram_hashes).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        yield length, starts, _is_first_occurrence(codes[is_repeated])


def _count_duplicate_lines(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines that repeat an earlier line, and their word characters, per text."""
    is_line_content = texts.data != ord("\n")
    starts, ends = texts.runs(is_line_content)
    char_prefix_sums = lengths_to_offsets(
        _is_utf8_start_byte(texts.data) & ~is_space(texts.data)
    )
    line_chars = char_prefix_sums[ends] - char_prefix_sums[starts]
    codes = _dictionary_encode(
        TextBatch(texts.data[is_line_content], lengths_to_offsets(ends - starts))
    )
    is_duplicate = ~_is_first_occurrence(texts.owners(starts) * len(starts) + codes) & (
        line_chars > 0
    )
    doc_offsets = np.searchsorted(starts, texts.offsets)
    return segment_sums(is_duplicate, doc_offsets), segment_sums(
        line_chars * is_duplicate, doc_offsets
    )


def _dictionary_encode(strings: TextBatch) -> np.ndarray:
    """Encode strings as integers, with one unique code per distinct value."""
    return strings.to_arrow().dictionary_encode().indices.to_numpy()


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(values), bool)
    is_first[np.unique(values, return_index=True)[1]] = True
    return is_first


def _coverage_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    is_covered = np.zeros(n_words, bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return is_covered


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
