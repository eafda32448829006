"""Restore words obfuscated by leetspeak, inserted separators or repeated letters.

The text is modeled as the output of a noisy channel. Each potentially obfuscated span becomes a
lattice of candidates with channel costs, and Viterbi decoding finds the path that minimizes the
channel cost plus the cost under a character n-gram model of the corpus. All costs are in nats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from wardflow.llm.batches import TextBatch, is_ascii_letter, is_space, map_texts
from wardflow.llm.corpus import text_or_empty

# Maps each leetspeak character to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Characters inserted between the letters of a word, as in "w.o.r.d".
SEPARATORS = b" .-_*~/"
# LEETSPEAK characters that are also ordinary leading or trailing punctuation.
EDGE_PUNCTUATION = b"!*|+"

SUBSTITUTION_COST = 1.0
SEPARATOR_COST = 0.5
ELONGATION_COST = 1.0
DOUBLING_COST = 4.0
NON_LETTER_IN_WORD_COST = 5.0

# Longer spans, such as encoded attachments, are decoded in chunks of this size.
MAX_LATTICE_BYTES = 1 << 14

# The model predicts a symbol from the previous three in the same word. The alphabet is the word
# boundary, a to z, and a single symbol for all non-ASCII bytes.
NGRAM_ORDER = 4
ALPHABET_SIZE = 28

_SYMBOLS = bytes(
    (
        ALPHABET_SIZE - 1
        if byte > 127
        else byte - ord("a") + 1 if chr(byte).islower() else 0
    )
    for byte in range(256)
)
_NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)
_LETTER, _SIGN, _SPACER, _EDGE = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _LETTER * bool(_SYMBOLS[byte])
    + _SIGN * (chr(byte) in LEETSPEAK)
    + _SPACER * (byte in SEPARATORS)
    + _EDGE * (byte in EDGE_PUNCTUATION)
    for byte in range(256)
)

Candidates = list[tuple[bytes, float]]


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model, stored as a flat array of costs indexed by context and symbol."""

    costs: np.ndarray

    def restored_text(self) -> Column:
        """Return the ``text`` column lowercased and deobfuscated."""
        restored = map_texts(
            to_valid_utf8(), lambda texts: self.restore(texts).to_arrow(), "binary"
        )
        return restored.cast("string")

    def restore(self, texts: TextBatch) -> TextBatch:
        """Normalize the texts and decode only the spans that may be obfuscated."""
        texts = _normalize(texts)
        starts, ends = _find_obfuscated_spans(texts)
        data = texts.data.tobytes()
        spans = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        decoded = {}
        for span in set(spans):
            chunks = map(bytes, batched(span, MAX_LATTICE_BYTES))
            decoded[span] = b"".join(
                self.decode(build_lattice(chunk)) for chunk in chunks
            )

        segments = [b""] * (2 * len(spans) + 1)
        segments[0::2] = map(
            data.__getitem__, map(slice, [0, *ends], [*starts, len(data)])
        )
        segments[1::2] = map(decoded.get, spans)
        offset_shifts = np.cumsum(
            [0, *(len(decoded[span]) - len(span) for span in spans)]
        )
        offsets = texts.offsets + offset_shifts[np.searchsorted(starts, texts.offsets)]
        return TextBatch(np.frombuffer(b"".join(segments), np.uint8), offsets)

    def decode(self, lattice: list[Candidates]) -> bytes:
        """Viterbi-decode the lattice, keeping the lowest-cost path into each context."""
        paths = {0: (0.0, None)}
        for candidates in lattice:
            next_paths = {}
            for context, (cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    next_context, model_cost = self.extend(context, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (
                            total_cost,
                            (candidate, backpointer),
                        )
            paths = next_paths
        best_context = min(
            paths, key=lambda ctx: paths[ctx][0] + self.extend(ctx, b" ")[1]
        )
        best_path = []
        backpointer = paths[best_context][1]
        while backpointer:
            candidate, backpointer = backpointer
            best_path.append(candidate)
        return b"".join(reversed(best_path))

    def extend(self, context: int, candidate: bytes) -> tuple[int, float]:
        """Return the next context and the cost of ``candidate``. Context 0 starts a word."""
        cost = 0.0
        for symbol in candidate.translate(_SYMBOLS):
            if ngram := context * ALPHABET_SIZE + symbol:
                cost += self.costs.item(ngram)
            context = ngram % _NUM_CONTEXTS if symbol else 0
        return context, cost


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character n-gram model on all documents, with interpolated Witten-Bell smoothing.

    At most ``ALPHABET_SIZE ** NGRAM_ORDER`` counts are collected, regardless of corpus size.
    """
    partial_counts_df = docs.select(to_valid_utf8()).mapInArrow(
        _count_ngrams, "gram long, n long"
    )
    total_counts = (
        partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER)
    counts[total_counts["gram"].to_numpy()] = total_counts["n"].to_numpy()
    counts = counts.reshape((ALPHABET_SIZE,) * NGRAM_ORDER)

    probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
        n_types = np.maximum(np.count_nonzero(order_counts, axis=-1, keepdims=True), 1)
        probs = (order_counts + n_types * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return CharacterModel(-np.log(probs).astype(np.float32).ravel())


def build_lattice(span: bytes) -> list[Candidates]:
    """Return the candidate decodings and channel costs for each run of identical bytes."""
    runs = [bytes(run) for _, run in groupby(span)]
    flags = [0, 0, *(_BYTE_CLASSES[run[0]] for run in runs), 0, 0]
    is_word_char = [bool(flag) and not flag & _SPACER for flag in flags]
    lattice = []
    for i, run in enumerate(runs, 2):
        if run.isalpha():
            lattice.append(_elongation_candidates(run[:1], len(run), 0.0))
            continue
        is_interior = is_word_char[i - 1] and is_word_char[i + 1]
        is_penalized = flags[i] & _SIGN and (is_interior or not flags[i] & _EDGE)
        candidates = [(run, NON_LETTER_IN_WORD_COST if is_penalized else 0.0)]
        for letter in LEETSPEAK.get(chr(run[0]), ""):
            candidates += _elongation_candidates(
                letter.encode(), len(run), SUBSTITUTION_COST
            )
        if (
            flags[i] & _SPACER
            and is_interior
            and not (is_word_char[i - 2] or is_word_char[i + 2])
        ):
            candidates.append((b"", SEPARATOR_COST))
        lattice.append(candidates)
    return lattice


def to_valid_utf8() -> Column:
    """Return ``text`` as valid UTF-8 bytes, which lowercasing requires."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def _elongation_candidates(letter: bytes, run_length: int, cost: float) -> Candidates:
    if run_length == 1:
        return [(letter, cost)]
    if run_length == 2:
        return [(letter * 2, cost), (letter, cost + DOUBLING_COST)]
    shortened = [(letter, cost + ELONGATION_COST), (letter * 2, cost + ELONGATION_COST)]
    return [(letter * 3, cost), *shortened] if run_length == 3 else shortened


def _normalize(texts: TextBatch) -> TextBatch:
    """Lowercase, drop invisible characters, and replace non-ASCII non-letters with spaces."""
    strings = pc.utf8_lower(texts.to_arrow().view(pa.large_string()))
    strings = pc.replace_substring_regex(strings, r"\p{Cf}", "")
    return TextBatch.of(pc.replace_substring_regex(strings, r"[^\x00-\x7F\pL\pM]", " "))


def _find_obfuscated_spans(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Find words with leetspeak or a tripled letter, and runs of 3 or more spaced-out letters."""
    # Pad the texts with newlines so that no match crosses a text boundary.
    data = np.insert(texts.data, np.repeat(texts.offsets, 2), ord("\n"))
    flags = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_letter, is_leet, is_sep, is_edge = (
        flags & flag > 0 for flag in (_LETTER, _SIGN, _SPACER, _EDGE)
    )
    is_word_char = (flags > 0) & ~is_sep
    left = slice(None, -2)
    center = slice(1, -1)
    right = slice(2, None)

    is_isolated, is_gap, is_suspect = np.zeros((3, len(data)), bool)
    is_isolated[center] = (
        is_word_char[center] & ~is_word_char[left] & ~is_word_char[right]
    )
    is_gap[center] = is_sep[center] & is_isolated[left] & is_isolated[right]
    is_suspect[center] = is_leet[center] & (
        is_letter[right] | is_letter[left] & ~is_edge[center]
    )
    is_tripled = (data[center] == data[left]) & (data[center] == data[right])
    is_suspect[center] |= is_tripled & is_ascii_letter(data[center])
    has_two_gaps = is_gap[left] & is_gap[right]
    is_suspect[left] |= has_two_gaps
    is_suspect[right] |= has_two_gaps

    padded = TextBatch(data, texts.offsets + 2 * np.arange(len(texts) + 1))
    starts, ends = padded.runs(is_suspect | ~is_space(data))
    span_indices = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_suspect), "right") - 1
    )
    padding = 2 * (padded.owners(starts[span_indices]) + 1)
    return starts[span_indices] - padding, ends[span_indices] - padding


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
    for batch in batches:
        for texts in map(_normalize, TextBatch.of(batch.column(0)).chunks(1 << 21)):
            symbols = np.frombuffer(texts.data.tobytes().translate(_SYMBOLS), np.uint8)
            symbols = np.insert(symbols, texts.offsets, 0).astype(np.int32)
            # Each pass extends the n-grams by one symbol, without crossing a word boundary.
            ngrams = symbols.copy()
            multipliers = (symbols[:-1] > 0) * np.int32(ALPHABET_SIZE)
            for _ in range(NGRAM_ORDER - 1):
                ngrams[1:] = ngrams[:-1] * multipliers + symbols[1:]
            counts += np.bincount(ngrams, minlength=len(counts))
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed_ngrams, "n": counts[observed_ngrams]})
