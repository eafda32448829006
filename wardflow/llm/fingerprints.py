"""Context-triggered piecewise hashing (CTPH): short fingerprints that are robust to local edits.

A piece ends wherever a rolling hash of the last few bytes falls below a threshold, on average
once per *block size* bytes. Each piece adds one symbol to a signature. Since the boundaries depend
only on nearby bytes, an edit changes only the symbols around it.

Null text is treated as empty, and texts are never truncated. Rows are processed independently, so
null ids, duplicate rows and empty tables need no special handling. Output columns overwrite input
columns of the same name.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wardflow.llm.batches import RollingHash, TextBatch, map_texts, make_struct_array
from wardflow.llm.corpus import text_bytes, with_struct_fields

ROLLING_WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
# The block size targets at least TARGET_PIECES / 2 pieces; a signature never exceeds MAX_PIECES.
TARGET_PIECES = 64
MAX_PIECES = 128
# Without a common substring of this length, any similarity between signatures is coincidental.
MIN_COMMON_SUBSTRING = 4

_SYMBOLS = np.frombuffer(
    (string.ascii_letters + string.digits + "+/").encode(), np.uint8
)


def fingerprint(col_name: str = "text") -> Column:
    """Fingerprint a text column as ``block size:signature:signature at twice the block size``.

    Identical texts have identical fingerprints. Empty or null text yields ``3::``.
    """
    return map_texts(text_bytes(col_name), fingerprint_texts, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two columns from 0 to 1 with :func:`compare_fingerprints`. Nulls propagate."""
    return arrow_udf(_compare_batch, "double")(left, right)


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint())


def compare_texts(docs: DataFrame, other_cols: Sequence[str]) -> DataFrame:
    """Compare ``text`` with other text columns in the same row, such as revisions, in one pass.

    Adds ``fingerprint`` and, for each of ``other_cols``, ``<name>_fingerprint`` and ``near_<name>``.
    """
    hash_cols = ["fingerprint", *(f"{name}_fingerprint" for name in other_cols)]
    score_cols = [f"near_{name}" for name in other_cols]

    def hash_and_compare(*columns: pa.Array) -> pa.Array:
        chunked = (TextBatch.of(column).chunks() for column in columns)
        base, *others = (
            pa.concat_arrays(map(fingerprint_texts, chunks)) for chunks in chunked
        )
        values = [base, *others, *(_compare_batch(base, other) for other in others)]
        return make_struct_array(**dict(zip(hash_cols + score_cols, values)))

    schema = ", ".join(
        [*(f"`{n}` string" for n in hash_cols), *(f"`{n}` double" for n in score_cols)]
    )
    return with_struct_fields(
        docs,
        arrow_udf(hash_and_compare, schema)(*map(text_bytes, ["text", *other_cols])),
    )


def fingerprint_texts(texts: TextBatch) -> pa.Array:
    hasher = RollingHash(texts.data)
    window_hashes = hasher.windows(ROLLING_WINDOW_BYTES)

    def compute_signature(start: int, end: int, block_size: int) -> str:
        if start == end:
            return ""
        text_hashes = window_hashes[start : max(start, end - ROLLING_WINDOW_BYTES)]
        cut_points = np.flatnonzero(text_hashes < 2**64 // block_size) + (
            start + ROLLING_WINDOW_BYTES
        )
        bounds = np.concatenate(([start], cut_points, [end]))
        return (
            _SYMBOLS[hasher.spans(bounds[:-1], bounds[1:]) % len(_SYMBOLS)]
            .tobytes()
            .decode()
        )

    def compute_fingerprint(start: int, end: int) -> str:
        block_size = MIN_BLOCK_SIZE
        while block_size * TARGET_PIECES < end - start:
            block_size *= 2
        # Repetitive text can have far more or far fewer boundaries than its length suggests.
        while len(signature := compute_signature(start, end, block_size)) > MAX_PIECES:
            block_size *= 2
        while block_size > MIN_BLOCK_SIZE and len(signature) < TARGET_PIECES // 2:
            finer_signature = compute_signature(start, end, block_size // 2)
            if len(finer_signature) > MAX_PIECES:
                break
            block_size = block_size // 2
            signature = finer_signature
        return (
            f"{block_size}:{signature}:{compute_signature(start, end, 2 * block_size)}"
        )

    offsets = texts.offsets.tolist()
    return pa.array(list(map(compute_fingerprint, offsets, offsets[1:])), pa.string())


def compare_fingerprints(left: str, right: str) -> float:
    """Return 1 minus the normalized signature edit distance, maximized over shared block sizes.

    Identical fingerprints score 1. The score is 0 if the block sizes differ by more than a factor
    of two, or if the signatures share no substring of ``MIN_COMMON_SUBSTRING`` symbols.
    """
    if left == right:
        return 1.0
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    pairs = [
        (left_sigs[size], right_sigs[size])
        for size in left_sigs.keys() & right_sigs.keys()
    ]
    scores = [
        1 - edit_distance(a, b) / (len(a) + len(b))
        for a, b in pairs
        if _has_common_substring(a, b)
    ]
    return max(scores, default=0.0)


def edit_distance(left: str, right: str) -> int:
    """Return the edit distance between two strings, allowing only insertions and deletions.

    Uses bit-parallel longest common subsequence (LCS), storing a table row in a single integer.
    """
    symbol_masks: dict[str, int] = {}
    for position, symbol in enumerate(left):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for symbol in right:
        matches = unmatched & symbol_masks.get(symbol, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    lcs_length = len(left) - unmatched.bit_count()
    return len(left) + len(right) - 2 * lcs_length


def _compare_batch(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    pairs = zip(lefts.to_pylist(), rights.to_pylist())
    return pa.array(
        [None if None in pair else compare_fingerprints(*pair) for pair in pairs],
        pa.float64(),
    )


def _parse_signatures(fingerprint_str: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint_str.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _has_common_substring(left: str, right: str) -> bool:
    starts = range(len(left) - MIN_COMMON_SUBSTRING + 1)
    return any(left[start : start + MIN_COMMON_SUBSTRING] in right for start in starts)
