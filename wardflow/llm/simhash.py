"""Near-duplicate detection with SimHash, using covering bit masks to avoid false negatives.

For any ``radius`` bit positions, a covering family (Pagh, 2016) has a mask that clears them all.
Two fingerprints within that Hamming distance are therefore equal under some mask and share a bucket.

Null, empty and blank texts have fingerprint 0, and long texts are not truncated. Duplicate rows are
treated like any other duplicates, and null ids sort last. Empty input produces empty output. Extra
columns, regardless of name, are only used to break ties between rows with the same id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
)

from wardflow.llm.batches import TextBatch, map_texts
from wardflow.llm.components import connected_components
from wardflow.llm.corpus import content_key, text_bytes
from wardflow.llm.scratch import staged
from wardflow.operators.skew import salted_join

BITS = 64
SHINGLE_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text`` as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Shingles are
    space-joined word n-grams with ASCII letters lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle; a text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(
        text_bytes(), partial(_compute_simhashes, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest
    id in the connected component, and is null only if all of its ids are null. Texts with no words
    form one group. ``max_bucket_size`` controls how work is split and does not affect the result.
    """
    members = _assign_components(docs, shingle_words, radius, max_bucket_size)
    members = members.select("key.doc_id", "fingerprint", "root")
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    # Staging the groups gives them a separate shuffle, which lets Spark split a skewed group.
    joined = salted_join(
        members, staged(groups.filter("n > 1"), "groups"), ["root"], "left"
    )
    return joined.selectExpr(
        "doc_id", "fingerprint", "coalesce(first, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket_size: int = 512
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id."""
    members = _assign_components(docs, shingle_words, radius, max_bucket_size)
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    canonical_keys = members.groupBy("root").agg(min_key.alias("key"))
    keyed = docs.select(
        content_key(*docs.columns).alias("key"), struct("*").alias("row")
    )
    return (
        keyed.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks that keep ``fixed_bits``, such that some mask clears any ``radius`` other bits.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. The mask for a vector keeps
    the bits whose assigned vector is not orthogonal to it over GF(2). Any ``radius`` vectors have a
    common orthogonal vector, while each mask still keeps more than half of the bits.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = (bit for bit in range(BITS) if not fixed_bits >> bit & 1)
    bit_labels = list(zip(free_bits, cycle(vectors)))
    return [
        fixed_bits
        | sum(1 << bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return edges that connect distinct fingerprints as all pairs within ``radius`` would.

    Buckets larger than ``max_bucket_size`` are split recursively with a covering family over the
    bits that their mask clears, so no pair is missed. Each bucket then emits at most one edge per
    member.
    """
    if radius < 0 or max_bucket_size < 2**radius:
        raise ValueError(
            "the radius cannot be negative, nor max_bucket below 2 ** radius"
        )
    entries = fingerprints.withColumn(
        "mask", explode(_to_long_array(build_covering_masks(radius)))
    )
    final_entries = []
    while True:
        entries = entries.withColumn(
            "shown", col("fingerprint").bitwiseAND(col("mask"))
        )
        sizes = staged(
            entries.groupBy("mask", "shown").count().filter("count > 1"), "buckets"
        )
        with_sizes = salted_join(entries, sizes, ["mask", "shown"])
        is_oversized = col("count") > max_bucket_size
        final_entries.append(with_sizes.filter(~is_oversized))
        masks = [
            row.mask
            for row in sizes.filter(is_oversized).select("mask").distinct().collect()
        ]
        if not masks:
            break
        families = array(
            *(
                _to_long_array(build_covering_masks(radius, mask % 2**BITS))
                for mask in masks
            )
        )
        refined_mask = explode(
            map_from_arrays(_to_long_array(masks), families)[col("mask")]
        )
        rebucketed = with_sizes.filter(is_oversized).select(
            "fingerprint", refined_mask.alias("mask")
        )
        entries = staged(rebucketed.distinct(), "crowded")

    buckets = reduce(DataFrame.unionByName, final_entries).groupBy("mask", "shown")
    members = buckets.agg(collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return members.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "member long, lowest long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and the ``root`` fingerprint of its component."""
    key = content_key(*docs.columns)
    hashed = docs.select(key.alias("key"), simhash(shingle_words).alias("fingerprint"))
    hashed = staged(hashed, "simhashes")
    edges = find_near_duplicate_edges(
        hashed.select("fingerprint").distinct(), radius, max_bucket_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = salted_join(hashed, roots, ["fingerprint"], "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _to_long_array(patterns: Iterable[int]) -> Column:
    """Convert 64-bit patterns to an array column of signed longs."""
    sign_bit = 2 ** (BITS - 1)
    return array(
        *(lit((bits + sign_bit) % 2**BITS - sign_bit).cast("long") for bits in patterns)
    )


def _compute_simhashes(texts: TextBatch, shingle_words: int) -> pa.Array:
    words, bounds = texts.lower().words()
    joined_words = np.insert(words.data, words.offsets[1:], ord(" ")).tobytes()
    word_starts = words.offsets + np.arange(len(words) + 1)

    is_set = np.zeros((len(texts), BITS), bool)
    for text_index, (first, last) in enumerate(pairwise(bounds.tolist())):
        width = max(1, min(last - first, shingle_words))
        starts, ends = (
            word_starts[first : last - width + 1],
            word_starts[first + width : last + 1],
        )
        bit_counts = np.zeros(BITS, np.int64)
        for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
            spans = zip(
                *(
                    positions[offset : offset + _SHINGLE_BATCH_SIZE].tolist()
                    for positions in (starts, ends)
                )
            )
            hashes = [
                xxhash.xxh64_intdigest(joined_words[a : b - 1], SHINGLE_SEED)
                for a, b in spans
            ]
            bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8))
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        is_set[text_index] = 2 * bit_counts > len(starts)
    return pa.array(np.packbits(is_set).view(np.int64))


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = [np.sort(bucket.values.to_numpy()) for bucket in batch["members"]]
        members = np.concatenate(buckets)
        roots = np.concatenate(
            [_find_bucket_roots(bucket, radius) for bucket in buckets]
        )
        yield pa.record_batch({"member": members, "lowest": roots}).filter(
            members != roots
        )


def _find_bucket_roots(members: np.ndarray, radius: int) -> np.ndarray:
    """Map each member of a sorted bucket to the smallest member of its connected component."""
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.arange(len(members))
    while True:
        next_labels = np.where(adjacency, labels, len(members)).min(axis=1)
        if np.array_equal(next_labels, labels):
            return members[labels]
        labels = next_labels[next_labels]
