"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

This online algorithm (Csirik et al., 2006) counts the partially filled sequences at each fill level
and places each document so as to minimize the sum of the squared counts. This keeps gaps of many
sizes available, so later documents are likely to find an exact fit.

Null or empty texts produce only the end token, and long texts fill complete sequences first. Null
ids are preserved, and duplicate rows are packed separately. Empty input produces empty output. Only
the ``doc_id`` and ``text`` columns of the documents are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from wardflow.llm.batches import TextBatch, lengths_to_offsets, concat_ranges
from wardflow.llm.corpus import text_or_empty
from wardflow.llm.prefix_sums import compute_prefix_sums
from wardflow.llm.scratch import staged
from wardflow.llm.tokens import CachingEncoder, make_encoder_factory

# Token ids are serialized to bytes using this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODE_CHUNK_BYTES = 1 << 22


def tokenize_and_split(
    docs: DataFrame,
    max_tokens: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``max_tokens`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32) for
    each piece. Documents that fit in one sequence are never split. Null or empty texts produce only
    ``end_id``, and duplicate rows produce duplicate pieces.
    """
    if max_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    texts_df = docs.select(
        "doc_id", make_valid_utf8(text_or_empty()).cast("binary").alias("bytes")
    )
    output_schema = (
        f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}, "
        "start long, length long, doc_tokens long, ids binary"
    )
    encoder_factory = make_encoder_factory(docs.sparkSession, tokenizer_path)
    return texts_df.mapInArrow(
        partial(
            _tokenize_and_split_batches,
            encoder=encoder_factory,
            size=max_tokens,
            end_id=end_id,
        ),
        output_schema,
    )


def pack_pieces(
    pieces_df: DataFrame, max_tokens: int = 2048, stream_pieces: int = 1 << 16
) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` in that sequence.

    Pieces are shuffled by hash and distributed round-robin into streams of at most
    ``stream_pieces``, which are packed in parallel. Longer streams need less padding. Packing tasks
    receive lengths, not token ids. The result is deterministic, except that pieces with the same
    id, start and lengths may swap positions.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = staged(
        input_df.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("piece")
        ),
        "pieces",
    )
    shuffle_key = xxhash64("row.doc_id", "row.start", "row.length", "row.doc_tokens")
    lengths_df = indexed_df.select("piece", "row.length", shuffle_key.alias("draw"))
    ordered_df, totals = compute_prefix_sums(
        lengths_df, [col("draw")], {"arrival": lit(1)}
    )
    n_streams = max(1, -(-totals["arrival"] // stream_pieces))

    def pack_stream(stream: pa.Table) -> pa.Table:
        stream = stream.sort_by("arrival")
        sequence_ids, offsets = pack_sum_of_squares(
            stream["length"].to_pylist(), max_tokens
        )
        placements = {"sequence": sequence_ids, "offset": offsets}
        return pa.table(
            {"piece": stream["piece"], "stream": stream["stream"], **placements}
        )

    placements_df = staged(
        ordered_df.withColumn("stream", (col("arrival") % n_streams).cast("int"))
        .repartitionById(n_streams, "stream")
        .groupBy("stream")
        .applyInArrow(
            pack_stream, "piece long, stream int, sequence long, offset long"
        ),
        "placements",
    )
    sequence_counts_df = placements_df.groupBy("stream").agg(
        (F.max("sequence") + 1).alias("opened")
    )
    stream_offsets_df = compute_prefix_sums(
        sequence_counts_df, [col("stream")], {"first": col("opened")}
    ).rows
    placements_df = placements_df.join(stream_offsets_df, "stream").selectExpr(
        "piece", "first + sequence AS sequence_id", "offset"
    )
    return indexed_df.join(placements_df, "piece").select(
        "row.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame,
    max_tokens: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split documents with :func:`tokenize_and_split` and pack them with :func:`pack_pieces`."""
    return pack_pieces(
        tokenize_and_split(docs, max_tokens, end_id, tokenizer_path), max_tokens
    )


def assemble_sequences(
    packed_df: DataFrame, max_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            rpad(token_ids, max_tokens * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's sequence id and offset in input order. Ties go to the fullest sequence."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    # Empty and full sequences are not counted, so the first and last entries stay 0.
    level_counts = np.zeros(capacity + 1, np.int64)
    open_sequences: list[list[int]] = [[] for _ in level_counts]
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for index, length in enumerate(lengths):
        levels = np.flatnonzero(level_counts[: capacity - length + 1])[::-1]
        levels = np.append(levels, 0)
        new_levels = levels + length
        cost_deltas = (2 * level_counts[new_levels] + (new_levels < capacity)) - (
            2 * level_counts[levels] - (levels > 0)
        )
        best_level = int(levels[cost_deltas.argmin()])
        if best_level:
            sequence_id = open_sequences[best_level].pop()
            level_counts[best_level] -= 1
        else:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        if best_level + length < capacity:
            open_sequences[best_level + length].append(sequence_id)
            level_counts[best_level + length] += 1
        sequence_ids[index], offsets[index] = sequence_id, best_level
    return sequence_ids, offsets


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], CachingEncoder],
    size: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in TextBatch.of(batch["bytes"]).chunks(_ENCODE_CHUNK_BYTES):
            token_ids, doc_offsets = encoder().encode(texts)
            token_ids = np.insert(
                token_ids.astype(TOKEN_ID_DTYPE), doc_offsets[1:], end_id
            )
            doc_tokens = np.diff(doc_offsets) + 1
            n_pieces = -(-doc_tokens // size)
            doc_indices = np.repeat(np.arange(len(texts)), n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * size
            lengths = np.minimum(doc_tokens[doc_indices] - starts, size)
            serialized_ids = TextBatch(
                token_ids.view(np.uint8),
                lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices + row_offset),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": serialized_ids.to_arrow().cast(pa.binary()),
                }
            )
            row_offset += len(texts)
