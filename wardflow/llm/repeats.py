"""Remove long duplicate substrings from a corpus using blockwise suffix sorting.

Suffixes are bucketed by their *anchor*, or minimizer: the smallest hash of a short n-gram within
their first ``min_bytes``. Suffixes that share that prefix share an anchor, so each bucket can be
sorted independently. Adjacent suffixes usually share an anchor too, and are grouped into a
*passage*: the text from the start of the first suffix to ``min_bytes`` past the start of the last.

1. A single scan lists the passages, without their text.
2. Buckets whose anchor occurs only once cannot contain duplicates and are skipped. In the others,
   identical passages are counted, and the text is fetched once per distinct passage.
3. Blocks of buckets are sorted by :class:`SuffixSorter`. Ties in the suffix array are duplicates.
4. Buckets too large for one task are split recursively using a longer n-gram. The final n-gram is
   ``min_bytes`` long, so even very frequent lines cannot leave an oversized bucket.

Repeated word sequences are found with the same algorithm, after replacing each word with a
fixed-length code. In that case a *symbol*, the unit in which suffixes are aligned and compared, is
a word code instead of a byte.

Null texts are treated as empty, and long texts are scanned in overlapping segments. Ids may be null
or duplicated; every row counts as a document. Empty input produces empty output. Extra columns are
preserved unless they share a name with an output column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wardflow.llm.batches import CHUNK_BYTES, RollingHash, TextBatch, concat_ranges
from wardflow.llm.corpus import WORD_PATTERN, content_key, text_bytes
from wardflow.llm.scratch import materialize_checkpoint, staged
from wardflow.llm.suffix_sort import SuffixSorter
from wardflow.operators.skew import salted_join

# N-gram lengths used to form and then split buckets, as fractions of ``min_bytes``.
NGRAM_LENGTH_RATIOS = (0.25, 0.92, 1.0)

# Word codes are hashes. A collision matters only if the rest of the word sequence also matches.
WORD_CODE_BYTES = 6


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    block_bytes: int = 1 << 21,
    mark_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text without those spans, to every row.

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs elsewhere in
    the input, including in the same document. All occurrences are removed, so duplicate texts and
    rows of at least that length become empty. Matches never cross document boundaries, and shorter
    texts are unchanged. Spans are the maximal removed ranges in ascending order, with ``start`` and
    exclusive ``end``. ``block_bytes`` is the approximate amount of text sorted at once and does not
    affect the result.

    If ``mark_words`` is set, also add ``repeated_word_spans``: the spans, in word offsets, covered
    by repeated sequences of that many words, regardless of byte length or whitespace. These spans
    are only annotated; use :func:`strip_repeats` to remove them.
    """
    annotated_df = _with_repeat_spans(docs, min_bytes, block_bytes, mark_words)
    cleaned_bytes = _remove_spans(F.slice("code_spans", 1, 0), whole_characters=False)
    new_cols = {"removed_spans": col("spans"), "kept_bytes": cleaned_bytes}
    if mark_words is not None:
        new_cols["repeated_word_spans"] = transform("code_spans", _to_word_offsets)
    return annotated_df.select(
        *(col("row")[name].alias(name) for name in docs.drop(*new_cols).columns),
        *(value.alias(name) for name, value in new_cols.items()),
    )


def strip_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    block_bytes: int = 1 << 21,
    min_words: int | None = None,
) -> DataFrame:
    """Return the documents with the spans found by :func:`remove_repeats` removed from ``text``.

    If ``min_words`` is set, also remove every repeated sequence of that many words, regardless of
    byte length or whitespace. Adjacent sequences are merged and removed along with the whitespace
    between them. Both byte-level and word-level duplicates are detected on the original input.

    Characters split by a span boundary are removed entirely, and documents that become empty are
    dropped. Rows without spans are unchanged; in the others ``n_chars``, if present, is updated.
    """
    annotated_df = _with_repeat_spans(docs, min_bytes, block_bytes, min_words)
    has_repeats = size("spans") + size("code_spans") > 0
    # Filter inside a generator (explode) so Spark cannot evaluate the cleaned text twice.
    cleaned_text_array = array(
        _remove_spans(col("code_spans"), whole_characters=True).cast("string")
    )
    annotated_df = annotated_df.withColumn(
        "kept",
        explode(F.filter(cleaned_text_array, lambda text: ~has_repeats | (text != ""))),
    )
    output_cols = {name: col("row")[name] for name in docs.columns}
    for name, value in {"text": col("kept"), "n_chars": length("kept")}.items():
        if name in output_cols:
            output_cols[name] = when(has_repeats, value).otherwise(output_cols[name])
    return annotated_df.select(
        *(value.alias(name) for name, value in output_cols.items())
    )


def _with_repeat_spans(
    docs: DataFrame, min_bytes: int, block_bytes: int, min_words: int | None = None
) -> DataFrame:
    """Return each input ``row`` as a struct, with text ``spans`` and word-code ``code_spans``."""
    if min_bytes < 1 or block_bytes < 1:
        raise ValueError("min_bytes and block_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words and mark_words must be positive")
    join_key = content_key("text").alias("key")
    texts_df = docs.select(
        join_key, text_bytes().alias("bytes"), lit(1).cast("long").alias("copies")
    )
    spans_df = _find_merged_spans(texts_df, min_bytes, block_bytes, symbol_bytes=1)
    if min_words is None:
        spans_df = spans_df.withColumn("code_spans", F.slice("spans", 1, 0))
    else:
        encoded_df = texts_df.mapInArrow(_encode_words, texts_df.schema)
        code_spans_df = _find_merged_spans(
            encoded_df, min_words * WORD_CODE_BYTES, block_bytes, WORD_CODE_BYTES
        )
        spans_df = spans_df.join(
            code_spans_df.withColumnRenamed("spans", "code_spans"), "key", "full"
        )
        spans_df = staged(spans_df, "spans")
    annotated_df = docs.select(join_key, struct("*").alias("row")).join(
        spans_df, "key", "left"
    )
    return annotated_df.select(
        "row",
        *(coalesce(name, array()).alias(name) for name in ("spans", "code_spans")),
    )


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in TextBatch.of(batch["bytes"]).chunks():
            words, doc_offsets = texts.words()
            hashes = RollingHash(words.data).spans(
                words.offsets[:-1], words.offsets[1:]
            )
            codes = hashes.view(np.uint8).reshape(-1, 8)[:, :WORD_CODE_BYTES].ravel()
            encoded_texts = (
                TextBatch(codes, doc_offsets * WORD_CODE_BYTES)
                .to_arrow()
                .cast(pa.binary())
            )
            rows = batch.slice(row_offset, len(texts))
            yield pa.record_batch(
                {"key": rows["key"], "bytes": encoded_texts, "copies": rows["copies"]}
            )
            row_offset += len(texts)


def _to_symbols(texts: TextBatch, symbol_bytes: int) -> TextBatch:
    """Convert texts to one integer per symbol, with offsets measured in symbols."""
    if symbol_bytes == 1:
        return texts
    padded = np.zeros((len(texts.data) // symbol_bytes, 8), np.uint8)
    padded[:, :symbol_bytes] = texts.data.reshape(-1, symbol_bytes)
    return TextBatch(padded.view(np.uint64).ravel(), texts.offsets // symbol_bytes)


def _to_word_offsets(code_span: Column) -> Column:
    return struct(
        *(
            (code_span[name] / WORD_CODE_BYTES).cast("long").alias(name)
            for name in ("start", "end")
        )
    )


def _locate_word_spans(
    text: bytes, code_spans: list[dict[str, int]]
) -> list[tuple[int, int]]:
    """Map word-code spans to byte ranges in ``text``."""
    words = list(re.finditer(WORD_PATTERN.encode(), text)) if code_spans else []
    word_spans = (
        (s["start"] // WORD_CODE_BYTES, s["end"] // WORD_CODE_BYTES) for s in code_spans
    )
    return [(words[start].start(), words[end - 1].end()) for start, end in word_spans]


def _find_merged_spans(
    texts_df: DataFrame, min_bytes: int, block_bytes: int, symbol_bytes: int
) -> DataFrame:
    """Return the ``key`` and merged ``spans`` of each text that contains repeats."""
    min_symbols = min_bytes // symbol_bytes
    gram_lengths = sorted(
        {
            max(1, round(ratio * min_symbols)) * symbol_bytes
            for ratio in NGRAM_LENGTH_RATIOS
        }
    )
    repeats_df = _find_repeated_spans(
        texts_df, min_bytes, gram_lengths, block_bytes, symbol_bytes
    )

    # Spans are never nested, so sorting by start also sorts them by end.
    sorted_spans = col("parts")
    opening_spans = F.filter(
        sorted_spans,
        lambda span, i: (i == 0) | (span.start > get(sorted_spans, i - 1).end),
    )
    closing_spans = F.filter(
        sorted_spans,
        lambda span, i: (i == size(sorted_spans) - 1)
        | (span.end < get(sorted_spans, i + 1).start),
    )
    merged_spans = zip_with(
        opening_spans,
        closing_spans,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )
    spans_df = (
        repeats_df.groupBy("key")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("parts"))
        .select("key", merged_spans.alias("spans"))
    )
    return staged(spans_df, "spans")


def _find_repeated_spans(
    texts_df: DataFrame,
    min_bytes: int,
    gram_lengths: Sequence[int],
    block_bytes: int,
    symbol_bytes: int,
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of each repeated span.

    ``texts_df`` must have ``key``, ``bytes`` and ``copies`` columns.
    """
    gram_bytes, *remaining_lengths = gram_lengths
    occurrences_df = _find_candidate_occurrences(
        texts_df, min_bytes, gram_bytes, symbol_bytes
    )
    passages_df = _fetch_passages(texts_df, occurrences_df)

    bucket_sizes_df = passages_df.groupBy("anchor").agg(F.sum("size").alias("load"))
    is_oversized = (col("load") > block_bytes) & lit(bool(remaining_lengths))
    total_bytes, n_oversized = bucket_sizes_df.agg(
        F.sum("load"), count_if(is_oversized)
    ).first()
    oversized_buckets_df = bucket_sizes_df.filter(is_oversized)
    sortable_df = (
        salted_join(passages_df, oversized_buckets_df, ["anchor"], "left_anti")
        if n_oversized
        else passages_df
    )

    block_id = pmod("anchor", lit(2 * (total_bytes or 0) // block_bytes + 1))
    repeats_df = sortable_df.groupBy(block_id.alias("block")).applyInArrow(
        lambda block: _find_block_repeats(block, min_bytes, symbol_bytes),
        "passage binary, start long, end long",
    )
    if n_oversized:
        overflow_df = salted_join(
            passages_df, oversized_buckets_df, ["anchor"], "left_semi"
        )
        overflow_df = staged(
            overflow_df.selectExpr("passage AS key", "bytes", "copies"), "crowded"
        )
        overflow_repeats_df = _find_repeated_spans(
            overflow_df, min_bytes, remaining_lengths, block_bytes, symbol_bytes
        )
        repeats_df = repeats_df.unionByName(
            overflow_repeats_df.withColumnRenamed("key", "passage")
        )

    occurrence_spans_df = salted_join(
        occurrences_df, staged(repeats_df, "repeats"), ["passage"]
    )
    return occurrence_spans_df.selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )


def _find_candidate_occurrences(
    texts_df: DataFrame, min_bytes: int, gram_bytes: int, symbol_bytes: int
) -> DataFrame:
    """Return every occurrence of a passage whose anchor occurs more than once."""
    # Scan long texts in overlapping segments so that each suffix belongs to exactly one segment.
    last_start = length("bytes") - min_bytes
    stride = CHUNK_BYTES - CHUNK_BYTES % symbol_bytes
    segment = substring("bytes", col("base") + 1, stride + min_bytes - symbol_bytes)
    segments_df = (
        texts_df.filter(last_start >= 0)
        .withColumn("base", explode(sequence(lit(0), last_start, lit(stride))))
        .withColumn("bytes", segment)
    )
    output_schema = (
        f"key {texts_df.schema['key'].dataType.simpleString()}, copies long, offset int, size int, "
        "anchor long, recurs boolean, passage binary"
    )
    list_passages = partial(
        _list_passages,
        min_bytes=min_bytes,
        gram_bytes=gram_bytes,
        symbol_bytes=symbol_bytes,
    )
    occurrences_df = materialize_checkpoint(
        segments_df.mapInArrow(list_passages, output_schema)
    )
    is_repeated = (F.sum("copies") > 1) | bool_or("recurs")
    repeated_anchors_df = (
        occurrences_df.groupBy("anchor")
        .agg(is_repeated.alias("contested"))
        .filter("contested")
    )
    return staged(
        salted_join(occurrences_df, repeated_anchors_df, ["anchor"], "left_semi"),
        "places",
    )


def _fetch_passages(texts_df: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Return each distinct ``passage`` with ``anchor``, ``size``, ``bytes`` and total ``copies``."""
    lookups_df = (
        occurrences_df.groupBy("anchor", "passage", "size")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "offset")).alias("first"),
        )
        .groupBy("first.key")
        .agg(
            collect_list(struct("anchor", "passage", "size", "copies", "first.offset"))
        )
        .toDF("key", "wanted")
    )
    # Staged keys have nullable fields. An implicit cast in the join would reshuffle all texts.
    join_key = col("key").cast(lookups_df.schema["key"].dataType)
    source_texts_df = (
        texts_df.select(join_key, "bytes")
        .dropDuplicates(["key"])
        .join(lookups_df, "key")
        .drop("key")
    )
    output_schema = "anchor long, passage binary, size int, copies long, bytes binary"
    return staged(
        source_texts_df.mapInArrow(_extract_passages, output_schema), "passages"
    )


def _list_passages(
    batches: Iterator[pa.RecordBatch],
    min_bytes: int,
    gram_bytes: int,
    symbol_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in TextBatch.of(batch["bytes"]).chunks():
            starts, sizes, anchors, has_repeated_anchor = _split_passages(
                _to_symbols(texts, symbol_bytes),
                min_bytes // symbol_bytes,
                gram_bytes // symbol_bytes,
            )
            starts = starts * symbol_bytes
            sizes = sizes * symbol_bytes
            text_indices = texts.owners(starts)
            rows = batch.select(["key", "copies", "base"]).take(
                text_indices + row_offset
            )
            offsets = starts - texts.offsets[text_indices] + rows["base"].to_numpy()
            data, spans = memoryview(texts.data), zip(
                starts.tolist(), (starts + sizes).tolist()
            )
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "copies": rows["copies"],
                    "offset": offsets.astype(np.int32),
                    "size": sizes.astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "recurs": has_repeated_anchor,
                    "passage": [
                        xxhash.xxh3_128_digest(data[start:end]) for start, end in spans
                    ],
                }
            )
            row_offset += len(texts)


def _split_passages(
    texts: TextBatch, min_bytes: int, gram_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's start, size and anchor, and whether the anchor repeats within it."""
    gram_hashes = RollingHash(texts.data).windows(gram_bytes)
    anchors = _sliding_minimum(gram_hashes, min_bytes - gram_bytes + 1)
    is_same_anchor = anchors[1:] == anchors[:-1]
    # An n-gram that enters the window and matches its anchor is another occurrence of that anchor.
    repeat_positions = (
        np.flatnonzero(
            is_same_anchor & (gram_hashes[min_bytes - gram_bytes + 1 :] == anchors[1:])
        )
        + 1
    )

    text_ends = texts.offsets[1:] - (min_bytes - 1)
    boundaries = np.unique(
        np.r_[texts.offsets[:-1], text_ends, np.flatnonzero(~is_same_anchor) + 1]
    )
    # The anchor never changes in periodic text, so add boundaries to limit passage length.
    n_parts = -(-np.diff(boundaries) // (2 * min_bytes))
    part_indices = concat_ranges(np.zeros_like(n_parts), n_parts)
    boundaries = np.r_[
        np.repeat(boundaries[:-1], n_parts) + part_indices * 2 * min_bytes,
        boundaries[-1],
    ]

    is_inside_text = boundaries[:-1] < text_ends[texts.owners(boundaries[:-1])]
    starts = boundaries[:-1][is_inside_text]
    ends = boundaries[1:][is_inside_text]
    has_repeated_anchor = np.searchsorted(repeat_positions, ends) > np.searchsorted(
        repeat_positions, starts, "right"
    )
    return starts, ends - starts + min_bytes - 1, anchors[starts], has_repeated_anchor


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in TextBatch.of(batch["bytes"]).chunks():
            lookups_per_text = batch["wanted"].slice(row_offset, len(texts))
            lookups = pa.RecordBatch.from_struct_array(lookups_per_text.flatten())
            text_starts = np.repeat(
                texts.offsets[:-1], lookups_per_text.value_lengths().to_numpy()
            )
            starts = text_starts + lookups["offset"].to_numpy()
            spans = zip(starts.tolist(), (starts + lookups["size"].to_numpy()).tolist())
            data = texts.data.tobytes()
            passage_bytes = pa.array(
                [data[start:end] for start, end in spans], pa.binary()
            )
            yield lookups.drop_columns("offset").append_column("bytes", passage_bytes)
            row_offset += len(texts)


def _find_block_repeats(
    passages: pa.Table, min_bytes: int, symbol_bytes: int
) -> pa.Table:
    """Find repeated spans in a block's passages from ties in the suffix array."""
    texts = _to_symbols(TextBatch.of(passages["bytes"]), symbol_bytes)
    sizes = np.diff(texts.offsets)
    depth = min_bytes // symbol_bytes
    weights = np.repeat(
        np.minimum(passages["copies"].to_numpy(), 2).astype(np.uint8), sizes
    )
    is_repeated = np.zeros(len(texts.data), bool)
    sorter = SuffixSorter(texts.data, depth)
    for suffixes, group_ids in sorter.sorted_buckets(
        concat_ranges(texts.offsets[:-1], sizes - depth + 1)
    ):
        is_repeated[suffixes] = np.bincount(group_ids, weights[suffixes])[group_ids] > 1

    starts, ends = texts.runs(is_repeated)
    passage_indices = texts.owners(starts)
    return pa.table(
        {
            "passage": passages["passage"].take(passage_indices),
            "start": (starts - texts.offsets[passage_indices]) * symbol_bytes,
            "end": (ends - texts.offsets[passage_indices] + depth - 1) * symbol_bytes,
        }
    )


def _remove_spans(code_spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``row.text``, excluding ``spans`` and the words in ``code_spans``."""

    def clean_text(
        text: bytes, spans: list[dict[str, int]], code_spans: list[dict[str, int]]
    ) -> bytes:
        removed_spans = sorted(
            [(s["start"], s["end"]) for s in spans]
            + _locate_word_spans(text, code_spans)
        )
        starts = accumulate((end for _, end in removed_spans), max, initial=0)
        ends = [*(start for start, _ in removed_spans), len(text)]
        fragments = (text[start:end] for start, end in zip(starts, ends))
        if whole_characters and removed_spans:
            fragments = (
                fragment.decode(errors="ignore").encode() for fragment in fragments
            )
        return b"".join(fragments)

    def clean_batch(texts: pa.Array, spans: pa.Array, code_spans: pa.Array) -> pa.Array:
        cleaned_texts = [
            clean_text(*(value.as_py() for value in row))
            for row in zip(texts, spans, code_spans)
        ]
        return pa.array(cleaned_texts, pa.binary())

    return arrow_udf(clean_batch, "binary")(text_bytes("row.text"), "spans", code_spans)
