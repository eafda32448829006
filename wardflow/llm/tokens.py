"""Byte-level BPE tokenization, cached so that each distinct word is encoded once per worker."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardflow.errors import WardflowError
from wardflow.llm.batches import (
    TextBatch,
    is_ascii_letter,
    is_space,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_WORDS = 1 << 21

_WORDS_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, by default DEFAULT_TOKENIZER in $TOKENIZER_DIR.

    The definition is shipped to tasks, so the file only needs to exist on the driver.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise WardflowError(
                "give the path of a tokenizer file, or set TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
    ):
        raise WardflowError(
            f"{path} is not a byte-level tokenizer that leaves the text as it is"
        )
    return definition


def make_encoder_factory(
    spark: SparkSession, path: str | None = None
) -> Callable[[], CachingEncoder]:
    """Return a function that tasks call to get their Python worker's encoder.

    The tokenizer definition, a file of a few MB, is broadcast. The encoder is stored in the
    broadcast value, so tasks reuse the word cache built by earlier tasks and Spark releases both
    together. Token ids do not depend on the cache state.
    """
    broadcast = spark.sparkContext.broadcast({"definition": read_tokenizer(path)})

    def get_encoder() -> CachingEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class CachingEncoder:
    """Produces the same ids as running the tokenizer on whole texts, but several times faster.

    Texts are split only where the pre-tokenizer regex is guaranteed to split, so the segments can
    be encoded independently and cached. Special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: str, max_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary represents each byte of a token as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._max_words = max_words
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and bounds; text ``i`` maps to ``ids[bounds[i]:bounds[i + 1]]``."""
        if len(self._words) > self._max_words:
            self._keep_first(self._max_words // 2)
        split_points = _find_safe_split_points(texts)
        segments = TextBatch(texts.data, split_points).to_arrow().dictionary_encode()
        cache_indices = self._entries(segments.dictionary)
        codes = segments.indices.to_numpy()
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts).take(codes)
        ids = self._ids.take(concat_ranges(starts.take(codes), lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(split_points, texts.offsets)],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any misses. ``words`` must be distinct."""
        # Arrow builds its hash table from the second argument, so pass the smaller array there.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(TextBatch.of(words.take(misses)))
        return cache_indices

    def _keep_first(self, n_words: int) -> None:
        """Evict all but the first ``n_words`` entries, as frequent words tend to be cached early."""
        self._words, self._bounds = self._words[:n_words], self._bounds[: n_words + 1]
        self._ids = self._ids[: self._bounds[-1]]

    def _remember(self, words: TextBatch) -> None:
        # To reduce per-string overhead, keep words joined if the tokenizer will split them anyway.
        is_boundary = ~_is_space_before_word(words)[words.offsets]
        batch_bounds = np.r_[0 : len(words) : _WORDS_PER_CALL, len(words)]
        is_boundary[batch_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        strings = (
            TextBatch(words.data, words.offsets[boundaries])
            .to_arrow()
            .view(pa.large_string())
        )
        strings, ids = strings.to_pylist(), []
        for start, end in pairwise(np.searchsorted(boundaries, batch_bounds).tolist()):
            (encoded,) = self._tokenizer.encode_batch_fast(
                [strings[start:end]], is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
        ids = np.array(ids, np.uint32)
        word_ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), words.offsets[1:]
        )
        self._words, self._bounds, self._ids = (
            pa.concat_arrays([self._words, words.to_arrow()]),
            np.concatenate([self._bounds, len(self._ids) + word_ends]),
            np.concatenate([self._ids, ids]),
        )


def _find_safe_split_points(texts: TextBatch) -> np.ndarray:
    """Find text boundaries, whitespace directly before a word, and ends of ASCII letter runs."""
    is_split = _is_space_before_word(texts)
    is_letter = is_ascii_letter(texts.data)
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (texts.data[1:] < 128)
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


def _is_space_before_word(texts: TextBatch) -> np.ndarray:
    """Return a mask of the whitespace bytes that directly precede a word in the same text.

    The mask has one extra entry for the end offset.
    """
    data = texts.data
    # In UTF-8, all non-ASCII whitespace starts with one of these lead bytes.
    may_be_whitespace = (
        (data <= ord(" ")) | (data == 0xC2) | (data - 0xE1 <= 0xE3 - 0xE1)
    )
    precedes_word = np.zeros(len(data) + 1, bool)
    precedes_word[:-2] = is_space(data[:-1]) & ~may_be_whitespace[1:]
    # Exclude the last byte of each text, since the next byte belongs to a different text.
    precedes_word[texts.offsets[1:] - 1] = False
    return precedes_word
