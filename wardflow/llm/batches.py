"""NumPy views of the Arrow text batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use tens of bytes per byte of text, so process batches in chunks of this size.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_MIX_MULTIPLIER = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class TextBatch:
    """Byte strings in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def chunks(self, max_bytes: int = CHUNK_BYTES) -> Iterator[TextBatch]:
        """Yield chunks of whole texts up to ``max_bytes``. An oversized text gets its own chunk."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1
            )
            end = max(start + 1, int(max_end))
            offsets = self.offsets[start : end + 1]
            yield TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = end

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each byte position. ``positions`` must be sorted ascending."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of maximal true runs in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1

    def words(self) -> tuple[TextBatch, np.ndarray]:
        """Return ``(words, bounds)``, where text ``i`` has words ``bounds[i]:bounds[i + 1]``."""
        word_mask = ~is_space(self.data)
        starts, ends = self.runs(word_mask)
        words = TextBatch(self.data[word_mask], lengths_to_offsets(ends - starts))
        return words, np.searchsorted(starts, self.offsets)

    def lower(self) -> TextBatch:
        """Return a batch with ASCII letters converted to lowercase."""
        is_upper = self.data - ord("A") < 26
        return TextBatch(self.data | (is_upper.view(np.uint8) * 32), self.offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 32) - ord("a") < 26


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values[bounds[i]:bounds[i + 1]]`` for each ``i``. Requires integers or booleans."""
    return np.diff(lengths_to_offsets(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_MIX_MULTIPLIER)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """A 64-bit polynomial rolling hash that hashes any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        terms = np.cumprod(np.full(len(values) + 1, _BASE, np.uint64))
        terms[0] = 0
        terms[1:] *= values.astype(np.uint64) + np.uint64(1)
        self._sums = np.cumsum(terms, out=terms)
        self._shifts = np.cumprod(np.full(len(values) + 1, _INVERSE_BASE, np.uint64))

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` values."""
        return self.spans(slice(None, -width), slice(width, None))


def map_texts(
    texts: Column,
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a binary column in chunks. It must return one value per text."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in TextBatch.of(batch).chunks(chunk_bytes)]
        )

    return arrow_udf(apply, return_type)(texts)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
