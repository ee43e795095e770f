"""NumPy views of the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `size` bytes of `column` plus one row, which bounds a task's memory."""
    for batch in batches:
        part = (
            lengths_to_offsets(pc.binary_length(batch[column]).fill_null(0).to_numpy())[
                :-1
            ]
            // size
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        ):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as bytes; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a bijection of unsigned 64-bit values in which every bit affects all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordSpans:
    """The runs between ASCII white space in several texts, as positions in one buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `first[t]` up to `first[t + 1]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(self.data, np.uint8)
        blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def _read(self, positions: np.ndarray, length: int) -> np.ndarray:
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return (
            eight_bytes[positions]
            & _BYTE_MASKS[np.minimum(self.ends - positions, length)]
        )

    def prefixes(self, length: int) -> np.ndarray:
        """Up to the first `length` bytes of each word, at most eight, as one number."""
        return self._read(self.starts, length)

    def hashes(self) -> np.ndarray:
        """A hash of each word's length and outer sixteen bytes: equal for equal words, rarely for others."""
        tails = self._read(np.maximum(self.ends - 8, self.starts), 8)
        return splitmix64_finalize(
            splitmix64_finalize(
                self.prefixes(8) + (self.ends - self.starts).astype(np.uint64)
            )
            + tails
        )
