"""Batched byte-level BPE tokenization using a published rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tallyweir.llm.batches import lengths_to_offsets

# The pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The regex engine fails on very long whitespace runs, so they are encoded in chunks of this length.
_MAX_WHITESPACE_RUN = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file: one Base64 token and its id per line. The next id is the end-of-document token."""

    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a local rank file, defaulting to `DEFAULT_VOCABULARY_FILE` in the $TOKENIZER_DIR directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a rank file, or set TOKENIZER_DIR")
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
            ).read_bytes()
        )

    @property
    def end_id(self) -> int:
        return max(map(int, self.content.split()[1::2])) + 1

    @property
    def dtype(self) -> str:
        """The narrowest little-endian type that holds every token id."""
        return "<u2" if self.end_id < 1 << 16 else "<u4"

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.content).hexdigest()

    @property
    def ranks(self) -> dict[bytes, int]:
        fields = self.content.split()
        return dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2])))

    def encoding(
        self, special_tokens: Mapping[str, int] | None = None
    ) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens or {},
        )


def _buffer_to_array(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a buffer as a zero-copy Arrow binary array, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _array_to_buffer(array: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the array's data buffer and byte offsets. The inverse of `_buffer_to_array`."""
    offsets = np.frombuffer(array.buffers()[1], np.int64, len(array) + 1)
    return array.buffers()[2][: offsets[-1]], offsets


class Encoder:
    """A batch encoder that tokenizes each distinct word only once per batch.

    The split pattern always splits between a visible ASCII character and a space, so the segments between
    these boundaries produce the same tokens in any order.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._dtype = np.dtype(vocabulary.dtype)
        self._end_id = vocabulary.end_id
        # Random sentinels avoid collisions with input text. The first ends a text; the second only forces a split.
        self._end, self._pause = (f"<{uuid.uuid4().hex}>" for _ in range(2))
        self._encoding = vocabulary.encoding(
            {self._end: self._end_id, self._pause: self._end_id + 1}
        )
        ranks = vocabulary.ranks
        self._token_bytes = np.full(self._end_id + 1, len(self._end))
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: Sequence[bytes]) -> pa.Array:
        """Encode each UTF-8 text as packed ids plus the end token. Special-token literals are treated as plain text."""
        content = self._end.encode().join([b" ", *texts, b""])
        codes = np.frombuffer(content, np.uint8)
        boundaries = (
            np.flatnonzero((codes[1:] == 32) & (codes[:-1] > 32) & (codes[:-1] < 127))
            + 1
        )
        segments = _buffer_to_array(
            content, np.concatenate([[0], boundaries, [len(content)]])
        ).dictionary_encode()
        ids = np.frombuffer(
            _array_to_buffer(
                self._encode_each(segments.dictionary).take(segments.indices)
            )[0],
            self._dtype,
        )
        return _buffer_to_array(
            ids, (np.flatnonzero(ids == self._end_id) + 1) * ids.itemsize
        ).cast(pa.binary())

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        def split_whitespace_run(match: re.Match) -> str:
            return self._pause.join(
                match[0][start : start + _MAX_WHITESPACE_RUN]
                for start in range(0, len(match[0]), _MAX_WHITESPACE_RUN)
            )

        content, offsets = _array_to_buffer(segments)
        text = str(content, "utf-8")
        if np.diff(offsets).max() > _MAX_WHITESPACE_RUN:
            text = re.sub(r"\s{2,}", split_whitespace_run, text)
        ids = self._encoding.encode_to_numpy(text, allowed_special="all")
        ids = ids[ids <= self._end_id].astype(self._dtype)
        return _buffer_to_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ids.itemsize,
        )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the cached encoder shared by all tasks in a Python worker."""
    return Encoder(vocabulary)
