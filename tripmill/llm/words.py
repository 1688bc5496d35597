"""Vectorized word tokenization, using offsets into a shared buffer instead of Python strings."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Tables for `bytes.translate` that map word delimiters to spaces. Lowercasing only affects ASCII letters.
CASE_PRESERVING_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of `data` between consecutive offsets as a zero-copy Arrow array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


class Words:
    """A tokenized batch of UTF-8 texts, with words indexed consecutively across the batch.

    `data` holds the texts after applying `table`, each surrounded by spaces. `starts` and `ends`
    are the words' byte offsets in it. Text `t` begins at offset `text_starts[t]` and contains
    `counts[t]` words, starting at word index `bounds[t]`.
    """

    def __init__(self, texts: Sequence[bytes], table: bytes):
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(table), np.uint8
        )
        self._inside = self.data != SPACE
        word_boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spaced(self) -> bytes:
        """All words joined by single spaces, with one leading and one trailing space."""
        return self.data[
            np.concatenate([[True], self._inside[1:] | self._inside[:-1]])
        ].tobytes()

    @cached_property
    def spaces(self) -> np.ndarray:
        """The offsets of the spaces in `spaced`. Word `i` follows space `i`."""
        return lengths_to_offsets(self.ends - self.starts + 1)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary index and the vocabulary."""
        encoded = slices(self.spaced, self.spaces).dictionary_encode()
        return encoded.indices.to_numpy(), pc.binary_replace_slice(
            encoded.dictionary, 0, 1, b""
        ).cast(pa.binary())

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.bincount(self.owners, values, minlength=len(self.counts))

    def in_repeated_window(self, codes: np.ndarray, n: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs at least twice in the same text."""
        ngram_starts = expand_ranges(
            self.bounds[:-1], np.maximum(self.counts - n + 1, 0)
        )
        hashes = self.owners.astype(np.uint64)
        for offset in range(min(n, len(codes))):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes[: len(codes) - offset] += codes[offset:].view(np.uint32)
        # Hashing filters out nearly all n-grams. Compare the remaining candidates exactly to rule out collisions.
        ngram_starts = ngram_starts[_is_duplicated(pa.array(hashes[ngram_starts]))]
        ngrams = np.column_stack(
            [
                self.owners[ngram_starts].astype(np.int32),
                *(codes[ngram_starts + i] for i in range(n)),
            ]
        )
        ngram_starts = ngram_starts[
            _is_duplicated(
                slices(ngrams.ravel(), np.arange(len(ngram_starts) + 1) * 4 * (n + 1))
            )
        ]
        mask = np.zeros(len(codes), bool)
        for offset in range(n):
            mask[ngram_starts + offset] = True
        return mask


def _is_duplicated(values: pa.Array) -> np.ndarray:
    codes = values.dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
