"""Batch tokenization that produces exactly the same ids as `tokenizers`, but several times faster.

A byte-level BPE tokenizer never merges a visible character with a following space. Texts can therefore
be split at those spaces, and each distinct word encoded only once. Ordinary words are encoded by
`tiktoken`, loaded with the same vocabulary, when it is guaranteed to apply the same merges.
"""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from tripmill.llm.words import SPACE, lengths_to_offsets, slices

TOKEN_ID = np.dtype("<u4")

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level vocabularies map these bytes to themselves, and the rest to characters starting at U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Words that are safe to concatenate, because pre-tokenization splits them at the same boundaries.
_BATCHABLE_PATTERN = r"(?s)^ .*[^\x00-\x20\x{85}\pZ]$"
# Libraries may use different Unicode versions, but agree on long-established scripts and punctuation.
_UNSAFE_CHAR_PATTERN = r"[^\x00-\x{52F}\x{2000}-\x{205F}]"
# Rank-based merging takes quadratic time in the word length.
_MAX_ORDINARY_BYTES = 256


def _can_split_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether tokenization preserves every byte and no token crosses a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            t.content.isascii() and " " not in t.content and not (t.lstrip or t.rstrip)
            for t in added_tokens
        )
    )


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert the merge list to a rank-based `tiktoken` encoding, or return None if their outputs could differ.

    They are equivalent if ids increase in merge order and each token's own bytes merge into that token.
    The only adjacent pair that can then form a token is the one in the merge list.
    """
    merged_tokens = [
        left + right
        for left, right in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    if merged_tokens != sorted(set(merged_tokens), key=vocabulary.get) or any(
        len(model.tokenize(token)) > 1 for token in merged_tokens
    ):
        return None
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    codepoint_to_byte = dict(enumerate(non_printable, start=0x100))
    tokens = (*pre_tokenizers.ByteLevel.alphabet(), *merged_tokens)
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces guaranteed to follow a visible character.

    In UTF-8, every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
    """
    split_mask = np.append(data == SPACE, False)
    split_mask[1:] &= data > SPACE
    split_mask[2:] &= data[:-1] != 0xC2
    split_mask[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)


def _get_data_and_offsets(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and offsets of an unsliced `large_string` or `large_binary` array."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return data[: offsets[-1]], offsets


class Encoder:
    """A tokenizer loaded from JSON that does not truncate, pad or add special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _can_split_at_spaces(self._tokenizer)
        tiktoken_encoding = (
            _to_tiktoken_encoding(self._tokenizer) if self._by_word else None
        )
        self._ordinary_ids = (
            tiktoken_encoding.encode_to_numpy if tiktoken_encoding else self._ids
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._unusual = "|".join(
            [
                _UNSAFE_CHAR_PATTERN,
                *(re.escape(token.content) for token in added_tokens),
            ]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID,
        )

    def _encode_joined(
        self, words: pa.Array, encode: Callable[[str], np.ndarray]
    ) -> pa.Array:
        data, word_offsets = _get_data_and_offsets(words)
        ids = encode(data.to_pybytes().decode())
        return slices(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets)
            * TOKEN_ID.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes."""
        is_batchable, needs_fallback = (
            np.asarray(pc.match_substring_regex(words, p))
            for p in (_BATCHABLE_PATTERN, self._unusual)
        )
        needs_fallback = needs_fallback | (
            pc.binary_length(words).to_numpy() > _MAX_ORDINARY_BYTES
        )
        ordinary_idx, fallback_idx, unbatched_idx = map(
            np.flatnonzero,
            (
                is_batchable & ~needs_fallback,
                is_batchable & needs_fallback,
                ~is_batchable,
            ),
        )
        encoded = [
            self._encode_joined(words.take(ordinary_idx), self._ordinary_ids),
            self._encode_joined(words.take(fallback_idx), self._ids),
            pa.array(
                [
                    self._ids(word).tobytes()
                    for word in words.take(unbatched_idx).to_pylist()
                ],
                pa.large_binary(),
            ),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(
                np.concatenate([ordinary_idx, fallback_idx, unbatched_idx]),
                kind="stable",
            )
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Invalid UTF-8 is replaced with U+FFFD."""
        texts = [
            text if text.isascii() else text.decode(errors="replace").encode()
            for text in texts
        ]
        if not self._by_word or not any(texts):
            encoded = [self._ids(text.decode()) for text in texts]
            return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        split_offsets = _find_split_offsets(data, text_offsets)
        words = slices(data, split_offsets).dictionary_encode()
        ids, word_offsets = _get_data_and_offsets(
            self._encode_words(words.dictionary.view(pa.large_string())).take(
                words.indices
            )
        )
        return (
            np.frombuffer(ids, TOKEN_ID),
            word_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID.itemsize,
        )


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the cached encoder shared by all tasks in a worker process.

    Tokenizer parallelism is off by default because Spark gives each worker process one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)
