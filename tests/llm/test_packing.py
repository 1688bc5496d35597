import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_df,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tripmill.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    plan_packing,
    pack_pieces,
)
from tripmill.llm.queries import tokenizer_file
from tripmill.llm.tokens import Encoder

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
TEXT_FRAGMENTS = [
    *"aé1.'s \n\t \u0085 　 \x1f日😀«",
    " ",
    "  ",
    "'ll",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str())


def assert_token_ids_equal(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted sequence lengths after pairing large pieces and packing the rest best-fit decreasing."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if paired_length := max(
            (
                length
                for length in large_lengths
                if sequence_lengths[-1] + length <= capacity
            ),
            default=0,
        ):
            large_lengths.remove(paired_length)
            sequence_lengths[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        ):
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def validated_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Assert that sequence ids and offsets are contiguous, then return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_token_ids_equal(encoder, tokenizer, texts)


def test_encoding_matches_tokenizer_across_unicode_ranges(encoder, tokenizer):
    characters = map(
        chr,
        [
            *range(0x900),
            *range(0x1600, 0x1900),
            *range(0x1F00, 0x2200),
            0x3000,
            0xFEFF,
            0x1E4F0,
        ],
    )
    assert_token_ids_equal(
        encoder,
        tokenizer,
        [f"a b{c}c 1{c}2 !{c}? {c}{c} '{c}  {c}  d" for c in characters],
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    other_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert_token_ids_equal(
        Encoder(other_tokenizer.to_str()),
        other_tokenizer,
        [text or "" for text in EDGE_CASE_TEXTS[:-2]],
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(encoder, tokenizer):
    # Synthetic text, deliberately corrupted for this test.
    assert (
        encoder.encode([b"ab \xff\xc3 cd"])[0].tolist()
        == tokenizer.encode("ab �� cd").ids
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=120)
        )
    )
)
def test_packing_plan_matches_sequential_reference(case):
    capacity, lengths = case
    placements = [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, _, n_pieces, first_sequence, per_sequence, offset in plan_packing(
            Counter(lengths), capacity
        )
        for i in range(n_pieces)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert validated_sequence_lengths(placements) == reference_sequence_lengths(
        lengths, capacity
    )


def test_documents_round_trip_through_packed_sequences(docs, rows, tokenizer):
    pieces = tokenize_and_split(
        add_conflicting_columns(docs, "length", "offset"),
        tokenizer_file(),
        end_id=7,
        capacity=121,
    )
    packed = pack_pieces(pieces, capacity=121)
    actual = check_and_drop_conflicting_columns(packed)
    expected = []
    for doc_id, text, source in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        ends = range((len(ids) - 1) % 121 + 1, len(ids) + 1, 121)
        for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            expected.append(
                (
                    doc_id,
                    source,
                    piece,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    assert Counter(tuple(row.values())[:6] for row in actual) == Counter(expected)
    placements = [(row["sequence_id"], row["offset"], row["length"]) for row in actual]
    assert validated_sequence_lengths(placements) == reference_sequence_lengths(
        [row[4] for row in expected], 121
    )
    sequences = assemble_sequences(packed).collect()
    unpacked_pieces = (
        ids.tobytes()
        for row in sequences
        for ids in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    )
    assert Counter(unpacked_pieces) == Counter(row[5] for row in expected)


def test_handles_skewed_piece_lengths(spark):
    rng = random.Random(3)
    lengths = [rng.choice([30, 30, 4, rng.randint(1, 30)]) for _ in range(3000)]
    packed = pack_pieces(
        create_df(
            spark,
            [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
            PIECES_SCHEMA,
        ),
        30,
    )
    assert validated_sequence_lengths(
        packed.select("sequence_id", "offset", "length").collect()
    ) == reference_sequence_lengths(lengths, 30)


@pytest.mark.parametrize("length", [None, 0, 31])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 30"):
        pack_pieces(create_df(spark, [(1, 0, length)], PIECES_SCHEMA), 30)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(no_docs, tokenizer_file(), 0))
        ).collect()
        == []
    )
