import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.made_up import (
    WORD_PATTERN,
    create_df,
    lower,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tripmill.llm.pigeonring import Ring, link_fingerprints
from tripmill.llm.simhash import drop_near_duplicates, near_duplicate_groups

ALL_BITS = (1 << 64) - 1


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if left not in components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    return reference_components(
        fingerprints,
        (
            p
            for p in combinations(fingerprints, 2)
            if ((p[0] ^ p[1]) & ALL_BITS).bit_count() <= max_distance
        ),
    )


@pytest.fixture(scope="module")
def corpus(rows) -> list[tuple]:
    """Edge-case rows plus near and exact duplicates. The exact duplicates make up a third of all rows."""
    original = generate_text(50, 1500)
    near_duplicates = [
        (200 - n, f"{original[: 40 * n]} edit {original[40 * n :]}", None)
        for n in range(12)
    ]
    exact_duplicates = [
        (300 + n % 25, generate_text(51, 60), str(n)) for n in range(26)
    ]
    return [*rows, *near_duplicates, (None, original, None), *exact_duplicates]


@pytest.fixture(scope="module")
def expected(corpus) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text, _ in corpus]
    clusters = brute_force_clusters(set(fingerprints), 4)
    member_ids = [
        [
            row[0]
            for row, other in zip(corpus, fingerprints, strict=True)
            if other in clusters[fp]
        ]
        for fp in fingerprints
    ]
    min_ids = [min(set(ids) - {None}, default=None) for ids in member_ids]
    return [
        (row[0], row[2], fp, min_id, clusters[fp])
        for row, fp, min_id in zip(corpus, fingerprints, min_ids, strict=True)
    ]


def test_groups_match_brute_force(spark, corpus, expected):
    actual = check_and_drop_conflicting_columns(
        near_duplicate_groups(
            add_conflicting_columns(create_df(spark, corpus), "fingerprint")
        )
    )
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        row[:4] for row in expected
    )
    assert max(len(row[4]) for row in expected) > 3


@pytest.mark.usefixtures("any_join_plan")
def test_deduplication_keeps_one_row_per_group(spark, corpus, expected, capsys):
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(create_df(spark, corpus))
    )
    deduplicated_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("row#" in columns for columns in shuffle_inputs) == 1
    actual = [
        tuple(row.values())
        for row in check_and_drop_conflicting_columns(deduplicated_df)
    ]
    expected_by_row = dict(zip(corpus, expected, strict=True))
    assert Counter(expected_by_row[row][4] for row in actual) == Counter(
        {row[4] for row in expected}
    )
    assert all(row[0] == expected_by_row[row][3] for row in actual)


@pytest.mark.parametrize(
    ("distance", "key_length", "block_size"),
    [(4, None, 1024), (4, 2, 8), (4, 4, 16), (7, 3, 64), (1, None, 4), (0, None, 4)],
)
def test_components_match_brute_force_across_key_lengths_and_block_sizes(
    spark, distance, key_length, block_size
):
    rng = random.Random(distance)

    def flip_random_bits(centre: int, n_bits: int) -> int:
        return to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
        )

    centres = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints = {
        flip_random_bits(centre, n_bits)
        for centre in centres
        for n_bits in (0, distance, distance + 1)
    }
    fingerprints |= {
        flip_random_bits(centres[5], rng.randint(2, 6)) for _ in range(300)
    } | {rng.getrandbits(24) for _ in range(200)}
    df = create_df(spark, [(value,) for value in fingerprints], "fingerprint bigint")
    edges = link_fingerprints(df, distance, key_length, block_size).collect()
    assert reference_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, distance
    )


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(0, 63), max_size=4), st.integers(1, 5))
def test_pairs_within_distance_share_key_with_all_chain_prefixes_in_budget(
    bits, key_length
):
    ring = Ring(4)
    diff_mask = sum(1 << bit for bit in bits)
    assert any(
        all(
            (diff_mask & sum(ring.halves(start, n))).bit_count() <= ring.budget(n)
            for n in range(1, 6)
        )
        for start, mask in ring.keys(key_length)
        if not diff_mask & mask
    )


def test_key_length_grows_with_corpus_size():
    assert [Ring(4).key_length(10**exponent) for exponent in (3, 8, 9, 11, 13)] == [
        2,
        2,
        3,
        4,
        5,
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
