"""All credentials in these tests are fake; most come from a seeded random generator."""

import random
import re
import string
from collections import Counter

import pytest

from tests.llm.made_up import (
    create_df,
    docs_from_texts,
    generate_text,
    vocabulary,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tripmill.llm import randomness
from tripmill.llm.secret_scan import (
    compute_rejection_thresholds,
    find_secrets,
    redact_secrets,
)

BASE62 = string.digits + string.ascii_letters
HEX = "3f9a0c7be1d24856a7f0b93c5e8d1246"
PATTERN_SECRET_TEXTS = [
    "é😀 PassWord\" :  'hunter2=x' and API_KEY=abcdef, apikey: 12345 passwd=toolong.value",
    "token=token:abcdefgh secret=secret=abc toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh",
    "AKIA" + "EXAMPLE0" * 2 + " AKIA" + "SHORT" * 3 + " xAKIAAKIA" + "Z9" * 6 + "y",
    f"{HEX[:23]} {HEX[:24]} g{HEX}g token = {HEX}",
    generate_text(3, 30_000) + f" secret:{HEX}",
]


def key(seed: int, length: int, alphabet: str = BASE62) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def expected_pattern_spans(text: str) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_random_tokens(df) -> set[str]:
    return {
        row.text[s.start : s.end]
        for row in df.collect()
        for s in row.secrets
        if s.kind == "random"
    }


def test_pattern_spans_match_reference_regexes_on_edge_cases(spark, rows):
    input_rows = [
        *rows,
        *((100 + i, text, None) for i, text in enumerate(PATTERN_SECRET_TEXTS)),
    ]
    actual = check_and_drop_conflicting_columns(
        find_secrets(add_conflicting_columns(create_df(spark, input_rows), "secrets"))
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in actual
    ) == Counter(input_rows)
    for row in actual:
        spans = [
            tuple(span.values()) for span in row["secrets"] if span["kind"] != "random"
        ]
        assert spans == expected_pattern_spans(row["text"] or "")
        assert bool(row["secrets"]) == (row["text"] in PATTERN_SECRET_TEXTS)


def test_detects_keys_and_ignores_long_words(spark):
    keys = [key(seed, 24 + seed % 40) for seed in range(200)]
    words = [
        "".join(random.Random(seed).choices(vocabulary(0, 500), k=7))
        for seed in range(300)
    ]
    patterns = [
        string.ascii_letters,
        "Ab1" * 12,
        "0123456789" * 4,
        "AbstractSingletonProxyFactoryBean",
    ]
    texts = [
        f"é {token} and {generate_text(1, 5)}"
        for token in (*keys, *words, *map(str.title, words), *patterns)
    ]
    detected = collect_random_tokens(find_secrets(docs_from_texts(spark, texts)))
    assert detected <= set(keys) and len(detected) >= 0.97 * len(keys)


def test_detects_short_keys_and_ignores_same_length_words(spark):
    keys = [
        key(seed, 14 + seed % 6, alphabet)
        for seed in range(120)
        for alphabet in (BASE62, BASE62 + "+/")
    ]
    words = [key(seed, 14 + seed % 6, "etaoinshr") for seed in range(600)]
    detected = collect_random_tokens(
        find_secrets(docs_from_texts(spark, [*keys, *words, *map(str.title, words)]))
    )
    assert detected <= set(keys) and len(detected) >= 0.97 * len(keys)


def test_short_token_redaction_depends_on_bit_capacity(spark):
    too_few_bits = [key(1, 13), HEX[:19], key(2, 19, string.digits)]
    texts = [
        f"use {key(5, 14)} here",
        f"org/web_hooks/{key(5, 14)}/send_message_to_everyone",
        *too_few_bits,
    ]
    redacted = [
        row.text
        for row in redact_secrets(docs_from_texts(spark, texts))
        .sort("doc_id")
        .collect()
    ]
    assert redacted == [
        "use [REDACTED] here",
        "org/web_hooks/[REDACTED]/send_message_to_everyone",
        *too_few_bits,
    ]


def test_detects_key_inside_path(spark):
    assert collect_random_tokens(
        find_secrets(docs_from_texts(spark, [f"org/web_hooks/{key(5, 32)}/send"]))
    ) == {key(5, 32)}


def test_thresholds_follow_benjamini_hochberg_per_length_and_ignore_duplicates(spark):
    biased = BASE62 + string.ascii_lowercase * 2
    tokens = [
        key(seed, length, biased if seed % 2 else BASE62)
        for seed in range(150)
        for length in (24, 80)
    ]
    detected = collect_random_tokens(
        find_secrets(docs_from_texts(spark, tokens), false_discovery_rate=0.1)
    )
    for length in (24, 80):
        family = [
            t
            for t in tokens
            if len(t) == length and randomness.infer_encoding(t) == "base62"
        ]
        p_values = sorted(
            randomness.combined_p_value(token, "base62") for token in family
        )

        def count_rejections(fdr: float) -> int:
            return max(
                rank
                for rank, p in enumerate(p_values, 1)
                if p <= fdr * rank / len(family)
            )

        assert (
            count_rejections(0.092)
            <= len(set(family) - detected)
            <= count_rejections(0.1)
        )
    thresholds = compute_rejection_thresholds(docs_from_texts(spark, tokens), 0.1)
    assert thresholds["base62", 5] > thresholds["base62", 7]
    assert (
        compute_rejection_thresholds(
            docs_from_texts(spark, tokens + tokens[:1] * 300), 0.1
        )
        == thresholds
    )


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_randomness_tests_rarely_reject_random_tokens(encoding):
    alphabet = "".join(randomness.ENCODINGS[encoding])
    assert randomness.infer_encoding(alphabet) == encoding
    assert (
        sum(
            randomness.combined_p_value(key(seed, 32, alphabet), encoding) < 0.005
            for seed in range(1000)
        )
        <= 15
    )


def test_each_randomness_test_detects_its_target_pattern():
    assert randomness.uniformity_test(Counter("0a" * 20), string.hexdigits[:16]) < 1e-9
    assert randomness.runs_test([0, 15, 3, 9] * 10, 16) < 1e-6
    assert randomness.serial_correlation_test(list(range(40))) < 1e-6
    for statistic, dof in [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]:
        assert randomness.chi_squared_tail(statistic, dof) == pytest.approx(
            0.05, abs=1e-4
        )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, rows):
    secret_row = (500, f'é token = "{HEX}" then {key(7, 40)}. {HEX}', "host")
    actual = check_and_drop_conflicting_columns(
        redact_secrets(add_conflicting_columns(create_df(spark, [*rows, secret_row])))
    )
    redacted_row = (500, 'é [REDACTED]" then [REDACTED]. [REDACTED]', "host")
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        [*rows, redacted_row]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_secrets(no_docs).collect() == redact_secrets(no_docs).collect() == []
