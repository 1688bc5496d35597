import copy
import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.made_up import (
    WORD_PATTERN,
    create_df,
    docs_from_texts,
    lower,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tripmill.llm import maxent
from tripmill.llm.language_model import _Head, count_tokens, train_language_model
from tripmill.llm.maxent import MaxEnt
from tripmill.llm.mixing import AdaGrad, train_with_parameter_mixing

SMALL_MAXENT = MaxEnt(branches=4, levels=2, hash_bits=6)


def tokens(text: str | None) -> list[str]:
    return [*WORD_PATTERN.findall(lower(text)), ""]


@pytest.fixture(scope="module")
def parameters() -> tuple:
    rng = np.random.default_rng(0)
    return rng.normal(size=SMALL_MAXENT.untrained().shape).astype(
        np.float32
    ), SMALL_MAXENT.priors(rng.integers(1, 50, 16))


def test_next_slot_probabilities_sum_to_one(parameters):
    sequences = np.array([[3, 9, 15, last_slot] for last_slot in range(16)], np.uint32)
    log_probs = SMALL_MAXENT.log10_chances(
        *parameters, sequences.ravel(), np.full(16, 4)
    ).reshape(16, 4)
    assert (10 ** log_probs[:, 3]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, :3], axis=0).max() < 1e-6


def test_gradient_matches_finite_differences(parameters):
    (weights, priors), rng = parameters, np.random.default_rng(1)
    batch = (rng.integers(0, 16, 60).astype(np.uint32), np.array([1, 25, 34]))
    (gradient,) = SMALL_MAXENT.gradients(weights, priors, *batch)
    direction = rng.normal(size=weights.shape).astype(np.float32)
    score_plus, score_minus = (
        SMALL_MAXENT.log10_chances(weights + step * direction, priors, *batch).sum()
        for step in (0.01, -0.01)
    )
    assert (gradient * direction).sum() == pytest.approx(
        (score_minus - score_plus) * math.log(10) / 0.02, rel=0.01
    )


def test_adagrad_step_updates_all_weights_without_full_copy():
    gradient = np.random.default_rng(2).normal(size=(100_001, 16)).astype(np.float32)
    optimizer = AdaGrad(np.zeros_like(gradient), rate=0.5, damping=10.0)
    tracemalloc.start()
    optimizer.step(gradient)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < gradient.nbytes / 4
    assert (
        optimizer.weights == -0.5 * gradient / np.sqrt(10 + gradient * gradient)
    ).all()


def test_parameter_mixing_weights_partitions_by_example_count(spark):
    def train_partition(weights, batches) -> int:
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        weights += len(ids)
        return len(ids)

    mixed_weights = train_with_parameter_mixing(
        spark.range(0, 9, 1, 3).filter("id < 4"),
        np.ones((50, 2), np.float32),
        train_partition,
    )
    assert (mixed_weights == 1 + (3 * 3 + 1 * 1) / 4).all()


@pytest.mark.parametrize("head_words", [1 << 18, 40])
def test_counts_are_exact_for_head_and_tail_tokens(spark, docs, rows, head_words):
    train_rows = rows[::2] + rows[20:21]
    counts = Counter(token for _, text, _ in train_rows for token in tokens(text))
    model = train_language_model(create_df(spark, train_rows), head_words=head_words)
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(model.head.tokens) <= head_words

    actual = check_and_drop_conflicting_columns(
        model.score(
            add_conflicting_columns(docs.withColumn("copy", docs.text), "score")
        )
    )
    assert Counter(
        (row["doc_id"], row["copy"], row["source"]) for row in actual
    ) == Counter(rows)
    for row in actual:
        doc_tokens, smoothed_total = (
            tokens(row["copy"]),
            model.train_tokens + len(counts) + 1,
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens),
            rel=1e-10,
        )
        assert -10 * len(doc_tokens) < row["score"] < 0


def test_learns_word_order_and_skip_grams(spark):
    def make_text(seed: int, matched: bool) -> str:
        rng = random.Random(seed)
        triples = [rng.choices(range(20), k=3) for _ in range(300)]
        return " ".join(
            f"open{a} any{b} close{a if matched else c}" for a, b, c in triples
        )

    model = train_language_model(
        docs_from_texts(
            spark, [make_text(seed, True) for seed in range(1500)]
        ).coalesce(2)
    )
    unseen_docs = docs_from_texts(
        spark, [make_text(9000, True), make_text(9000, False)]
    )
    held_out, mismatched = model.score(unseen_docs).sort("doc_id").collect()
    optimal_score = -600 * math.log10(20)
    assert optimal_score > held_out.score > (optimal_score + held_out.base_score) / 2
    assert mismatched.score < held_out.score - 150


@pytest.mark.parametrize("head_words", [1 << 18, 40])
def test_learns_bigrams_of_rare_words_with_shared_suffix(spark, head_words):
    def make_bigrams(swapped: bool) -> list[str]:
        return [f"first{i}ing second{i ^ swapped}ing" for i in range(50)]

    frequent_text = " ".join(f"common{i}" for i in range(2100))
    model = train_language_model(
        docs_from_texts(
            spark, [frequent_text, frequent_text, *make_bigrams(False)] * 60
        ),
        head_words=head_words,
    )
    scored = (
        model.score(docs_from_texts(spark, make_bigrams(False) + make_bigrams(True)))
        .sort("doc_id")
        .collect()
    )
    # Each pair of texts swaps its second words, so the pair's unigram counts are unchanged.
    seen_scores, swapped_scores = np.reshape(
        [row.score for row in scored], (2, 25, 2)
    ).sum(axis=2)
    assert (seen_scores > swapped_scores + 0.2).all()


@pytest.mark.parametrize("head_words", [1 << 18, 40, 0])
def test_model_scales_with_vocabulary_and_slot_masses_match_smoothed_counts(
    docs, rows, head_words
):
    counts = Counter(token.encode() for _, text, _ in rows for token in tokens(text))
    model = train_language_model(docs, SMALL_MAXENT, head_words=head_words)
    words = pa.array(list(counts))
    assert (
        model.shape.slots >= len(model.masses) >= len(counts)
        and model.weights.size > len(counts) / 2
    )
    slots, _ = model.layout.locate(words, model.head.ranks(words))
    smoothed_counts = np.bincount(
        slots, np.array(list(counts.values())) + 1, len(model.masses)
    )
    assert (
        model.masses
        == smoothed_counts + (np.arange(len(smoothed_counts)) >= len(model.head.tokens))
    ).all()


def test_empty_tables(spark, no_docs):
    model = train_language_model(no_docs)
    (scored,) = model.score(
        docs_from_texts(spark, ["never seen"]).select("text")
    ).collect()
    assert scored[:3] == (3, 0, 0)
    assert scored.score == pytest.approx(-3 * math.log10(2048))
    assert model.score(no_docs).collect() == []


def test_precomputed_factors_give_same_scores_without_calling_exp(
    parameters, monkeypatch
):
    weights, priors = parameters
    batch = (
        np.random.default_rng(3).integers(0, 16, 5000).astype(np.uint32),
        np.array([1, 4999]),
    )
    expected = SMALL_MAXENT.log10_chances(weights, priors, *batch)
    factors = copy.deepcopy(SMALL_MAXENT.for_scoring(weights))
    assert np.isfinite(
        SMALL_MAXENT.log10_chances(
            SMALL_MAXENT.for_scoring(100 * weights), priors, *batch
        )
    ).all()
    monkeypatch.setattr(np, "exp", None)
    assert SMALL_MAXENT.log10_chances(factors, priors, *batch) == pytest.approx(
        expected, abs=1e-5
    )
    assert factors.values.ctypes.data % 64 == 0


def test_gradient_matches_finite_differences_with_empty_root_branches(parameters):
    (weights, _), rng = parameters, np.random.default_rng(4)
    priors = SMALL_MAXENT.priors(rng.integers(1, 50, 7))
    batch = (rng.integers(0, 7, 60).astype(np.uint32), np.array([60]))
    (gradient,) = SMALL_MAXENT.gradients(weights, priors, *batch)
    direction = rng.normal(size=weights.shape).astype(np.float32)
    score_plus, score_minus = (
        SMALL_MAXENT.log10_chances(weights + step * direction, priors, *batch).sum()
        for step in (0.01, -0.01)
    )
    assert (gradient * direction).sum() == pytest.approx(
        (score_minus - score_plus) * math.log(10) / 0.02, rel=0.01
    )


@pytest.mark.parametrize("contexts", [MaxEnt().contexts, ((2,), (1, 3)), ((1,),)])
@pytest.mark.parametrize("slot_count", [300, 1300, 4096])
def test_shares_bigram_weight_lookups_without_changing_scores(
    contexts, slot_count, monkeypatch
):
    model = MaxEnt(hash_bits=10, contexts=contexts)
    rng = np.random.default_rng(5)
    weights = rng.normal(size=model.untrained().shape).astype(np.float32)
    slots = (rng.zipf(1.5, 40_000) % slot_count).astype(np.uint32)
    words = np.stack([slots * np.uint32(0xDEADBEEF), slots % 7])
    batch = (
        model.priors(rng.integers(1, 50, slot_count)),
        slots,
        np.array([1, 29_999, 10_000]),
        words,
    )
    expected = model.log10_chances(weights, *batch)
    take_rows = maxent._take_rows
    rows_read = []

    def take_rows_spy(table, rows, out=None):
        rows_read.append(len(rows))
        return take_rows(table, rows, out)

    monkeypatch.setattr(maxent, "_take_rows", take_rows_spy)
    assert (
        np.abs(model.log10_chances(model.for_scoring(weights), *batch) - expected).max()
        < 1e-5
    )
    assert sum(rows_read) < len(slots) * model.levels * (
        len(set(contexts) - {(1,)}) + 0.5
    )


def test_head_lookup_reuses_index_and_handles_hash_collisions(monkeypatch):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo") and zlib.crc32(
        b"codding"
    ) == zlib.crc32(b"gnu")
    words = [
        b"plumless",
        b"",
        b"buckeroo",
        b"gnu",
        *(b"word%d" % i for i in range(1000)),
    ]
    head = _Head(pa.array(words), np.ones(len(words), int))
    index_in = pc.index_in
    index_sizes = []

    def index_in_spy(values, value_set):
        index_sizes.append(len(value_set))
        return index_in(values, value_set)

    monkeypatch.setattr(pc, "index_in", index_in_spy)
    lookup_words = pa.array(
        [b"buckeroo", b"codding", b"word7", b"", b"unknown", b"gnu", b"plumless"]
    )
    for _ in range(3):
        assert head.ranks(lookup_words).tolist() == [2, -1, 11, 1, -1, 3, 0]
    assert sum(index_sizes) <= len(words)
