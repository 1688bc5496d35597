from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import (
    docs_from_texts,
    generate_text,
    vocabulary,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tripmill.llm.quality_classifier import train_quality_classifier
from tripmill.llm.weak_labels import LabelModel


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(seed, 80).split()
    variants = (
        " ".join(f"{word}@@" for word in words),
        " ".join(f"{word.upper()}?!" for word in words),
        " / ".join(words),
        " ".join(word for word in words[:12] for _ in range(9)),
    )
    return variants[seed % len(variants)]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [generate_text(seed, 20 + seed % 200) for seed in range(500)] + [
        generate_corrupted_text(seed) for seed in range(120)
    ]
    return train_quality_classifier(
        docs_from_texts(spark, [None, *texts, *[generate_corrupted_text(0)] * 300]),
        max_training_texts=400,
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5, 0.3])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 6)) < accuracies, 1, -1)
        * (rng.random((50_000, 6)) < 0.6)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.good_share == pytest.approx(0.7, abs=0.02)


def test_generalizes_to_unseen_texts_and_vocabulary(spark, classifier):
    clean_texts = [
        generate_text(1000 + seed, 15 + seed, vocabulary(seed % 2))
        for seed in range(60)
    ]
    scored = classifier.score(
        docs_from_texts(
            spark,
            clean_texts + [generate_corrupted_text(2000 + seed) for seed in range(60)],
        )
    ).collect()
    assert all(row.kept == (row.doc_id < 60) for row in scored)


def test_duplicates_do_not_bias_label_model(classifier):
    assert classifier.labels.good_share == pytest.approx(500 / 621, abs=0.02)


def test_handles_edge_case_rows(classifier, docs, rows):
    actual = check_and_drop_conflicting_columns(
        classifier.score(add_conflicting_columns(docs, "score", "kept"), threshold=0.0)
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in actual
    ) == Counter(rows)
    assert all(row["kept"] and 0 <= row["score"] <= 1 for row in actual)
    assert {row["score"] for row in actual if not (row["text"] or "").strip()} == {0}
    assert len({(row["text"], row["score"]) for row in actual}) == len(
        {row["text"] for row in actual}
    )
    assert max(actual, key=lambda row: len(row["text"] or ""))["score"] > 0.9
    assert np.isfinite(
        train_quality_classifier(add_conflicting_columns(docs)).weights
    ).all()


def test_empty_tables(spark, no_docs):
    untrained = train_quality_classifier(no_docs)
    assert untrained.score(docs_from_texts(spark, ["some words"])).first().score == 0.5
    assert untrained.score(no_docs).collect() == []
