"""Check each query over a directory of tables against a plain Python reference computed from the same files."""

import base64
import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import (
    test_decontamination,
    test_packing,
    test_quality_rules,
    test_sharding,
    test_simhash,
)
from tests.llm.test_chat import render_chatml
from tests.llm.test_language_model import tokens
from tests.llm.test_secret_scan import expected_pattern_spans
from tripmill.llm import queries
from tripmill.llm.quality_rules import QualityRules


@pytest.fixture(scope="module")
def table(data_root):
    return lambda name: pq.read_table(
        data_root / "sf0.001" / f"{name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="module")
def texts(table) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table("documents")}


@pytest.fixture(scope="module")
def run(spark, data_root):
    return lambda query: sorted(query(spark, str(data_root / "sf0.001")).collect())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_scan(run, texts):
    expected = []
    for doc_id, text in sorted(texts.items()):
        spans = expected_pattern_spans(text)
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                sha256(serialized),
                serialized,
                0,
            )
        )
    assert run(queries.secret_scan) == expected


def test_language_model_scores(run, texts):
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    n_train_tokens = sum(
        len(tokens(texts[doc_id])) for doc_id in texts.keys() - held_out
    )
    actual = run(queries.language_model_scores)
    expected = [
        (doc_id, doc_id in held_out, n_train_tokens) for doc_id in sorted(texts)
    ]
    assert [(row.doc_id, row.held_out, row.train_tokens) for row in actual] == expected
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_web_archive_round_trip(run, table):
    payloads = dict(
        sorted((row["page_id"], (row["html"] or "").encode()) for row in table("pages"))
    )
    max_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = []
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if page_id == max_ids[payload]
            else ("revisit", max_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert run(queries.web_archive_round_trip) == expected


def test_simhash_groups(run, texts):
    fingerprints = {
        doc_id: test_simhash.reference_simhash(text)
        for doc_id, text in sorted(texts.items())
    }
    clusters = test_simhash.brute_force_clusters(set(fingerprints.values()), 4)
    min_ids = {clusters[fp]: doc_id for doc_id, fp in reversed(fingerprints.items())}
    expected = [
        (doc_id, f"{fp % 2**64:016x}", min_ids[clusters[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    assert run(queries.simhash_groups) == expected


def test_quality_rule_verdicts(run, table):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in table("documents")]
    verdicts = test_quality_rules.brute_force_verdicts(rows, QualityRules())
    expected = [
        (doc_id, *metrics, kept, len(removed), remaining_words)
        for doc_id, _, *metrics, removed, remaining_words, kept in verdicts
    ]
    assert run(queries.quality_rule_verdicts) == sorted(expected)


def test_chat_transcripts(run, table):
    chats = {}
    for row in sorted(
        table("conversations"), key=lambda row: (row["conv_id"], row["turn"])
    ):
        chats[row["conv_id"]] = chats.get(row["conv_id"], "") + render_chatml(
            (row["role"], row["text"])
        )
    deduplicated = {
        text
        for text in chats.values()
        if not any(o != text and o.startswith(text) for o in chats.values())
    }
    actual = run(queries.chat_transcripts)
    assert Counter(row.text for row in actual) == Counter(deduplicated)
    assert all(
        row.text == chats[row.conv_id] and row.trained_chars < len(row.text)
        for row in actual
    )


def test_benchmark_contamination(run, table, texts):
    items = [(row["item_id"], row["text"]) for row in table("benchmark")]
    expected = []
    for doc_id, text in sorted(texts.items()):
        n_words, passages, ids = test_decontamination.brute_force_contamination(
            text, items
        ).values()
        n_matched_words = sum(
            passage["end_word"] - passage["first_word"] for passage in passages
        )
        expected.append(
            (
                doc_id,
                n_words,
                n_matched_words,
                len(ids),
                sha256(",".join(ids)),
                n_matched_words > 0,
            )
        )
    assert run(queries.benchmark_contamination) == expected


def test_packed_pieces(run, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    actual = run(queries.packed_pieces)
    ids = {
        i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for i, text in texts.items()
    }
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in actual
    )
    lengths = test_packing.validated_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in actual]
    )
    assert (
        sum(lengths) == sum(map(len, ids.values())) > 0.98 * 2048 * len(lengths)
        and max(lengths) <= 2048
    )


def test_balanced_shards(run, texts):
    actual = run(queries.balanced_shards)
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for i, text in sorted(texts.items())
    ]
    assert [row[:4] for row in actual] == expected
    assert test_sharding.validated_shard_sizes(actual) == sorted(
        len(actual[shard::16]) for shard in range(16)
    )


def test_quality_scores_agree_with_held_out_labels(run, table, texts):
    kept_by_id = {row.doc_id: row.kept for row in run(queries.quality_scores)}
    assert kept_by_id.keys() == texts.keys()
    for quality in (0, 1):
        predictions = [
            kept_by_id[row["doc_id"]]
            for row in table("labels")
            if row["quality"] == quality
        ]
        assert predictions.count(bool(quality)) >= 0.95 * len(predictions)
