"""Tests for the corpus pipeline. The documents, benchmark item and credential are synthetic."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import create_df, generate_text, add_conflicting_columns
from tripmill.llm.queries import read_table, tokenizer_file
from tripmill.sources.scratch import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = (
    "which of the twelve northern rivers runs past the old mill before it meets the sea"
)
CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, n_words).replace("\n", " ")
    for doc_id, n_words in enumerate([300] * 10 + [6000])
}
DIRTY_TEXTS = {
    20: None,
    21: "too short",
    22: CLEAN_TEXTS[0],
    23: CLEAN_TEXTS[10] + " more",
    24: f"{generate_text(24, 100)} {BENCHMARK_ITEM.title()}",
    25: f"{CLEAN_TEXTS[1][:200]} password = made-up-value",
    None: generate_text(26, 100).replace("\n", " "),
}


def write_input_tables(spark, input_dir, texts: list[tuple]) -> str:
    rows = [(doc_id, text, None, "site", len(text or "")) for doc_id, text in texts]
    add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "kept", "length"
    ).write.parquet(f"{input_dir}/documents.parquet")
    create_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list:
    texts = [
        (doc_id, f"Home | About | Contact\n{text}")
        for doc_id, text in CLEAN_TEXTS.items()
    ]
    input_dir = write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*texts, texts[3], *DIRTY_TEXTS.items()],
    )
    outputs = [read_table(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], input_dir)))
    return outputs


def test_each_stage_drops_only_expected_documents(outputs):
    ids = [{row.doc_id for row in output.collect()} for output in outputs]
    assert [before - after for before, after in pairwise(ids)] == [
        {20, 21},
        {22, 23},
        {24},
        set(),
        set(),
    ]
    for output in outputs[1:-1]:
        assert output.dtypes == outputs[0].dtypes
        assert all(
            row.n_chars == len(row.text) and row.KEPT == "mine"
            for row in output.collect()
        )


def test_sequences_decode_to_cleaned_texts(outputs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids_by_doc = defaultdict(list)
    for row in outputs[-1].sort("piece").collect():
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        assert row.offset + row.length <= 2048
    expected = CLEAN_TEXTS | {
        25: f"{CLEAN_TEXTS[1][:200]} [REDACTED]",
        None: DIRTY_TEXTS[None],
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows_in_isolation(spark, rows, tmp_path, stage):
    input_dir = write_input_tables(spark, tmp_path, [row[:2] for row in rows])
    edge_case_columns = {"source": lit(None).cast("string"), "tags": expr("map(1, 2)")}
    docs = read_table(spark, input_dir, "documents").withColumns(edge_case_columns)
    row_counts = Counter(row.doc_id for row in stage(spark, docs, input_dir).collect())
    n_null_text = row_counts[0]
    n_regular = row_counts[19]
    n_duplicate = row_counts[20]
    assert n_null_text == (0 if stage is corpus_pipeline.quality_rules else 1)
    assert (n_regular, n_duplicate) == (
        1,
        1 if stage is corpus_pipeline.near_duplicates else 2,
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).collect()
        == []
    )
