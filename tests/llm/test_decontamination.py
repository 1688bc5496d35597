"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import re
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.made_up import (
    create_df,
    docs_from_texts,
    lower,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tripmill.llm.decontamination import (
    MAX_WINDOW_BYTES,
    drop_contaminated,
    find_contamination,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
QUESTION = "Which Élan of the 12 northern rivers runs past Mount Orrin before it meets the sea at Vell?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (
        10,
        "runs past mount orrin before it meets the sea at vell and then turns sharply west",
    ),
    (3, "Blue quartz!"),
    (3, "tock tick"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
    (6, "tick tock " * 6),
]
CONTAMINATED_TEXTS = [
    "😀 é "
    + QUESTION.replace(" ", " -\n").replace("rivers", "RIVERS")
    + " and then turns sharply west, blue_quartz",
    "Which Élan of the 12 northern rivers runs past. Which élan of the 12 northern rivers runs past Mount",
    "deepblue quartz, blue quartzite, a nameless item, blue",
    "quartz",
    generate_text(4, 30_000) + QUESTION,
]


def brute_force_contamination(
    text: str | None, benchmark: list[tuple] = BENCHMARK_ITEMS
) -> dict:
    matches = list(WORD_PATTERN.finditer(lower(text)))
    words = [match[0] for match in matches]
    contaminated_positions = set()
    item_ids = set()
    for item_id, item_text in benchmark:
        item_words = WORD_PATTERN.findall(lower(item_text))
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(matches)):
            if tuple(words[start : start + width]) in ngrams:
                contaminated_positions.update(range(start, start + width))
                item_ids.add(item_id)
    spans = [
        list(span)
        for is_contaminated, span in groupby(
            range(len(matches)), contaminated_positions.__contains__
        )
        if is_contaminated
    ]
    passages = [
        {
            "first_word": span[0],
            "end_word": span[-1] + 1,
            "start": matches[span[0]].start(),
            "end": matches[span[-1]].end(),
        }
        for span in spans
    ]
    return {
        "n_words": len(matches),
        "passages": passages,
        "items": sorted(map(str, item_ids - {None})),
    }


@pytest.fixture(scope="module")
def items(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.fixture(scope="module")
def corpus(rows) -> list[tuple]:
    injected_rows = [(100 + i, text, None) for i, text in enumerate(CONTAMINATED_TEXTS)]
    return [*rows, *injected_rows, injected_rows[0], (None, QUESTION, None)]


@pytest.mark.parametrize("max_window_bytes", [MAX_WINDOW_BYTES, 400])
def test_matches_brute_force_with_single_or_multiple_automata(
    spark, corpus, items, max_window_bytes
):
    docs = add_conflicting_columns(create_df(spark, corpus), "items", "n_words")
    actual = check_and_drop_conflicting_columns(
        find_contamination(docs, items, max_window_bytes=max_window_bytes)
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in actual
    ) == Counter(corpus)
    assert all(row == row | brute_force_contamination(row["text"]) for row in actual)
    assert {tuple(row["items"]) for row in actual if row["doc_id"] == 100} == {
        ("10", "2", "3")
    }


def test_drops_only_contaminated_rows_in_one_scan(spark, corpus, items):
    clean_df = drop_contaminated(
        add_conflicting_columns(create_df(spark, corpus)), items
    )
    expected = [
        row for row in corpus if not brute_force_contamination(row[1])["passages"]
    ]
    assert Counter(
        tuple(row.values()) for row in check_and_drop_conflicting_columns(clean_df)
    ) == Counter(expected)
    plan = clean_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan


def test_questions_and_answers_match_separately(spark):
    benchmark = create_df(
        spark,
        [("q", "one two three", "four five")],
        "item_id string, question string, answer string",
    )
    docs = docs_from_texts(spark, ["two three four", "Four, five.", "one two three"])
    actual = (
        find_contamination(docs, benchmark, ["question", "answer"], window=3)
        .sort("doc_id")
        .collect()
    )
    assert [row["items"] for row in actual] == [[], ["q"], ["q"]]


def test_empty_tables(docs, no_docs, items):
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert find_contamination(no_docs, items).collect() == []
