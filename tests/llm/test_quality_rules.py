import string
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.llm.made_up import (
    WORD_PATTERN,
    create_df,
    docs_from_texts,
    lower,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tripmill.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    evaluate_documents,
)

RULES = QualityRules(max_line_documents=3)
FOOTER = "All rights reserved, 2025. Do not copy any part of this page without asking us for it first, please."


def generate_body(seed: int, n_words: int) -> str:
    return " ".join(
        f"w{chr(97 + seed % 26)}{chr(97 + seed // 26)}{i}" for i in range(n_words)
    )


def normalize_line(line: str) -> str:
    normalized = "".join(
        "0" if c in string.digits else c for c in line if c not in string.punctuation
    )
    return " ".join(
        WORD_PATTERN.findall(lower(normalized)) or WORD_PATTERN.findall(line)
    )


def brute_force_verdicts(rows: list[tuple], rules: QualityRules) -> list[tuple]:
    docs_by_line = defaultdict(set)
    limit = rules.max_line_documents
    for doc_id, text, host in rows:
        doc_key = (doc_id if rules.count_copies else None, text or "")
        for line in (text or "").split("\n"):
            docs_by_line[host, normalize_line(line)].add(doc_key)
    verdicts = []
    for doc_id, text, host in rows:
        words, lines = WORD_PATTERN.findall(text or ""), (text or "").split("\n")
        nonblank_lines = [line for line in lines if WORD_PATTERN.search(line)]
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        hosts = {other_host for _, other_text, other_host in rows if other_text == text}
        boilerplate = {
            line
            for line in nonblank_lines
            for h in hosts
            if len(docs_by_line[h, normalize_line(line)]) > limit
        }
        removed = tuple(i for i, line in enumerate(lines) if line in boilerplate)
        remaining_words = len(words) - sum(
            len(WORD_PATTERN.findall(lines[i])) for i in removed
        )
        kept = not failed and not (
            removed and (remaining_words < 10 or remaining_words < 0.3 * len(words))
        )
        n_symbols = sum(c in "#*$%&|<>" for c in text or "")
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(nonblank_lines) - len(set(nonblank_lines)),
            len(repeated),
        )
        verdicts.append(
            (doc_id, host, *metrics, failed, removed, remaining_words, kept)
        )
    return verdicts


@pytest.fixture(scope="module")
def site(rows) -> list[tuple]:
    """Edge-case rows plus footer variants: over the limit for "shop" and the null host, at the limit for "blog"."""
    footers = [
        FOOTER,
        FOOTER.upper(),
        FOOTER.replace("2025", "1999"),
        "  " + FOOTER.replace(",", " ;") + "\r",
    ]
    hosts = ["shop"] * 6 + [None] * 4 + ["blog"] * 3
    pages = [
        (
            100 + n,
            f"{generate_body(n, 30)}\n\n{footers[n % 4]}\n{generate_body(n + 50, 3)}",
            h,
        )
        for n, h in enumerate(hosts)
    ]
    short_pages = [
        (200, f"{generate_body(30, 9)}\n{FOOTER}", "shop"),
        (201, f"{FOOTER}\n{generate_body(31, 10)}", "shop"),
    ]
    duplicates = [(300 + i, generate_text(40, 90), "shop") for i in range(30)]
    return [
        *rows,
        *pages,
        pages[0],
        (150, pages[0][1], "mirror"),
        *short_pages,
        *duplicates,
    ]


@pytest.mark.parametrize("rules", [RULES, replace(RULES, count_copies=True)])
def test_verdicts_match_brute_force(spark, site, rules):
    actual = check_and_drop_conflicting_columns(
        evaluate_documents(
            add_conflicting_columns(create_df(spark, site), "kept", "n_words"), rules
        )
    )
    as_tuples = (
        tuple((row | {"removed_lines": tuple(row["removed_lines"])}).values())
        for row in actual
    )
    assert Counter(as_tuples) == Counter(brute_force_verdicts(site, rules))


@pytest.mark.usefixtures("any_join_plan")
def test_removes_boilerplate_and_drops_documents_left_too_short(spark, site):
    actual = check_and_drop_conflicting_columns(
        apply_quality_rules(add_conflicting_columns(create_df(spark, site)), RULES)
    )
    expected = [
        (
            doc_id,
            "\n".join(
                line for i, line in enumerate(text.split("\n")) if i not in removed
            ),
            host,
        )
        for (doc_id, text, host), (*_, removed, _, kept) in zip(
            site, brute_force_verdicts(site, RULES), strict=True
        )
        if kept
    ]
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)
    texts = {row["doc_id"]: row["text"] for row in actual}
    assert (
        texts[100] == texts[150] == f"{generate_body(0, 30)}\n\n{generate_body(50, 3)}"
        and FOOTER in texts[112]
    )
    assert (
        200 not in texts
        and texts[201] == generate_body(31, 10)
        and texts[329] == generate_text(40, 90)
    )


@pytest.mark.usefixtures("any_join_plan")
def test_repeated_passage_verdict_is_independent_of_host_size(spark):
    # Synthetic pages: on each host, six share one passage and five (exactly the limit) share another.
    pages = []
    for seed, (host, size) in enumerate({"small": 20, "large": 4000}.items()):
        passages = (
            [generate_body(2, 40)] * 6 + [generate_body(3, 40)] * 5 + [""] * (size - 11)
        )
        for doc_id, passage in enumerate(passages):
            unique_word = "".join(
                string.ascii_lowercase[int(digit)] for digit in str(doc_id)
            )
            pages.append(
                (doc_id, f"{passage}\n{unique_word} {generate_body(seed, 3)}", host)
            )
    docs = create_df(spark, pages)
    verdicts = (
        evaluate_documents(docs)
        .filter("doc_id < 11")
        .sort("source", "doc_id")
        .collect()
    )
    assert [(row.removed_lines, row.kept) for row in verdicts] == (
        [([0], False)] * 6 + [([], True)] * 5
    ) * 2
    assert Counter(
        row.doc_id for row in apply_quality_rules(docs).collect()
    ) == dict.fromkeys(range(6, 11), 2)


def test_thresholds_are_inclusive(spark):
    repetitive_text = (
        f"{generate_body(1, 15)} {generate_body(2, 70)} {generate_body(1, 15)}"
    )
    texts = [
        generate_body(0, 19),
        generate_body(0, 20),
        repetitive_text,
        repetitive_text.replace("wca0 ", ""),
    ]
    verdicts = (
        evaluate_documents(docs_from_texts(spark, texts)).sort("doc_id").collect()
    )
    assert [row.kept for row in verdicts] == [False, True, True, False]


def test_handles_blank_text_and_empty_input(spark, no_docs):
    assert [
        row.n_words
        for row in evaluate_documents(docs_from_texts(spark, [None, " "])).collect()
    ] == [0, 0]
    assert (
        evaluate_documents(no_docs).collect()
        == apply_quality_rules(no_docs).collect()
        == []
    )
