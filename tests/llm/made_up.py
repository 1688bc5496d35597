"""Test documents and helpers. All texts are synthetic, including the deliberately malformed ones."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmill.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    *"row row_id document host lines profile seniority leader component rest found more sums rare token".split(),
    *"pieces head block blocks rank place lot point arc tier copies size votes signals words content".split(),
    *"_cell _carried _salt _copy a.b`c".split(),
)

_SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve é ü".split()


def vocabulary(seed: int, size: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=1 if rank < 12 else rng.randint(2, 4)))
        for rank in range(size)
    ]


_VOCABULARY = vocabulary(0)


def generate_text(seed: int, n_words: int, vocab: list[str] = _VOCABULARY) -> str:
    """Generate sentences and lines of synthetic words with Zipf-like frequencies."""
    rng = random.Random(seed)
    words = rng.choices(
        vocab, [1 / (rank + 3) for rank in range(len(vocab))], k=n_words
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 7, 3])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "\n\nleading and trailing\r\n\r\n",
    "ÉCOLE École école ſ K İ 日本語の文 😀 no break wide\u0085next \x00 nul \x1c\x1f",
    "a  b   c   d    e \n f\n\n g 's it's I'll 12 3.5 <|endoftext|> x<|endoftext|> y ",
    "same line\nother\nsame line\n \n \nsame line \nsame line",
    "tick tock " * 40,
    "### $$$ <b>&amp;</b> 100% a|b *",
    "x" * 20_000,
    generate_text(1, 40_000),
)


def edge_case_rows() -> list[tuple]:
    """Return edge-case and regular rows, with duplicate texts, rows and ids, and null ids and sources."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30 + 17 * seed) for seed in range(2, 22)),
        generate_text(2, 64),
        None,
    ]
    rows = [
        (doc_id, text, None if doc_id % 5 == 0 else f"host{doc_id % 2}")
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[20],
        (21, generate_text(99, 80), "host0"),
        (None, generate_text(98, 80), None),
        (None, None, None),
    ]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return create_small_dataframe(spark, list(rows), schema)


def docs_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(
        spark, ((doc_id, text, "host") for doc_id, text in enumerate(texts))
    )


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal column names, plus upper-case variants of `output_columns`."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*INTERNAL_COLUMN_NAMES, *map(str.upper, output_columns))
        }
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> list[dict]:
    """Assert that the columns from `add_conflicting_columns` were preserved or replaced by outputs.

    Return the rows as dictionaries, without the columns in `INTERNAL_COLUMN_NAMES`.
    """
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(
        row.pop(name) == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
    return rows


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
