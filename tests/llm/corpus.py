"""Synthetic documents and helpers for the corpus operator tests."""

import random
import re

from pyspark.sql import functions as F

from weirflow.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Null, empty and blank texts, plus unusual whitespace, casing and Unicode scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00 \x00\x00",
    "no break em\x1cfile\x85next",
    "ÉCOLE École école İstanbul ΟΔΟΣ",
    "😀 漢字 é ́x it's <|endoftext|> a<|endoftext|>b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate ``n_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_documents(spark, rows):
    """Build a documents DataFrame from texts (assigned IDs from 0) or from tuples of leading column values."""
    partial_rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_literal_df(
        spark,
        [(*row, *("en", "web")[len(row) - 2 :]) for row in partial_rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df, *names: str):
    """Add string columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.select(
        "*",
        *(F.lit("clash").alias(name) for name in (*names, "_fields_0", "row", "a.b c"))
    )


def collect_by_id(df, id_column: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
