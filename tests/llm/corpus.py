"""Synthetic texts and documents for the corpus tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.plain_sql import plain_sql
from tests.support import to_multiset, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables of four synthetic languages.
SYLLABLES = {
    "en": ("th", "ing", "wh", "ly", "ea", "sh"),
    "de": ("sch", "ung", "keit", "ä", "pf", "tz"),
    "fr": ("eau", "é", "oi", "que", "ç", "aux"),
    "es": ("ción", "ñ", "rr", "ado", "ll", "os"),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    *(
        "row",
        "start",
        "end",
        "rank",
        "tail",
        "digest",
        "region",
        "statistics",
        "listed_id",
        "row_key",
        "row_spans",
    ),
    *(
        "masked",
        "table_slot",
        "TABLE_SHARD",
        "original_text",
        "owner",
        "label",
        "_mark",
        "_cell",
        "a.b",
    ),
    *("c0", "parts", "phrase", "redacted"),
)


def words(rng: random.Random, word_count: int, lang: str = "en") -> list[str]:
    """Generate ``word_count`` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(word_count)
    ]


def generate_text(rng: random.Random, word_count: int, lang: str = "en") -> str:
    """Generate a text of ``word_count`` words with random punctuation and line breaks."""
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        word + rng.choice(separators) for word in words(rng, word_count, lang)
    ).strip()


def edited(rng: random.Random, original: Sequence[str], max_edits: int) -> list[str]:
    """Return a copy of ``original`` with up to ``max_edits`` words replaced by new ones."""
    edited_words = list(original)
    for _ in range(max_edits):
        edited_words[rng.randrange(len(edited_words))] = f"new{rng.randrange(10**9)}"
    return edited_words


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows in ``DOCUMENTS_SCHEMA`` column order. Trailing values may be omitted."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns to ``docs`` whose names collide with the operators' internal columns."""
    return docs.select(
        "*", *(F.lit("kept").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


def reference_split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_reference_sql(query_name: str, **tables: DataFrame) -> Counter:
    """Run the named SQL query against ``tables`` in DuckDB and return the rows as a multiset."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return to_multiset(connection.execute(plain_sql(query_name)).fetchall())
