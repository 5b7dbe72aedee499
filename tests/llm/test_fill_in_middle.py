"""Test that the learned index is exact, split points match Python slicing, and fill-in-the-middle is reversible."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from broadsheet.llm.fill_in_middle import FimOptions, fill_in_middle, restore_text
from broadsheet.llm.queries import corpus_table, middles_moved
from broadsheet.llm.rank_index import MAX_ERROR, RankIndex
from tests.llm.corpus import documents, run_reference_sql, with_conflicting_columns
from tests.support import to_multiset, data_dir, physical_plan

UNIT_PATTERNS = {
    "code_points": r"(?s).",
    "words": r"(?a)\S+\s*|\s+",
    "lines": r"[^\n]*\n|[^\n]+",
}
ID_RANGES = st.lists(
    st.tuples(st.integers(1, 4) | st.integers(1, 10**6), st.integers(1, 1500)),
    min_size=1,
    max_size=9,
)


def reference_fill_in_middle(doc_id, text, options):
    """Return the expected transformed text, FIM format, unit count, prefix length and middle length."""
    digest = hashlib.sha256(
        f"{options.seed}:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[options.unit], text or "")
    if (
        not units
        or any(sentinel in text for sentinel in options.marks)
        or random_values[2] % 100 >= options.percent
    ):
        return text, "plain", len(units), None, None
    start, end = sorted(value % (len(units) + 1) for value in random_values[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    )
    parts = {
        "p": options.prefix_mark + prefix,
        "s": options.suffix_mark + suffix,
        "m": options.middle_mark + middle,
    }
    fim_format = "spm" if random_values[3] % 100 < options.spm_percent else "psm"
    return (
        "".join(map(parts.get, fim_format)),
        fim_format,
        len(units),
        len(prefix),
        len(middle),
    )


def assert_fim_matches_reference(docs, options):
    fim_df = fill_in_middle(docs, options)
    restored_text = restore_text(F.col("text"), F.col("form"), options)
    actual = fim_df.select(
        "text", "form", "n_units", "prefix_chars", "middle_chars", restored_text
    ).collect()
    assert list(map(tuple, actual)) == [
        (*reference_fill_in_middle(row.doc_id, row.text, options), row.text)
        for row in docs.collect()
    ]
    return fim_df


@given(ID_RANGES)
def test_rank_index_has_bounded_prediction_error_and_exact_offsets(delta_runs):
    offsets = np.cumsum(np.repeat(*np.array(delta_runs).T))
    index = RankIndex.fit(offsets)
    ranks = np.arange(len(offsets))
    assert np.abs(index.predict(ranks) - offsets).max() <= MAX_ERROR
    assert np.array_equal(index.offsets(ranks), offsets)


def test_accented_text_needs_few_segments_and_half_a_byte_per_character():
    offsets = np.cumsum(1 + (np.random.default_rng(0).random(1 << 16) < 0.05))
    index = RankIndex.fit(offsets)
    assert (
        len(index.first_ranks) < len(offsets) / 300
        and index.residuals.nbytes == len(offsets) / 2
    )
    assert (index.predict(np.arange(len(offsets))) != offsets).mean() > 0.5


@pytest.mark.parametrize(
    "options",
    [
        FimOptions(),
        FimOptions(7, 100, 50, "words"),
        FimOptions(2, 60, 100, "lines", "<|pre|>", "<|suf|>", "«mid»"),
    ],
)
def test_handles_mixed_scripts_and_partial_sentinels(spark, options):
    rng = random.Random(1)
    fragments = [*"aé张𠮷 \n\0<>PSM", "é", "<S", "M>", "  ", "张" * 50, "a" * 50]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 9, 200])))
        for _ in range(600)
    ]
    assert_fim_matches_reference(documents(spark, enumerate(texts, -300)), options)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "twice")] * 2,
        (4, "a<M>b"),
        (-(2**63), "least"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, "long é𠮷 " * 400_000)])
    )
    fim_df = assert_fim_matches_reference(
        docs.withColumn("form", docs.lang), FimOptions(percent=100)
    )
    assert "Exchange" not in physical_plan(fim_df)
    assert to_multiset(
        fim_df.drop("text", "form", "n_units", "prefix_chars", "middle_chars")
    ) == to_multiset(docs.drop("text"))
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize("mark", ["<S>", "<S>>", "", "||", ">x"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="marks"):
        FimOptions(prefix_mark=mark)


def test_matches_reference_sql_on_generated_corpus(spark, tmp_path):
    docs = corpus_table(spark, data_dir("sf0.01"), "documents").union(
        documents(spark, [(-1, None), (-2, "<P>")])
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(middles_moved(spark, str(tmp_path))) == run_reference_sql(
        "middles_moved", documents=docs
    )
