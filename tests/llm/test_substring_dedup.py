"""Test automaton-based substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from broadsheet.llm.queries import corpus_table, deduplicated_passages
from broadsheet.llm.recurring_phrases import (
    AnchorKeys,
    TaskLayout,
    find_recurring_phrases,
    assign_window_ids,
)
from broadsheet.llm.substring_dedup import (
    DedupOptions,
    PhraseAutomaton,
    remove_repeated_passages,
)
from broadsheet.llm.words import Words
from tests.llm.corpus import (
    documents,
    edited,
    reference_split_words,
    run_reference_sql,
    with_conflicting_columns,
    words,
)
from tests.support import (
    to_multiset,
    data_dir,
    make_df,
    physical_plan,
    run_with_plan_checks,
    written_plans,
)

TEXTS = st.lists(st.none() | st.text("aab \n\xa0", max_size=60), min_size=1, max_size=5)


def sliding_windows(text, width):
    tokens = reference_split_words(text)
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def reference_substring_dedup(texts, width):
    """Yield the word count, removed word count and remaining text for each input text."""
    window_counts = Counter(
        window for text in texts for window in sliding_windows(text, width)
    )
    for text in texts:
        starts = [
            i
            for i, window in enumerate(sliding_windows(text, width))
            if window_counts[window] > 1
        ]
        removed, tokens = {
            start + offset for start in starts for offset in range(width)
        }, reference_split_words(text)
        yield len(tokens), len(removed), " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )


def assert_dedup_matches_reference(spark, texts, **options):
    options = DedupOptions(keep_spacing=False, **options)
    deduped_df = run_with_plan_checks(
        lambda: remove_repeated_passages(documents(spark, enumerate(texts)), options)
    )
    actual = [
        (row.n_words, row.n_removed, row.text) for row in sorted(deduped_df.collect())
    ]
    assert actual == list(reference_substring_dedup(texts, options.width))
    assert 0 < sum(row[1] for row in actual) < sum(row[0] for row in actual)
    assert "Exchange hashpartitioning" not in physical_plan(deduped_df)


@given(TEXTS, st.integers(1, 9))
def test_recurring_window_anchor_has_at_least_two_postings(texts, width):
    block = Words.of(pa.array(texts, pa.string()))
    anchors = AnchorKeys(width)
    windows = [window for text in texts for window in sliding_windows(text, width)]
    posting_counts = Counter(anchors.postings(block)[1].to_pylist())
    for window, anchor in zip(
        windows, anchors.of_windows(block).to_pylist(), strict=True
    ):
        assert posting_counts[anchor] >= min(windows.count(window), 2)


@given(TEXTS, st.integers(1, 9))
def test_windows_share_id_if_and_only_if_equal(texts, width):
    windows = [window for text in texts for window in sliding_windows(text, width)]
    window_ids = assign_window_ids(
        Words.of(pa.array(texts, pa.string())), width
    ).tolist()
    assert list(map(window_ids.index, window_ids)) == list(map(windows.index, windows))


def test_automaton_respects_word_and_text_boundaries():
    extra_phrases = [f"w{i} x{i}" for i in range(300)]
    automaton = PhraseAutomaton(pa.array(["a a", "a b", *extra_phrases]), 2)
    matches = automaton.locate(
        Words.of(pa.array(["a a\na b", "ba b a", "b w299 x299 w1 x65"]))
    )
    assert matches.tolist() == [0, 1, 2, 8]


@pytest.mark.parametrize("width", [1, 4, 12])
def test_dedup_matches_reference_on_small_vocabulary(spark, width):
    rng = random.Random(width)
    vocabulary = range({1: 9000, 4: 9, 12: 2}[width])
    texts = [
        " ".join(map(str, rng.choices(vocabulary, k=rng.randrange(80))))
        for _ in range(60)
    ]
    assert_dedup_matches_reference(spark, texts, width=width)


def test_handles_skew_from_near_duplicates_and_frequent_passage(at_scale):
    rng = random.Random(1)
    passage = words(rng, 60)
    original = words(rng, 150)
    rare = words(rng, 35)
    texts = [
        [*words(rng, rng.randrange(50)), *passage[rng.randrange(30) :], "end"]
        for _ in range(150)
    ]
    texts += [edited(rng, original, rng.randrange(4)) for _ in range(150)]
    texts += [words(rng, 90) for _ in range(99)]
    texts += [
        ["x", *rare],
        [*rare, "y"],
        rare[1:],
        ["again"] * 36,
        ["once"] * 35,
        words(rng, 40) * 2,
    ]
    with written_plans() as plans:
        assert_dedup_matches_reference(
            at_scale, list(map(" ".join, texts)), shard_bytes=20_000
        )
    assert any("LeftSemi" in plan for plan in plans)


def test_shard_receives_only_phrases_needed_to_cover_its_duplicates(spark):
    shared, unique = (" ".join(f"{prefix}{i}" for i in range(100)) for prefix in "so")
    texts_df = make_df(
        spark,
        [(0, shared), (1, f"{unique} {shared}"), (2, "short")],
        "shard int, text string",
    )
    shard_counts = Counter(
        row.shard
        for row in find_recurring_phrases(texts_df, 35, TaskLayout(10_000, 2)).collect()
    )
    assert shard_counts == {0: 3, 1: 3}


def test_handles_edge_case_rows(at_scale):
    long_text = " ".join(map(str, range(200_000)))
    cases = [
        (None, None, None, []),
        (None, "", "", []),
        (1, " a\tb c\n\nd  e\n", " a\te\n", [(1, 3)]),
        (1, "B c d b\nc d", "B c d ", [(3, 3)]),
        *[(2, "𠮷 é ü", "", [(0, 3)])] * 2,
        *[(3, "too  short", "too  short", [])] * 2,
        (
            4,
            f"{long_text} 7 8 9 10",
            long_text.replace(" 7 8 9 10 ", " ") + " ",
            [(7, 4), (200_000, 4)],
        ),
    ]
    docs_df = with_conflicting_columns(
        documents(at_scale, [case[:2] for case in cases])
    )
    docs_df = docs_df.withColumns(
        {"shard": F.lit(datetime(2025, 7, 1)), "tags": F.expr("map('a', array(1))")}
    )
    deduped_df = remove_repeated_passages(
        docs_df.withColumn("N_WORDS", docs_df.lang), DedupOptions(width=3)
    )
    assert deduped_df.columns == [*docs_df.columns, "N_WORDS", "n_removed", "removed"]
    rows = deduped_df.collect()
    passthrough_values = docs_df.first()[2:]
    assert all(row[2:-3] == passthrough_values for row in rows)
    assert to_multiset(
        (row.doc_id, row.text, *map(tuple, row.removed)) for row in rows
    ) == to_multiset(
        (doc_id, expected_text, *spans) for doc_id, _, expected_text, spans in cases
    )


def test_preserves_column_that_shadows_spark_file_metadata(spark, tmp_path):
    make_df(
        spark, [("a b", "mine"), ("a b c", "kept")], "text string, _metadata string"
    ).write.parquet(f"{tmp_path}/t")
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{tmp_path}/t"), DedupOptions(width=2)
    )
    assert to_multiset(row[:2] for row in deduped_df.collect()) == to_multiset(
        [("", "mine"), ("c", "kept")]
    )


def test_handles_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_dedup_matches_sql_on_generated_documents(spark):
    source_dir = data_dir("sf0.01")
    expected = run_reference_sql(
        "deduplicated_passages", documents=corpus_table(spark, source_dir, "documents")
    )
    assert (
        any(0 < row[2] < row[1] for row in expected)
        and to_multiset(deduplicated_passages(spark, source_dir)) == expected
    )
