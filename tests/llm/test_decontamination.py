"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

from __future__ import annotations

import random
import re

import pytest
from pyspark import Broadcast, SparkContext

from broadsheet.llm.decontamination import (
    ContainmentOptions,
    drop_contaminated,
    find_contamination,
)
from broadsheet.llm.queries import benchmark_contamination, corpus_table
from tests.llm.corpus import (
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, data_dir, make_df, physical_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_matches(docs, items):
    """Find all matches by brute force. Supports texts of Latin letters, CJK ideographs and kana."""

    def tokenize(text):
        return re.findall(r"[ぁ-ヺ一-鿿]|[^\W_ぁ-ヺ一-鿿]+", (text or "").casefold())

    def build_shingles(tokens, width):
        return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}

    widths = [min(len(tokenize(text)), 5) for _, text in items]
    item_shingles = [
        (item_id, width, build_shingles(tokenize(text), width))
        for (item_id, text), width in zip(items, widths)
        if width
    ]
    matches = []
    for doc_id, text in docs:
        doc_shingles = {
            width: build_shingles(tokenize(text), width) for width in set(widths)
        }
        overlaps = (
            (item_id, len(doc_shingles[width] & shingles), len(shingles))
            for item_id, width, shingles in item_shingles
        )
        matches += [
            (doc_id, item_id, overlap, total, overlap / total)
            for item_id, overlap, total in overlaps
            if 4 * overlap >= 3 * total
        ]
    return to_multiset(matches)


@pytest.mark.parametrize("index_shingles", [10**6, 700])
def test_finds_exact_and_edited_items_across_document_sizes(spark, index_shingles):
    rng = random.Random(2)
    items = [words(rng, rng.choice([5, 8, 20, 50, 200]), "fr") for _ in range(30)]
    docs = []
    for doc_id, size in enumerate([0, 10, 100, 1000] * 40 + [100_000]):
        injected = " ".join(
            edited(rng, rng.choice(items), rng.randrange(3) * (size < 10_000))
        )
        docs.append(
            (
                doc_id,
                f"{generate_text(rng, size)} «{injected.upper() if doc_id % 3 else injected}»{generate_text(rng, 9)}",
            )
        )
    items = list(enumerate(map(" ".join, items)))
    options = ContainmentOptions(index_shingles=index_shingles)
    actual = find_contamination(
        documents(spark, docs), make_df(spark, items, BENCHMARK_SCHEMA), options
    )
    assert "Exchange" not in physical_plan(actual)
    assert 60 < len(reference_matches(docs, items)) < 140 and to_multiset(
        actual
    ) == reference_matches(docs, items)


def test_finds_short_items_in_long_texts(spark):
    rng = random.Random(3)
    items = [
        [f"{word}{size}" for word in words(rng, size, "fr")]
        for size in range(1, 7)
        for _ in range(4)
    ]
    injected = items + [
        variant
        for item in items
        for variant in (item[1:], item[::-1], [item[0], "x", *item[1:]])
    ]
    docs = list(
        enumerate(
            f"{generate_text(rng, 600)} {' '.join(text).title()}? {generate_text(rng, 99)}"
            for text in injected
        )
    )
    items = list(enumerate(map(" ".join, items)))
    actual = to_multiset(
        find_contamination(
            documents(spark, docs), make_df(spark, items, BENCHMARK_SCHEMA)
        )
    )
    assert actual == reference_matches(docs, items) and {row[:2] for row in actual} >= {
        (item_id, item_id) for item_id, _ in items
    }
    min_words_matches = find_contamination(
        documents(spark, docs),
        make_df(spark, items, BENCHMARK_SCHEMA),
        ContainmentOptions(min_words=3),
    )
    assert to_multiset(min_words_matches) == reference_matches(docs, items[8:])


def test_finds_cjk_items_in_texts_without_spaces(spark):
    rng = random.Random(4)
    characters = [*map(chr, range(0x4E00, 0x5000)), *"のはカ，。"]
    items = [
        "堂吉诃德是谁写的？",
        "一石二鳥",
        "2025年GDPは",
        *("".join(rng.choices(characters, k=40)) for _ in range(9)),
    ]
    injected = [
        *items,
        *(f"{item[:20]}错{item[21:]}" for item in items),
        *(item[:2] + item[15:] for item in items),
    ]
    filler_texts = ["".join(rng.choices(characters, k=3000)) for _ in injected]
    docs = list(
        enumerate(
            text[:999] + item + text[999:] for item, text in zip(injected, filler_texts)
        )
    )
    actual = to_multiset(
        find_contamination(
            documents(spark, docs), make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
        )
    )
    assert actual == reference_matches(docs, list(enumerate(items))) and {
        row[0] for row in actual
    } == set(range(24))


def test_broadcasts_large_index_one_shard_at_a_time(at_scale, monkeypatch):
    events = []
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("made") or original_broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda index: events.append("freed") or original_destroy(index),
    )
    items = [
        (item_id, generate_text(random.Random(item_id), 24, "fr"))
        for item_id in range(6)
    ]
    clean_rows = [(None, None), (1, "clean"), (1, "clean")]
    docs = with_conflicting_columns(
        documents(at_scale, [*items, *[items[5]] * 50, *clean_rows])
    )
    actual = drop_contaminated(
        docs,
        make_df(at_scale, items, BENCHMARK_SCHEMA),
        ContainmentOptions(index_shingles=40),
    )
    assert events == ["made", "freed"] * 3
    assert actual.columns == docs.columns and to_multiset(actual) == to_multiset(
        with_conflicting_columns(documents(at_scale, clean_rows))
    )


def test_matches_reference_on_generated_corpus(spark):
    corpus_dir = data_dir("sf0.01")
    docs = (
        corpus_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    items = corpus_table(spark, corpus_dir, "benchmark").collect()
    assert (expected := reference_matches(docs, items)) and to_multiset(
        benchmark_contamination(spark, corpus_dir)
    ) == expected


def test_handles_edge_case_rows(spark):
    items = [(1, "a b c d e f g h"), (None, "two words"), (3, None), (4, "?!")]
    contaminated_rows = [
        (1, "x a b c d e f g"),
        (1, "x a b c d e f g"),
        (None, "Two, words."),
        (4, "just two words here"),
    ]
    clean_rows = [
        (1, "x a b c d e f"),
        (4, "words two, two swords"),
        (5, None),
        (5, None),
        (6, ""),
        (None, "?!"),
    ]
    docs = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))
    benchmark = make_df(spark, items * 2, BENCHMARK_SCHEMA)
    expected_matches = [
        *[(1, 1, 3, 4, 0.75)] * 2,
        (None, None, 1, 1, 1.0),
        (4, None, 1, 1, 1.0),
    ]
    assert to_multiset(find_contamination(docs, benchmark)) == to_multiset(
        expected_matches
    )
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_handles_empty_tables(spark):
    single_row, no_rows = [(1, "a b c d e")], []
    assert (
        find_contamination(
            documents(spark, no_rows), make_df(spark, single_row, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, single_row), make_df(spark, no_rows, BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
