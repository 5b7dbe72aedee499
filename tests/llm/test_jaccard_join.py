"""Tests that the Jaccard join finds exactly the same links as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import neighbourhoods, regions, shingles, voronoi
from broadsheet.llm.jaccard_join import JoinOptions, drop_near_duplicates, jaccard_join
from broadsheet.llm.queries import corpus_table, near_duplicate_components
from broadsheet.llm.ragged import Ragged
from tests.llm.corpus import documents, edited, with_conflicting_columns, words
from tests.llm.test_shingles import make_colliding_word, reference_shingles
from tests.support import to_multiset, data_dir


@pytest.fixture(autouse=True)
def repeatable_keys(monkeypatch):
    """Seed the hash key: it determines pivot selection, and some tests assert on the resulting amount of work."""
    monkeypatch.setattr(
        shingles, "secrets", Mock(randbits=random.Random(0).getrandbits)
    )


def reference_jaccard_join(sets, threshold=Fraction(3, 4)):
    """Return ``(key, size, component, links)`` for each set in a dictionary by comparing all pairs."""
    neighbours = {key: set() for key in sets}
    for (key_a, a), (key_b, b) in combinations(sets.items(), 2):
        if (overlap := len(a & b)) and overlap >= threshold * (
            len(a) + len(b) - overlap
        ):
            neighbours[key_a].add(key_b)
            neighbours[key_b].add(key_a)
    component_ids = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in component_ids:
                component_ids[key] = root
                stack += neighbours[key]
    return [
        (key, len(sets[key]), component_ids[key], len(neighbours[key])) for key in sets
    ]


def expected_rows(rows):
    return to_multiset(
        reference_jaccard_join(
            {doc_id: reference_shingles(text) for doc_id, text in rows}
        )
    )


def run_single_task_join(sets, threshold, leaf_size):
    ragged = Ragged.of_lists(list(map(sorted, sets)), np.int64)
    space = voronoi.JaccardSpace(threshold, 6, leaf_size)
    roots, link_counts = space.join(
        ragged, np.zeros(len(sets), np.int64), np.ones(len(sets), np.int64)
    )
    return list(zip(range(len(sets)), map(len, sets), roots, link_counts))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 16)), min_size=1, max_size=60
    ),
    st.integers(2, 10),
)
def test_windows_count_each_link_exactly_once(intervals, tenths):
    sets = [set(range(start, start + size)) for start, size in intervals]
    threshold = Fraction(tenths, 10)
    assert run_single_task_join(sets, threshold, 2) == reference_jaccard_join(
        dict(enumerate(sets)), threshold
    )


def test_regions_prune_most_comparisons_for_chained_sets(monkeypatch):
    monkeypatch.setattr(
        voronoi, "overlaps", overlaps_spy := Mock(wraps=voronoi.overlaps)
    )
    sets = [set(range(start, start + 100)) for start in range(0, 2400, 4)]
    assert run_single_task_join(sets, Fraction(3, 4), 16) == reference_jaccard_join(
        dict(enumerate(sets))
    )
    assert (
        sum(len(call.args[0]) * len(call.args[1]) for call in overlaps_spy.mock_calls)
        < len(sets) ** 2 / 4
    )


def test_ring_partitioning_of_dense_cluster_preserves_all_links(monkeypatch):
    monkeypatch.setattr(voronoi, "_RING_SETS", 8)
    sets = [set(range(size)) for size in range(100, 200)]
    assert run_single_task_join(sets, Fraction(3, 4), 4) == reference_jaccard_join(
        dict(enumerate(sets))
    )


def make_duplicate_heavy_corpus():
    """Build a corpus with a near-duplicate cluster, overlapping texts, boilerplate and one-third exact duplicates."""
    rng = random.Random(1)
    base = words(rng, 80)
    chain_words = words(rng, 400)
    boilerplate = words(rng, 60)
    texts = [edited(rng, base, rng.randrange(4)) for _ in range(90)]
    texts += [chain_words[start : start + 80] for start in range(0, 320, 4)]
    texts += [boilerplate + words(rng, rng.randrange(60)) for _ in range(60)]
    texts += [words(rng, 30)] * 115
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_oversized_regions_are_split_across_tasks(at_scale, monkeypatch):
    monkeypatch.setattr(
        regions, "_subregions", subregions_spy := Mock(wraps=regions._subregions)
    )
    rows = make_duplicate_heavy_corpus()
    assert to_multiset(
        jaccard_join(documents(at_scale, rows), JoinOptions(task_shingles=8000))
    ) == expected_rows(rows)
    assert subregions_spy.mock_calls[0].args[0].where("size(targets) > 1").count() > 0


DENSE_CLUSTER_GENERATORS = {
    "near_copies": lambda rng, base, is_outlier: edited(
        rng, base, 5 if is_outlier else 1
    ),
    "filled_templates": lambda rng, base, is_outlier: base
    + words(rng, rng.randint(1, 9) if is_outlier else 50, "fr"),
}


@pytest.mark.parametrize("crowd", DENSE_CLUSTER_GENERATORS)
def test_mostly_core_or_mostly_fringe_cluster_has_low_replication(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(regions, "_tiles", tiles_spy := Mock(wraps=regions._tiles))
    rng = random.Random(2)
    base = words(rng, 200)
    rows = [
        (
            doc_id,
            " ".join(DENSE_CLUSTER_GENERATORS[crowd](rng, base, doc_id % 100 == 7)),
        )
        for doc_id in range(600)
    ]
    assert to_multiset(
        jaccard_join(documents(spark, rows), JoinOptions(task_shingles=8000))
    ) == expected_rows(rows)
    assert 600 < tiles_spy(*tiles_spy.mock_calls[0].args).count() < 900


def expected_components(rows):
    return to_multiset(row[:3] for row in expected_rows(rows))


def test_components_are_unchanged_without_link_counts(at_scale):
    rows = make_duplicate_heavy_corpus()
    result_df = jaccard_join(
        documents(at_scale, rows), JoinOptions(task_shingles=8000), count_links=False
    )
    assert to_multiset(result_df) == expected_components(rows)


SPARSE_CLUSTER_GENERATORS = {
    "held_by_the_original": lambda rng, base, index: edited(
        rng, base, 5 if index else 0
    ),
    "without_the_original": lambda rng, base, index: edited(
        rng, base, rng.randint(3, 4)
    ),
    "with_appended_text": lambda rng, base, index: base
    + words(rng, 50 if index % 2 else 9, "fr"),
}


@pytest.mark.parametrize("cloud", SPARSE_CLUSTER_GENERATORS)
def test_sparse_cluster_has_low_replication_without_link_counts(
    spark, monkeypatch, cloud
):
    monkeypatch.setattr(regions, "_tiles", tiles_spy := Mock(wraps=regions._tiles))
    rng = random.Random(3)
    base = words(rng, 200)
    texts = [SPARSE_CLUSTER_GENERATORS[cloud](rng, base, index) for index in range(600)]
    # Second-generation copies link through one member, usually in another chunk. The last few texts have no links.
    texts += [edited(rng, text, 5) for text in texts[1:9]] + [
        edited(rng, base, 12) for _ in range(4)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    result_df = jaccard_join(
        documents(spark, rows), JoinOptions(task_shingles=30_000), count_links=False
    )
    assert to_multiset(result_df) == expected_components(rows)
    assert len(rows) < tiles_spy(*tiles_spy.mock_calls[0].args).count() < 2 * len(rows)


def test_skewed_cluster_is_split_and_shuffled_rows_scale_linearly(
    at_scale, monkeypatch
):
    monkeypatch.setattr(regions, "_tiles", tiles_spy := Mock(wraps=regions._tiles))
    rng, shuffled_counts = random.Random(4), []
    base = words(rng, 200)
    for size in (1500, 3000):
        rows = [
            (doc_id, " ".join(edited(rng, base, 5 if doc_id else 0)))
            for doc_id in range(size)
        ]
        result_df = jaccard_join(documents(at_scale, rows), count_links=False)
        assert to_multiset(result_df.select("doc_id", "component_id")) == to_multiset(
            (doc_id, 0) for doc_id in range(size)
        )
        dense_df, level = tiles_spy.call_args.args
        assert dense_df.select("chunk").distinct().count() > 4
        shuffled_counts.append(dense_df.count() + tiles_spy(dense_df, level).count())
    assert shuffled_counts[1] <= 2.1 * shuffled_counts[0]


def test_result_is_unchanged_when_sampling_finds_no_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "_MIN_BOILERPLATE_HITS", 10**6)
    monkeypatch.setattr(neighbourhoods, "_POSTINGS_PER_BUCKET", 3000)
    monkeypatch.setattr(neighbourhoods, "_EDGES_PER_TASK", 50)
    rows = make_duplicate_heavy_corpus()
    assert to_multiset(jaccard_join(documents(spark, rows))) == expected_rows(rows)


def test_matches_reference_on_generated_corpus(spark):
    corpus_dir = data_dir("sf0.01")
    rows = (
        corpus_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    expected = expected_rows(rows)
    assert (
        to_multiset(jaccard_join(corpus_table(spark, corpus_dir, "documents")))
        == expected
    )
    assert to_multiset(near_duplicate_components(spark, corpus_dir)) == to_multiset(
        row[:3] for row in expected
    )


def test_crafted_hash_collisions_do_not_create_links(spark):
    # The second and third words are crafted to collide with the first when hashed without a secret key.
    rows = list(enumerate(["hello", "&qg8nu&z-+cn+i@y", make_colliding_word("hello")]))
    assert to_multiset(jaccard_join(documents(spark, rows))) == to_multiset(
        (doc_id, 1, doc_id, 0) for doc_id in range(3)
    )


LONG_DOCUMENT_WORDS = [f"w{index}" for index in range(200_000)]
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \n"), (4, " \n")],
    *[(5, "Few words"), (6, "few\tWORDS"), (7, "few words more"), (8, "É"), (9, "é")],
    *[(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "a b c d e f")],
    *[
        (2**63 - 1, " ".join(LONG_DOCUMENT_WORDS)),
        (-(2**63), " ".join(LONG_DOCUMENT_WORDS[:160_000])),
    ],
]


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (10, "a b c d e f g"),
        (None, "few words"),
        (7, "another text of one id"),
    ]
    result_df = jaccard_join(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    )
    assert (11, 4, 10, 1) in expected_rows(EDGE_CASE_ROWS)
    assert to_multiset(result_df) == expected_rows(EDGE_CASE_ROWS) + to_multiset(
        [(10, 3, 10, 1), (None, 1, None, 0), (7, 1, 7, 0)]
    )


def test_deduplication_keeps_one_document_per_component_with_all_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS[:12], *EDGE_CASE_ROWS[4:6], (None, "few words")]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        docs.where("doc_id IS NULL OR doc_id NOT IN (6, 11)").distinct()
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        JoinOptions(threshold=0)
