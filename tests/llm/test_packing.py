"""Tests that sequence packing preserves every token ID, respects sequence capacity and keeps padding low."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import cutting_stock
from broadsheet.llm.packing import (
    ID_TYPE,
    PackingOptions,
    assemble_sequences,
    pack_documents,
)
from broadsheet.llm.queries import TOKENIZER, corpus_table, packed_pieces
from broadsheet.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.llm.test_token_counts import ADVERSARIAL_TEXTS, library_encoder
from tests.support import to_multiset, data_dir, get_ancestor_operators, physical_plan

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60),
    st.integers(1, 9) | st.integers(1, 10**9),
    min_size=1,
    max_size=25,
)


@given(st.dictionaries(st.integers(3, 20), st.floats(-0.2, 1), min_size=1, max_size=4))
def test_knapsack_finds_highest_value_pattern(price_by_width):
    widths, prices = map(np.array, zip(*sorted(price_by_width.items())))
    candidates = np.array(
        list(product(*(range(20 // width + 1) for width in widths)))[1:]
    )
    patterns = cutting_stock.find_best_patterns(widths, prices, 20)
    assert (patterns @ widths).max() <= 20
    assert (patterns @ prices).max() == pytest.approx(
        (candidates[candidates @ widths <= 20] @ prices).max()
    )


def test_cutting_stock_solver_finds_known_optimum():
    widths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert cutting_stock.solve_relaxation(widths, demand, 100)[
        1
    ].sum() == pytest.approx(452.25, rel=1e-3)
    assert cutting_stock.solve(widths, demand, 100).total() == 453


@settings(deadline=None)
@given(HISTOGRAMS)
def test_rounded_plan_meets_demand_exactly_and_stays_close_to_lp_relaxation(histogram):
    widths, demand = cutting_stock.width_classes(
        *map(np.array, zip(*sorted(histogram.items()))), 20
    )
    plan = cutting_stock.solve(widths, demand, 60)
    assert (
        demand.sum() == sum(histogram.values())
        and (np.array(list(plan)) @ widths).max() <= 60
    )
    assert (
        np.array(list(plan.values())) @ np.array(list(plan))
    ).tolist() == demand.tolist()
    assert (
        plan.total() <= cutting_stock.solve_relaxation(widths, demand, 60)[1].sum() + 4
    )


def validate_and_get_fill_ratio(pieces, rows, capacity):
    """Assert that the pieces cover documents and sequences without gaps or overlaps, then return the fill ratio."""
    ids_by_doc = {
        doc_id: np.array([*library_encoder()(text or ""), 1], ID_TYPE)
        for doc_id, text in rows
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.length > 0 and (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_generated_documents_are_rarely_split_except_at_capacity(spark):
    corpus_dir = data_dir("sf0.01")
    pieces = packed_pieces(spark, corpus_dir).collect()
    rows = (
        corpus_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    assert validate_and_get_fill_ratio(pieces, rows, 2048) > 0.99
    assert sum(piece.start % 2048 > 0 for piece in pieces) <= 3


def test_many_documents_just_over_half_capacity_are_split_instead_of_padded(at_scale):
    rng = random.Random(6)
    texts = [" a" * 35] * 400 + [
        generate_text(rng, rng.randrange(30)) for _ in range(100)
    ]
    rows = list(
        enumerate([*texts, None, "", " a" * 63, " a" * 127, generate_text(rng, 20_000)])
    )
    pieces = pack_documents(
        documents(at_scale, rows),
        TOKENIZER,
        PackingOptions(capacity=64, width_classes=20),
    )
    assert (
        validate_and_get_fill_ratio(
            pieces.selectExpr("*", "crc32(ids) AS ids_crc32").collect(), rows, 64
        )
        > 0.99
    )


def test_packs_duplicate_rows_and_null_ids_and_pads_sequences(spark):
    (a,) = library_encoder()(" a")
    docs = with_conflicting_columns(
        documents(spark, [(7, " a a a"), (7, " a a a"), (None, None)])
    )
    pieces = pack_documents(docs, TOKENIZER, PackingOptions(capacity=5, max_padding=1))
    sequences = assemble_sequences(pieces, capacity=5, pad_id=9).collect()
    actual = (
        (*np.frombuffer(row.ids, ID_TYPE), *row.doc_ids, *row.lengths)
        for row in sequences
    )
    assert to_multiset(actual) == to_multiset(
        [(a, a, a, 1, 1, 7, None, 4, 1), (a, a, a, 1, 9, 7, 4)]
    )


def test_crafted_collision_preserves_token_ids_and_full_sequences_are_not_shuffled(
    spark,
):
    rows = list(enumerate(ADVERSARIAL_TEXTS))
    pieces = pack_documents(
        documents(spark, rows), TOKENIZER, PackingOptions(capacity=5)
    )
    assert not any(
        "Exchange" in line
        for line in get_ancestor_operators(physical_plan(pieces), "whole_ids:binary")
    )
    assert (
        validate_and_get_fill_ratio(
            pieces.selectExpr("*", "crc32(ids) AS ids_crc32").collect(), rows, 5
        )
        > 0.95
    )


def test_full_sequences_are_assembled_without_shuffle(spark):
    (a,) = library_encoder()(" a")
    docs = documents(spark, [(None, " a" * 7), (2, "")])
    pieces = materialize(
        pack_documents(docs, TOKENIZER, PackingOptions(capacity=3)), "pieces"
    )
    sequences = assemble_sequences(pieces, capacity=3)
    (shuffle_subplan,) = physical_plan(sequences).split("Exchange")[1:]
    assert "NOT (length" in next(
        line for line in shuffle_subplan.splitlines() if "Filter" in line
    )
    actual = (
        (*np.frombuffer(row.ids, ID_TYPE), *row.doc_ids, *row.lengths)
        for row in sequences.collect()
    )
    assert to_multiset(actual) == to_multiset(
        [(a, a, a, None, 3)] * 2 + [(a, 1, 1, None, 2, 2, 1)]
    )


def test_handles_empty_input(spark):
    pieces = pack_documents(documents(spark, []), TOKENIZER)
    assert pieces.collect() == assemble_sequences(pieces).collect() == []
