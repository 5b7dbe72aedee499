"""Tests that the suffix automaton finds the same runs as a brute-force search over all periods."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm.periodic_runs import RunOptions, collapse_runs, find_runs
from broadsheet.llm.queries import run_report
from broadsheet.llm.suffix_automaton import find_maximal_runs
from tests.llm.corpus import (
    documents,
    reference_split_words,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, physical_plan


def reference_runs(symbols, min_words=24, min_repeats=3):
    """Return ``(start, length, period)`` for every run. Periods are tried in order, so each span keeps its smallest."""
    symbol_ids = np.unique(list(symbols), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(symbol_ids) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                symbol_ids[:-period] == symbol_ids[period:], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for index in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods.setdefault((int(starts[index]), int(lengths[index])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id, tokens):
    runs = reference_runs(tokens)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(tokens) if i not in dropped_indices
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 9)[: rng.randint(len(unit), 5 * len(unit))]


@settings(max_examples=400)
@given(st.text("ab", max_size=70) | st.text("abc", max_size=70))
def test_finds_all_runs_in_short_sequences(symbols):
    assert sorted(find_maximal_runs(symbols.encode())) == sorted(
        reference_runs(symbols, 1, 2)
    )


def test_finds_all_runs_in_fibonacci_word():
    previous, current = "a", "ab"
    while len(current) < 4000:
        previous, current = current, current + previous
    expected = sorted(reference_runs(current, 1, 2))
    assert (
        len(expected) > 3000 and sorted(find_maximal_runs(current.encode())) == expected
    )


def test_finds_all_runs_in_every_ternary_sequence_of_length_eight():
    for symbols in product(range(3), repeat=8):
        assert sorted(find_maximal_runs(symbols)) == sorted(
            reference_runs(symbols, 1, 2)
        )


@pytest.mark.parametrize(
    ("period", "alphabet", "bytes_per_word"), [(100, 1000, 80), (10_000, 2, 200)]
)
def test_automaton_peak_memory_is_bounded(period, alphabet, bytes_per_word):
    symbols = random.Random(3).choices(range(alphabet), k=period) * (10_000 // period)
    tracemalloc.start()
    try:
        assert sum(1 for _ in find_maximal_runs(symbols)) > 0
        assert tracemalloc.get_traced_memory()[1] < bytes_per_word * len(symbols)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("limits", [(24, 3), (1, 2), (7, 2), (10, 4)])
def test_prefiltering_to_repetitive_spans_preserves_all_runs(spark, limits):
    rng = random.Random(1)
    texts = [
        [*words(rng, 9), *generate_nested_repeats(rng, n % 4), *words(rng, n % 3)]
        for n in range(200)
    ]
    texts += [
        (words(rng, period) * 30)[:size]
        for period in range(1, 12)
        for size in range(20, 36)
    ]
    result_df = find_runs(
        documents(spark, enumerate(map(" ".join, texts))), RunOptions(*limits)
    )
    assert [list(map(tuple, row.runs)) for row in result_df.collect()] == [
        reference_runs(text, *limits) for text in texts
    ]


def test_report_selects_most_repeated_run_and_first_on_ties(spark):
    rng = random.Random(2)
    texts = [generate_nested_repeats(rng, 3) for _ in range(100)] + [
        [],
        [*"ab" * 12, *"cde" * 12],
    ]
    texts += [[*(words(rng, 1500) * 4)[:4501], "and", *(words(rng, 1499) * 4)[:4498]]]
    report = run_report(
        documents(spark, [*enumerate(map(" ".join, texts)), (None, None)])
    )
    assert to_multiset(report) == to_multiset(
        [
            *(reference_report(*row) for row in enumerate(texts)),
            reference_report(None, []),
        ]
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (None, None),
        ("", ""),
        (" a\n b ", " a\n b "),
        ("no " * 23, "no " * 23),
        ("No " + "no " * 23,) * 2,
    ]
    cases += [("x\n" + "𠮷  é\n" * 12 + "y", "x\n𠮷  é\ny")] * 2 + [
        ("on and " * 100_000 + "on", "on and ")
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text, _ in cases])
    )
    collapsed_df = collapse_runs(docs.withColumn("runs", docs.lang))
    assert "Exchange" not in physical_plan(collapsed_df) and collapsed_df.columns == [
        *docs.columns,
        "runs",
    ]
    rows = collapsed_df.collect()
    assert [row.text for row in rows] == [expected for _, expected in cases] and rows[
        -1
    ].runs == [(0, 200_001, 2)]
    assert to_multiset(row[2:-1] for row in rows) == to_multiset(
        docs.drop("doc_id", "text")
    )


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two repeats"):
        RunOptions(min_repeats=1)
