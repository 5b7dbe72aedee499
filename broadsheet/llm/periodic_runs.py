"""Detect and collapse periodic runs of repeated words, as found in spam and looping model output.

Every word of a long run belongs to an n-gram that occurs at least twice in its text. Spans of repeated n-grams are
marked for a whole batch of texts at once, and a ``suffix_automaton`` then finds the exact runs. No shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from broadsheet.llm.frames import column
from broadsheet.llm.ragged import locate, run_starts
from broadsheet.llm.shingles import hash_ngrams
from broadsheet.llm.suffix_automaton import find_maximal_runs
from broadsheet.llm.words import Words
from broadsheet.llm.workers import apply_text_udf

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass(frozen=True)
class RunOptions:
    """Run detection options. A run needs at least ``min_words`` words and ``min_repeats`` full periods.

    ``keep_spacing`` preserves the whitespace between the remaining words. Otherwise it is normalized to single spaces.
    """

    min_words: int = 24
    min_repeats: int = 3
    keep_spacing: bool = True

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 2:
            raise ValueError("a run needs at least one word and two repeats")


def _find_candidate_spans(
    words: Words, options: RunOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate spans that fully contain every run.

    A run minus one period occurs twice, and the two occurrences cover the run. Hash collisions can only add
    false positives.
    """
    ngram_size = options.min_words - options.min_words // options.min_repeats
    starts = words.windows(ngram_size)
    text_indices = words.sizes.row_of_values()
    ngram_keys = hash_ngrams(words.hashes, ngram_size)[starts] + text_indices[starts]
    sorted_keys = np.sort(ngram_keys)
    duplicate_starts = starts[
        locate(sorted_keys[~run_starts(sorted_keys)], ngram_keys)[0]
    ]
    return words.merged(duplicate_starts, duplicate_starts + ngram_size)


def _detect_runs(words: Words, options: RunOptions) -> np.ndarray:
    """Return a ``(3, n_runs)`` array of start word indices, lengths and periods, sorted by start and then period."""
    runs = []
    for span_start, span_end in np.column_stack(
        _find_candidate_spans(words, options)
    ).tolist():
        word_ids = memoryview(
            words.strings[span_start:span_end].dictionary_encode().indices.to_numpy()
        )
        runs += [
            (span_start + start, length, period)
            for start, length, period in find_maximal_runs(word_ids)
            if length >= max(options.min_words, options.min_repeats * period)
        ]
    runs.sort(key=lambda run: (run[0], run[2]))
    return np.array(runs, np.int64).reshape(-1, 3).T


def find_runs(
    docs: DataFrame, options: RunOptions = RunOptions(), text_column: str = "text"
) -> DataFrame:
    """Add a ``runs`` column with each run's ``start``, ``length`` and smallest ``period``, sorted by start and period.

    A run is a maximal span in which words one period apart are identical. Words are split on ASCII whitespace and
    indexed from 0. Runs may overlap or be nested.

    Texts are searched in full regardless of length. The automaton uses 70 to 200 bytes per word of the longest
    repetitive span. Null and empty texts have no runs. Each row's result depends only on its own text, even for
    duplicate rows. An existing ``runs`` column is replaced and all others are preserved. Empty input gives empty
    output.
    """

    def find_batch_runs(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        starts, lengths, periods = _detect_runs(words, options)
        return words.listed(starts, length=lengths, period=periods)

    return docs.withColumn(
        "runs", apply_text_udf(column(text_column), find_batch_runs, RUNS_TYPE)
    )


def collapse_runs(
    docs: DataFrame, options: RunOptions = RunOptions(), text_column: str = "text"
) -> DataFrame:
    """Add ``runs`` as in ``find_runs``, and remove each run's words after its first period from the text.

    ``runs`` refers to the original text. Null texts stay null, and no rows are dropped.
    """

    def collapse_batch_runs(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        starts, lengths, periods = _detect_runs(words, options)
        cleaned_texts = words.without(
            *words.merged(starts + periods, starts + lengths), options.keep_spacing
        )
        runs = words.listed(starts, length=lengths, period=periods)
        return pa.StructArray.from_arrays(
            [pc.if_else(texts.is_valid(), cleaned_texts, None), runs], ["text", "runs"]
        )

    result = apply_text_udf(
        column(text_column), collapse_batch_runs, f"text string, runs {RUNS_TYPE}"
    )
    return docs.withColumns({text_column: result["text"], "runs": result["runs"]})
