"""Find and verify the recurring phrases in a corpus, as input to the string-matching automata that locate them.

1. The anchor of a word window is its minimum n-gram hash (a minimizer). Equal windows have equal anchors and adjacent
   windows usually share one, so counting a few anchors prunes most windows with no false negatives.
2. The remaining windows are extracted as excerpts. Each anchor selects one of its locations as its hub, the shuffle
   key for all its excerpts. The anchors of a duplicated passage select the same hub, so the passage is not split.
3. Within each hub, windows are compared exactly. Excerpts of skewed hubs, which would overload a task, are handled
   separately: their windows are counted across the cluster by SHA-256 digests truncated to 128 bits.
4. Each verified passage is tiled with window-length phrases, so that at most one phrase ends at any word.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from broadsheet.llm.ragged import Ragged, concat_ranges, run_starts
from broadsheet.llm.shingles import mix, hash_ngrams
from broadsheet.llm.words import Words
from broadsheet.llm.workers import block_slices, map_text_batches
from broadsheet.operators.joins import skew_join
from broadsheet.sources.scratch import materialize

_EXCERPTS = pa.schema(
    {"shard": pa.int32(), "hub": pa.int32(), "n_words": pa.int64(), "text": pa.string()}
)
_EXCERPT_SCHEMA = "shard int, hub int, n_words bigint, text string, copies bigint"
_PHRASE_SCHEMA = "shard int, phrase string"

# A hub covers this many words of a text, so duplicates of a very long text are spread across many tasks.
_HUB_WORDS = 1024
# Hubs below this fraction of a full task's load are not worth treating as skewed.
_LEAST_CROWD = 1 / 16


@dataclass(frozen=True)
class TaskLayout:
    """A partitioning into numbered groups of about ``group_words`` words, assigned round-robin to ``tasks`` tasks."""

    group_words: int
    tasks: int

    def groups_for(self, n_words: int) -> int:
        """Return the number of groups needed for ``n_words`` words, rounded up to a multiple of the task count."""
        return self.tasks * max(1, math.ceil(n_words / self.group_words / self.tasks))

    def grouped(self, df: DataFrame, group_col: str) -> GroupedData:
        """Partition and group ``df`` by the ID in ``group_col``. Hash partitioning would spread groups unevenly."""
        return df.repartitionById(self.tasks, group_col).groupBy(group_col)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """Return the minimum or maximum of each full sliding window of ``span`` values."""
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class AnchorKeys:
    """Minimizer keys for windows of ``width`` words. A window can recur only if its key has multiple postings."""

    width: int
    key_type = "bigint"

    @property
    def _run_words(self) -> int:
        return max(1, self.width // 3)

    @property
    def _runs_per_window(self) -> int:
        return self.width - self._run_words + 1

    def of_windows(self, words: Words) -> pa.Array:
        """Return the key of each window."""
        hashes = hash_ngrams(words.hashes, self._run_words)
        return pa.array(
            _sliding_extreme(np.minimum, hashes, self._runs_per_window)[
                words.windows(self.width)
            ]
        )

    def postings(self, words: Words) -> tuple[np.ndarray, pa.Array]:
        """Return the start positions and keys of all n-grams with the minimum hash in some window, including ties."""
        hashes = hash_ngrams(words.hashes, self._run_words)
        span = self._runs_per_window
        windows = words.windows(self.width)
        min_by_last_ngram = np.full(len(hashes) + span - 1, np.iinfo(np.int64).min)
        min_by_last_ngram[windows + span - 1] = _sliding_extreme(
            np.minimum, hashes, span
        )[windows]
        positions = np.flatnonzero(
            hashes == _sliding_extreme(np.maximum, min_by_last_ngram, span)
        )
        return positions, pa.array(hashes[positions])


@dataclass(frozen=True)
class DigestKeys:
    """Digest keys for windows of ``width`` words. A window recurs if and only if its key has multiple postings.

    Words must be separated by single spaces, as they are in excerpts.
    """

    width: int
    key_type = "binary"

    def of_windows(self, words: Words) -> pa.Array:
        """Return the key of each window."""
        data = words.text.values.tobytes()
        window_starts = words.windows(self.width)
        byte_ends = (words.starts + words.sizes.values)[window_starts + self.width - 1]
        spans = zip(words.starts[window_starts].tolist(), byte_ends.tolist())
        return pa.array(
            [hashlib.sha256(data[start:end]).digest()[:16] for start, end in spans],
            pa.binary(),
        )

    def postings(self, words: Words) -> tuple[np.ndarray, pa.Array]:
        """Return the start positions and keys of all windows."""
        return words.windows(self.width), self.of_windows(words)


def _find_recurring_keys(texts: DataFrame, keys: AnchorKeys | DigestKeys) -> DataFrame:
    """Return each ``key`` that occurs at least twice, with its ``hub``, for every shard (``holder``) containing it."""

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"])
            positions, key_values = keys.postings(words)
            rows = words.text_of(positions)
            parts = (
                words.sizes.sums(words.hashes)[rows]
                + (positions - words.offsets[rows]) // _HUB_WORDS
            )
            postings = (
                batch.select(["shard", "copies"])
                .take(rows)
                .append_column("key", key_values)
            )
            yield postings.append_column("part", pa.array(mix(parts).astype(np.int32)))

    schema = f"shard int, copies bigint, key {keys.key_type}, part int"
    postings = materialize(map_text_batches(texts, emit_postings, schema), "postings")
    key_counts = postings.groupBy("key").agg(
        F.expr("min(part) AS hub"), F.expr("sum(copies) AS times")
    )
    recurring = materialize(key_counts.where("times > 1").drop("times"), "recurring")
    return skew_join(postings.selectExpr("key", "shard AS holder"), recurring, ["key"])


def _extract_excerpts(
    texts: DataFrame, keys: AnchorKeys | DigestKeys, layout: TaskLayout
) -> DataFrame:
    """Merge consecutive windows with recurring keys and the same hub into excerpts, deduplicated per shard.

    Each window belongs to at most one excerpt.
    """

    def extract_from_shard(shard: pa.Table, recurring: pa.Table) -> pa.Table:
        batches = []
        hubs = recurring["hub"].to_numpy()
        all_texts = shard["text"].combine_chunks()
        for rows in block_slices(all_texts):
            words = Words.of(all_texts[rows])
            key_indices = pc.index_in(
                keys.of_windows(words), recurring["key"].combine_chunks()
            )
            windows = words.windows(keys.width)[np.asarray(key_indices.is_valid())]
            hub = hubs[key_indices.drop_null().to_numpy()]
            is_start = run_starts(hub) | _is_passage_start(words, windows)
            starts = windows[is_start]
            ends = windows[np.roll(is_start, -1)] + keys.width
            cols = [
                pa.repeat(shard["shard"][0], len(starts)),
                hub[is_start],
                ends - starts,
                words.joined(starts, ends),
            ]
            batches.append(pa.record_batch(cols, _EXCERPTS))
        grouped = pa.Table.from_batches(batches, _EXCERPTS).group_by(
            _EXCERPTS.names, use_threads=False
        )
        return grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "copies"}
        )

    keys_by_shard = layout.grouped(_find_recurring_keys(texts, keys), "holder")
    return (
        layout.grouped(texts.select("shard", "text"), "shard")
        .cogroup(keys_by_shard)
        .applyInArrow(extract_from_shard, _EXCERPT_SCHEMA)
    )


def _is_passage_start(words: Words, windows: np.ndarray) -> np.ndarray:
    """Return a mask of the ascending ``windows`` that do not directly follow another window in the same text."""
    return run_starts(windows - np.arange(len(windows))) | run_starts(
        words.text_of(windows)
    )


def _tiles(
    shards: pa.Array, words: Words, windows: np.ndarray, width: int
) -> pa.RecordBatch:
    """Cover all words of the recurring ``windows`` using each passage's every ``width``-th window and its last."""
    is_start = _is_passage_start(words, windows)
    passage_offsets = windows - windows[is_start][np.cumsum(is_start) - 1]
    tiles = windows[(passage_offsets % width == 0) | np.roll(is_start, -1)]
    return pa.record_batch(
        {
            "shard": shards.take(words.text_of(tiles)),
            "phrase": words.joined(tiles, tiles + width),
        }
    )


def assign_window_ids(words: Words, width: int) -> np.ndarray:
    """Assign each window an ID, such that two windows share an ID if and only if their word sequences are equal.

    Words are dictionary-encoded, then progressively longer n-grams are encoded from the shorter ones that cover them.
    """
    ids = words.strings.dictionary_encode().indices.to_numpy().astype(np.int64)
    ngram_size = 1
    while ngram_size < width:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        next_size = min(ngram_size * (63 // bits), width)
        packed = np.zeros(max(len(ids) - next_size + ngram_size, 0), np.int64)
        for shift in (
            *range(0, next_size - ngram_size, ngram_size),
            next_size - ngram_size,
        ):
            packed = packed << bits | ids[shift : shift + len(packed)]
        ids = np.unique(packed, return_inverse=True)[1]
        ngram_size = next_size
    return ids[words.windows(width)]


def _verify_at_hubs(
    excerpts: DataFrame, width: int, layout: TaskLayout, n_groups: int
) -> DataFrame:
    def verify_group(group: pa.Table) -> pa.Table:
        words = Words.of(group["text"].combine_chunks())
        windows = words.windows(width)
        window_ids = assign_window_ids(words, width)
        counts = np.bincount(
            window_ids, np.repeat(group["copies"].to_numpy(), words.counts - width + 1)
        )
        return pa.table(
            _tiles(
                group["shard"].combine_chunks(),
                words,
                windows[counts[window_ids] > 1],
                width,
            )
        )

    bucketed = excerpts.selectExpr(
        "shard", "text", "copies", f"int(pmod(xxhash64(hub), {n_groups})) AS meeting"
    )
    return layout.grouped(bucketed, "meeting").applyInArrow(
        verify_group, _PHRASE_SCHEMA
    )


def _verify_by_digests(
    excerpts: DataFrame, width: int, layout: TaskLayout
) -> DataFrame:
    def emit_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"])
            yield _tiles(batch["shard"], words, words.windows(width), width)

    return map_text_batches(
        _extract_excerpts(excerpts, DigestKeys(width), layout),
        emit_tiles,
        _PHRASE_SCHEMA,
    )


def find_recurring_phrases(
    texts: DataFrame, width: int, layout: TaskLayout
) -> DataFrame:
    """Find the recurring phrases in ``(shard, text)`` rows and return them as ``(shard, phrase)`` rows.

    Each phrase has ``width`` words and occurs at least twice across all texts. A shard's phrases cover every word in
    its texts that falls within a recurring window. The output may contain duplicates.
    """
    weighted_texts = texts.selectExpr("shard", "text", "1L AS copies")
    excerpts = materialize(
        _extract_excerpts(weighted_texts, AnchorKeys(width), layout), "excerpts"
    )
    total_words = excerpts.selectExpr("coalesce(sum(n_words), 0)").first()[0]
    n_groups = layout.groups_for(total_words)
    skew_threshold = math.ceil(
        max(total_words / n_groups, layout.group_words * _LEAST_CROWD)
    )
    hub_loads = excerpts.groupBy("hub").agg(F.expr("sum(n_words) AS load"))
    skewed_hubs = materialize(
        hub_loads.where(f"load > {skew_threshold}").select("hub"), "crowded"
    )
    if skewed_hubs.isEmpty():
        return _verify_at_hubs(excerpts, width, layout, n_groups)
    skewed = materialize(
        skew_join(excerpts, skewed_hubs, ["hub"], "semi").select(
            "shard", "text", "copies"
        ),
        "apart",
    )
    hub_phrases = _verify_at_hubs(
        skew_join(excerpts, skewed_hubs, ["hub"], "anti"), width, layout, n_groups
    )
    return hub_phrases.union(_verify_by_digests(skewed, width, layout))
