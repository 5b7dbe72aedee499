"""Remove all duplicated passages from a corpus using sharded, word-level Aho-Corasick automata.

Documents are distributed evenly across shards. Each shard receives the verified phrases from
``find_recurring_phrases`` that can occur in it, compiles them into one automaton, and streams its documents through
it. An automaton is therefore never larger than its shard, each document is scanned by one automaton regardless of the
shard count, and a passage shared by half the corpus adds just one entry per shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.llm.frames import column, with_numbered_columns
from broadsheet.llm.recurring_phrases import TaskLayout, find_recurring_phrases
from broadsheet.llm.words import Words
from broadsheet.llm.workers import block_slices
from broadsheet.operators.skew import SALT, with_salt
from broadsheet.session import session_settings, shuffle_partitions
from broadsheet.sources.scratch import scratch_folder, scratch_scope

_ADDED_COLUMNS = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed": "array<struct<start: bigint, length: bigint>>",
}
_BYTES_PER_WORD = 8
_MAX_SHARDS_PER_TASK = 32
# The automaton searches a node's children linearly. Each word is encoded as two characters, and the first is
# limited to this many values so that no node has thousands of children.
_FIRST_LETTERS = 64
# Shuffle files are not needed once a table is materialized, and would otherwise remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class DedupOptions:
    """``width`` is the minimum duplicate passage length in words. Each shard holds about ``shard_bytes`` of text.

    ``keep_spacing`` preserves the whitespace between the remaining words; otherwise it is collapsed to single spaces.
    """

    width: int = 35
    keep_spacing: bool = True
    shard_bytes: int = 1 << 22

    def __post_init__(self) -> None:
        if min(self.width, self.shard_bytes) < 1:
            raise ValueError("the width and the size of a shard must be positive")


class PhraseAutomaton:
    """Finds all occurrences of any number of ``width``-word phrases in a single pass over a text."""

    def __init__(self, phrases: pa.Array, width: int):
        import ahocorasick

        dictionary_array = Words.of(phrases).strings.dictionary_encode()
        self._vocabulary = dictionary_array.dictionary
        self._width = width
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        encoded = self._spelled(dictionary_array.indices)
        for start in range(0, len(encoded), 2 * width):
            self._automaton.add_word(encoded[start : start + 2 * width])
        self._automaton.make_automaton()

    def locate(self, words: Words) -> np.ndarray:
        """Return the starting word index of every phrase match that lies within one text, in ascending order."""
        if len(self._automaton) == 0:
            return np.zeros(0, np.int64)
        word_ids = pc.index_in(words.strings, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        last_indices = (
            np.fromiter(
                (end for end, _ in self._automaton.iter(self._spelled(word_ids))),
                np.int64,
            )
            // 2
        )
        first_indices = last_indices - self._width + 1
        return first_indices[
            words.text_of(first_indices) == words.text_of(last_indices)
        ]

    @staticmethod
    def _spelled(word_ids: pa.Array) -> str:
        """Encode each word id as two characters from disjoint ranges, so phrases match only on word boundaries."""
        second, first = np.divmod(word_ids.to_numpy(), _FIRST_LETTERS)
        code_points = np.column_stack([first, second + _FIRST_LETTERS]).astype("<u4")
        return code_points.tobytes().decode("utf-32-le", "surrogatepass")


def _remove_matched_phrases(
    texts: pa.Array, automaton: PhraseAutomaton, options: DedupOptions
) -> pa.RecordBatch:
    words = Words.of(texts)
    match_starts = automaton.locate(words)
    starts, ends = words.merged(match_starts, match_starts + options.width)
    return pa.record_batch(
        {
            "text": pc.if_else(
                texts.is_valid(),
                words.without(starts, ends, options.keep_spacing),
                None,
            ),
            "n_words": words.counts,
            "n_removed": np.bincount(
                words.text_of(starts), ends - starts, len(texts)
            ).astype(np.int64),
            "removed": words.listed(starts, length=ends - starts),
        }
    )


def _assign_shards(df: DataFrame, shard_bytes: int) -> tuple[DataFrame, TaskLayout]:
    """Add a ``shard`` column that is deterministic across reads. Duplicate rows are distributed like any others."""
    estimated_words = df.selectExpr(
        f"count(*) + coalesce(sum(octet_length(text)), 0) DIV {_BYTES_PER_WORD}"
    ).first()[0]
    words_per_shard = math.ceil(shard_bytes / _BYTES_PER_WORD)
    num_tasks = max(
        shuffle_partitions(df.sparkSession),
        math.ceil(estimated_words / words_per_shard / _MAX_SHARDS_PER_TASK),
    )
    layout = TaskLayout(words_per_shard, num_tasks)
    shard = F.expr(f"int(pmod({SALT}, {layout.groups_for(estimated_words)})) AS shard")
    return with_salt(df).select(*df.columns, shard), layout


def _materialize_phrases(
    sharded: DataFrame, width: int, layout: TaskLayout
) -> DataFrame:
    """Materialize each shard's recurring phrases and discard the intermediate data from the search."""
    spark = sharded.sparkSession
    folder = scratch_folder(spark, "phrases")
    with scratch_scope(spark), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        phrases = find_recurring_phrases(sharded, width, layout)
        phrases.write.parquet(folder)
    return spark.read.schema(phrases.schema).parquet(folder)


def remove_repeated_passages(
    docs: DataFrame, options: DedupOptions = DedupOptions(), text_column: str = "text"
) -> DataFrame:
    """Remove every window of ``options.width`` words that occurs more than once in ``docs``, within or across texts.

    All occurrences are removed. Duplicates are detected on the input, not on the text left after removal. Words are
    split on ASCII whitespace and compared exactly. Adds or overwrites ``n_words`` (before removal), ``n_removed``, and
    ``removed``, the ``start`` and ``length`` in words of each removed span. All other columns are preserved.

    Texts are searched in full regardless of length. Null texts stay null and have zero words, and texts shorter than
    a window lose no words. Ids are ignored, so duplicate rows match each other. No row is dropped, even if all its
    words are removed, and empty input gives empty output. ``docs`` is read several times.
    """
    text = F.make_valid_utf8(column(text_column).cast("string"))
    replaced_cols = {
        text_column.lower(): "text",
        **{name: name for name in _ADDED_COLUMNS},
    }
    source_cols = [
        replaced_cols.get(name.lower(), f"c{index}")
        for index, name in enumerate(docs.columns)
    ]
    passthrough_cols = [
        source for source in source_cols if source not in replaced_cols.values()
    ]
    sharded, layout = _assign_shards(
        with_numbered_columns(docs, text=text).select(*passthrough_cols, "text"),
        options.shard_bytes,
    )
    added_schema = StructType.fromDDL(", ".join(map(" ".join, _ADDED_COLUMNS.items())))
    schema = StructType([*sharded.drop("shard").schema.toNullable(), *added_schema])
    arrow_schema = to_arrow_schema(schema)

    def deduplicate_shard(shard: pa.Table, phrases: pa.Table) -> pa.Table:
        automaton = PhraseAutomaton(phrases["phrase"].unique(), options.width)
        texts = shard["text"].combine_chunks()
        cleaned = pa.Table.from_batches(
            _remove_matched_phrases(texts[rows], automaton, options)
            for rows in block_slices(texts)
        )
        return pa.table(
            [*shard.select(passthrough_cols).columns, *cleaned.columns],
            schema=arrow_schema,
        )

    phrases_by_shard = layout.grouped(
        _materialize_phrases(sharded, options.width, layout), "shard"
    )
    cogrouped = layout.grouped(sharded, "shard").cogroup(phrases_by_shard)
    new_cols = [name for name in _ADDED_COLUMNS if name not in source_cols]
    return (
        cogrouped.applyInArrow(deduplicate_shard, schema)
        .select(*source_cols, *new_cols)
        .toDF(*docs.columns, *new_cols)
    )
