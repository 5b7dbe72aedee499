"""Exact token counting with a two-tier map-side lookup that avoids shuffling the corpus's pre-tokens.

The first tier is a compact hash table, broadcast to all executors, that maps frequent pre-tokens to their token
counts. Misses fall back to the second tier, a per-worker cache, and only pre-tokens that miss both are encoded.
The table is built from a sample. Sampling affects the hit rate but never the counts, because both tiers compare
a pre-token's bytes before returning a hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from broadsheet.llm.frames import column
from broadsheet.llm.ragged import Ragged
from broadsheet.llm.span_table import Spans, SpanTable
from broadsheet.llm.tokenization import CachingEncoder, TokenizerFile, worker_encoder
from broadsheet.llm.workers import map_text_batches, apply_text_udf

_SAMPLING_TASKS = 4
# Longer pre-tokens go to the per-worker cache, which caps the broadcast table at 49 bytes per slot.
_MAX_CACHED_PIECE_BYTES = 32


def build_length_table(piece_counts: pa.Table, num_slots: int) -> SpanTable:
    """Build a length lookup from ``piece``, ``length`` and ``count`` rows. Collisions keep the most frequent piece."""
    ranked_pieces = _aggregate_piece_counts(piece_counts)
    pieces = Ragged.from_texts(ranked_pieces["piece"].combine_chunks())
    table = SpanTable(num_slots, len(pieces.values), np.uint8)
    table.add(pieces, ranked_pieces["length"].to_numpy())
    return table


def _aggregate_piece_counts(piece_counts: pa.Table) -> pa.Table:
    """Sum the counts for each pre-token and sort by descending frequency."""
    totals = piece_counts.group_by(["piece", "length"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return totals.rename_columns({"count_sum": "count"}).sort_by(
        [("count", "descending")]
    )


def _count_pieces(encoder: CachingEncoder, texts: pa.Array) -> pa.Table:
    spans = encoder.pre_tokens(texts).spans
    cacheable_spans = spans.take(np.flatnonzero(spans.sizes <= _MAX_CACHED_PIECE_BYTES))
    pieces, counts = cacheable_spans.strings().to_texts().value_counts().flatten()
    lengths = encoder.lengths(Spans.of(Ragged.from_texts(pieces)))
    return pa.table(
        {
            "piece": pieces.cast(pa.string()),
            "length": lengths.astype(np.int8),
            "count": counts,
        }
    )


def _build_length_cache(
    texts_df: DataFrame, tokenizer_bc: Broadcast, sample_documents: int, num_slots: int
) -> SpanTable:
    """Build the length table from a sample, capping each task's output at its share of the table's slots."""

    def count_partition_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_bc.value)
        partial_counts = []
        for batch in batches:
            if isinstance(encoder, CachingEncoder):
                partial_counts.append(_count_pieces(encoder, batch["text"]))
            if sum(map(len, partial_counts)) > 2 * num_slots:
                partial_counts = [
                    _aggregate_piece_counts(pa.concat_tables(partial_counts))[
                        :num_slots
                    ]
                ]
        if partial_counts:
            yield from _aggregate_piece_counts(pa.concat_tables(partial_counts))[
                : num_slots // _SAMPLING_TASKS
            ].to_batches()

    sample_df = texts_df.sample(
        min(1.0, sample_documents / max(texts_df.count(), 1)), seed=0
    ).repartition(_SAMPLING_TASKS)
    return build_length_table(
        map_text_batches(
            sample_df,
            count_partition_pieces,
            "piece string, length tinyint, count bigint",
        ).toArrow(),
        num_slots,
    )


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    sample_documents: int = 4000,
    table_slots: int = 1 << 19,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the tokenizer library produces per text without adding special tokens.

    Texts are never truncated, and null or empty texts count as 0. Each row is counted independently, including
    duplicates. An existing ``n_tokens`` column is replaced and other columns are kept. Empty input returns no rows.
    """
    sc = docs_df.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(TokenizerFile.load(tokenizer_path))
    texts_df = docs_df.select(column(text_column).cast("string").alias("text"))
    length_table_bc = sc.broadcast(
        _build_length_cache(texts_df, tokenizer_bc, sample_documents, table_slots)
    )

    def count_batch_tokens(batch: pa.Array) -> pa.Array:
        encoder = worker_encoder(tokenizer_bc.value)
        if not isinstance(encoder, CachingEncoder):
            return pa.array(encoder.ids(batch).sizes)
        pre_tokens = encoder.pre_tokens(batch)
        lengths = length_table_bc.value.lookup(pre_tokens.spans).astype(np.int64)
        cache_misses = np.flatnonzero(lengths == 0)
        lengths[cache_misses] = encoder.lengths(pre_tokens.spans.take(cache_misses))
        return pa.array(pre_tokens.sizes.sums(lengths))

    return docs_df.withColumn(
        "n_tokens", apply_text_udf(column(text_column), count_batch_tokens, "bigint")
    )
