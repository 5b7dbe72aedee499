"""Pack tokenized documents into training sequences with little padding and few document splits.

A document longer than a sequence is split into full sequences and a remainder, called its tail. The histogram of
tail lengths is solved as a ``cutting_stock`` problem, and tails are assigned to slots in the resulting patterns in
order of length. Tails stay intact unless their pattern needs too much padding, in which case they are concatenated
and split at sequence boundaries.

The plan scales with the sequence length, not the number of documents, and is applied to lengths only. Full
sequences are numbered without a shuffle, so only the token ids of tails are shuffled to join with their positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import cutting_stock
from broadsheet.llm.frames import broadcast_if_small, select_id_and_text
from broadsheet.llm.ragged import Ragged, concat_ranges
from broadsheet.llm.tokenization import TokenizerFile, worker_encoder
from broadsheet.llm.workers import map_text_batches
from broadsheet.operators.ordered import OrderedGroups, RunningSum
from broadsheet.operators.sizing import ensure_parallelism
from broadsheet.sources.scratch import materialize

# Token ids are stored in binary columns using this dtype.
ID_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = """doc_id bigint, doc_tokens bigint, start bigint, length bigint, wholes_so_far bigint,
    whole_ids binary, tail_ids binary"""
_RUN_COLUMNS = (
    "tail",
    "first_rank",
    "count",
    "first_place",
    "per_sequence",
    "first_sequence",
)


@dataclass(frozen=True)
class PackingOptions:
    """Sequence packing options. Each sequence holds ``capacity`` tokens, and every document ends with ``end_id``.

    For planning, lengths are rounded up into ``width_classes`` buckets. A pattern whose padding fraction exceeds
    ``max_padding`` is discarded, and its tails are concatenated and split instead. At 1, tails are never split.
    """

    capacity: int = 2048
    end_id: int = 1
    width_classes: int = 256
    max_padding: float = 0.05

    def __post_init__(self) -> None:
        if min(self.capacity, self.width_classes) < 1 or not 0 <= self.max_padding <= 1:
            raise ValueError(
                "the capacity and the number of classes must be positive, and the padding from 0 to 1"
            )


class _TailHistogram:
    """A histogram of tail lengths that indexes tails in ascending order of length."""

    def __init__(self, lengths: np.ndarray, counts: np.ndarray):
        self._lengths = lengths
        self._starts = np.concatenate([[0], np.cumsum(counts)])

    def runs(self, first: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield (length, first rank within that length, count) for each equal-length run in ``[first, end)``."""
        for index in range(
            np.searchsorted(self._starts, first, "right") - 1,
            np.searchsorted(self._starts, end),
        ):
            start = max(first, self._starts[index])
            yield self._lengths[index], start - self._starts[index], min(
                end, self._starts[index + 1]
            ) - start


def plan_runs(
    lengths: np.ndarray,
    counts: np.ndarray,
    options: PackingOptions,
    first_sequence: int = 0,
) -> pa.Table:
    """Plan tail placement from a histogram, as runs of ``count`` equal-length tails starting at ``first_rank``.

    Within a pattern, a run starts at slot ``first_place`` of its width class, and each sequence from
    ``first_sequence`` onward has ``per_sequence`` such slots. If ``per_sequence`` is 0, the run's tails are
    concatenated starting at token offset ``first_place``.
    """
    widths, demand = cutting_stock.width_classes(lengths, counts, options.width_classes)
    tails = _TailHistogram(lengths, counts)
    next_tail = np.cumsum(demand) - demand
    planned_runs = []
    fallback_runs = []
    sequence_id = first_sequence
    for pattern, repeats in cutting_stock.solve(
        widths, demand, options.capacity
    ).items():
        runs = []
        for width in np.flatnonzero(pattern):
            slot = 0
            for length, rank, count in tails.runs(
                next_tail[width], next_tail[width] + repeats * pattern[width]
            ):
                runs.append((length, rank, count, slot, pattern[width], sequence_id))
                slot += count
            next_tail[width] += slot
        if (
            sum(length * count for length, _, count, *_ in runs)
            >= (1 - options.max_padding) * repeats * options.capacity
        ):
            planned_runs += runs
            sequence_id += repeats
        else:
            fallback_runs += runs
    position = 0
    for length, rank, count, *_ in fallback_runs:
        planned_runs.append((length, rank, count, position, 0, sequence_id))
        position += length * count
    return pa.table(
        dict(
            zip(
                _RUN_COLUMNS,
                np.array(planned_runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T,
            )
        )
    )


def _chunk_documents(
    doc_ids: pa.Array, ids: Ragged, options: PackingOptions, prior_full_count: int
) -> pa.RecordBatch:
    """Split a batch of tokenized documents into one row per full sequence and one per tail."""
    sizes = ids.sizes + 1
    counts = -(-sizes // options.capacity)
    rows = np.repeat(np.arange(len(ids)), counts)
    starts = concat_ranges(0, counts) * options.capacity
    lengths = np.minimum(sizes[rows] - starts, options.capacity)
    ids_with_eos = np.insert(ids.values, ids.offsets[1:], options.end_id).astype(
        ID_TYPE, copy=False
    )
    offsets = (np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize).astype(np.int32)
    is_full = lengths == options.capacity

    def build_masked_ids(mask: np.ndarray) -> pa.Array:
        buffers = np.packbits(mask, bitorder="little"), offsets, ids_with_eos
        return pa.Array.from_buffers(
            pa.binary(), len(rows), list(map(pa.py_buffer, buffers))
        )

    metadata = {
        "doc_id": doc_ids.take(rows),
        "doc_tokens": sizes[rows],
        "start": starts,
        "length": lengths,
    }
    token_columns = {
        "whole_ids": build_masked_ids(is_full),
        "tail_ids": build_masked_ids(~is_full),
    }
    return pa.record_batch(
        {
            **metadata,
            "wholes_so_far": prior_full_count + np.cumsum(is_full),
            **token_columns,
        }
    )


def _tokenize_and_chunk(
    texts: DataFrame, tokenizer_path: str, options: PackingOptions
) -> DataFrame:
    """Tokenize all texts and materialize their chunks, each with a unique ``row`` id and its partition id (``task``).

    Full sequences and tails use separate token id columns, so either can be read without the other.
    """
    tokenizer = texts.sparkSession.sparkContext.broadcast(
        TokenizerFile.load(tokenizer_path)
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full_count = 0
        for batch in batches:
            chunks = _chunk_documents(
                batch["doc_id"],
                worker_encoder(tokenizer.value).ids(batch["text"]),
                options,
                full_count,
            )
            full_count = chunks["wholes_so_far"][-1].as_py()
            yield chunks

    chunks = map_text_batches(
        ensure_parallelism(texts, "doc_id"), tokenize_batches, _CHUNK_SCHEMA
    )
    numbered = chunks.withColumns(
        {"row": F.monotonically_increasing_id(), "task": F.spark_partition_id()}
    )
    return materialize(numbered, "tokens", compression="zstd")


def _build_full_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Build the pieces that each fill a sequence, positioned consecutively in partition order."""
    per_task = chunks.groupBy("task").agg(F.expr("max(wholes_so_far) AS wholes"))
    offsets = per_task.selectExpr(
        "task",
        "sum(wholes) OVER (PARTITION BY task < 0 ORDER BY task) - wholes AS earlier",
    )
    return (
        chunks.where(f"length = {capacity}")
        .join(broadcast_if_small(materialize(offsets, "wholes")), "task")
        .withColumn("position", F.expr(f"(earlier + wholes_so_far - 1) * {capacity}"))
        .selectExpr(
            "doc_id", "start", "length", "whole_ids AS ids", "doc_tokens", "position"
        )
    )


def _assign_tail_positions(chunks: DataFrame, options: PackingOptions) -> DataFrame:
    """Map each tail's ``row`` id to the global ``position`` of its first token across all padded sequences."""
    capacity = options.capacity
    histogram = chunks.groupBy("length").count().toArrow().sort_by("length")
    lengths, counts = (values.to_numpy() for values in histogram.columns)
    is_tail = lengths < capacity
    runs = plan_runs(
        lengths[is_tail],
        counts[is_tail],
        options,
        first_sequence=int(counts[~is_tail].sum()),
    )

    tails = chunks.where(f"length < {capacity}").selectExpr(
        "row", "doc_id", "length AS tail"
    )
    ranked = OrderedGroups(tails, ["tail"], ["doc_id", "row"]).annotate(
        tails, rank=RunningSum()
    )
    matched = (
        ranked.join(F.broadcast(chunks.sparkSession.createDataFrame(runs)), "tail")
        .withColumn("index", F.expr("rank - 1 - first_rank"))
        .where("index >= 0 AND index < count")
    )
    origin_expr = f"""first_sequence * {capacity}
        + IF(per_sequence = 0, first_place + index * tail, (first_place + index) DIV per_sequence * {capacity})"""
    sequence_window = (
        "PARTITION BY origin ORDER BY tail DESC, rank ROWS UNBOUNDED PRECEDING"
    )
    return matched.withColumn("origin", F.expr(origin_expr)).selectExpr(
        "row", f"origin + sum(tail) OVER ({sequence_window}) - tail AS position"
    )


def _build_tail_pieces(chunks: DataFrame, options: PackingOptions) -> DataFrame:
    """Join each tail to its position, splitting it into two pieces if it crosses a sequence boundary."""
    capacity = options.capacity
    bytes_per_id = ID_TYPE.itemsize
    split_offset = f"least(length, {capacity} - position % {capacity})"
    return (
        chunks.where(f"length < {capacity}")
        .join(_assign_tail_positions(chunks, options).hint("shuffle_hash"), "row")
        .selectExpr(
            "*",
            f"stack(2, 0L, {split_offset}, {split_offset}, length - {split_offset}) AS (skipped, taken)",
        )
        .where("taken > 0")
        .withColumn(
            "ids",
            F.expr(
                f"substring(tail_ids, skipped * {bytes_per_id} + 1, taken * {bytes_per_id})"
            ),
        )
        .selectExpr(
            "doc_id",
            "start + skipped",
            "taken",
            "ids",
            "doc_tokens",
            "position + skipped",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    options: PackingOptions = PackingOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences, returning one row per document piece.

    The columns are ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Every token belongs to exactly one piece. Sequences are numbered from 0 and filled from offset 0, without gaps.

    Texts are never truncated, and a null or empty text produces only the end token. Full sequences come first, in
    input partition order. Tails follow, with those of equal length placed in ``doc_id`` order. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    chunks = _tokenize_and_chunk(
        select_id_and_text(docs, id_column, text_column), tokenizer_path, options
    )
    pieces = _build_full_pieces(chunks, options.capacity).union(
        _build_tail_pieces(chunks, options)
    )
    position_exprs = (
        f"position DIV {options.capacity} AS sequence_id",
        f"position % {options.capacity} AS offset",
    )
    return pieces.selectExpr("*", *position_exprs).drop("position")


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingOptions.capacity, pad_id: int = 0
) -> DataFrame:
    """Build one row per ``sequence_id``: ``ids`` padded to ``capacity``, and its pieces' ``doc_ids`` and ``lengths``.

    ``pieces`` must come from ``pack_documents``, so each sequence has at most ``capacity`` pieces with unique offsets.
    Null ``doc_id`` values are preserved. Other columns are ignored. Empty input gives empty output.

    Pieces that fill a sequence skip the shuffle. This scans ``pieces`` twice, so it is best materialized first.
    """
    pad_hex = np.array([pad_id], ID_TYPE).tobytes().hex()
    concat_expr = "aggregate(pieces.ids, X'', (ids, piece) -> concat(ids, piece))"
    piece = F.struct("offset", "doc_id", "length", "ids")
    is_full = F.col("length") == capacity
    grouped = (
        pieces.where(~is_full)
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    )
    return grouped.union(
        pieces.where(is_full).select("sequence_id", F.array(piece))
    ).selectExpr(
        "sequence_id",
        f"rpad({concat_expr}, {capacity * ID_TYPE.itemsize}, X'{pad_hex}') AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )
