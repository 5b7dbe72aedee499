"""NumPy kernels that each process a single partition.

This module is pickled by value with the tasks, so executors don't need the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Each task processes its rows in blocks of about this many values to bound memory usage.
BLOCK_VALUES = 4_000_000


def _rebatch(
    batches: Iterable[pa.RecordBatch], size_func: Callable[[pa.RecordBatch], int]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_func(batch)
        if buffered_size >= BLOCK_VALUES:
            yield pa.concat_batches(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.concat_batches(buffer)


def union_components(root: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge edges (columns of ``endpoints``) into the union-find array ``root``; return each node's minimum root."""
    while True:
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return root
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent


def local_components(edges: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find connected components per block of edges, yielding each ``node`` with its component's minimum as ``root``."""
    for block in _rebatch(edges, len):
        nodes, endpoints = np.unique(
            np.stack([block["src"].to_numpy(), block["dst"].to_numpy()]),
            return_inverse=True,
        )
        root = union_components(np.arange(len(nodes)), endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[root]})


def _to_single_row_list(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values.astype(np.int32))


def partner_counts(baskets: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of baskets, yield every ``item`` with its co-occurring ``partners`` and ``shared`` basket counts.

    These are the sparse rows of the block's item-basket matrix times its transpose; an item is also its own partner.
    """
    for block in _rebatch(baskets, lambda batch: len(batch["items"].flatten())):
        yield from _rebatch(
            _cooccurrence_batches(block["items"]),
            lambda row: 16 * len(row["partners"].values),
        )


def _cooccurrence_batches(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    items = baskets.flatten().to_numpy()
    sizes = baskets.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    item_order = np.argsort(items)
    unique_items, first_indices = np.unique(items[item_order], return_index=True)
    for item, basket_ids in zip(
        unique_items,
        np.split(
            np.repeat(np.arange(len(sizes)), sizes)[item_order], first_indices[1:]
        ),
    ):
        ends = np.cumsum(sizes[basket_ids])
        item_indices = np.repeat(
            starts[basket_ids] - (ends - sizes[basket_ids]), sizes[basket_ids]
        ) + np.arange(ends[-1])
        partners, shared = np.unique(items[item_indices], return_counts=True)
        yield pa.record_batch(
            {
                "item": pa.array([item], pa.int32()),
                "partners": _to_single_row_list(partners),
                "shared": _to_single_row_list(shared),
            }
        )


def best_partners(
    counts: Iterable[pa.RecordBatch], keep: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``partner_counts`` rows, which must be sorted by item, and return each item's top ``keep`` partners."""
    rankings = (
        _rank_partners(item, partners, shared, keep)
        for item, partners, shared in _sum_counts_by_item(counts)
    )
    return _rebatch(rankings, lambda ranking: 16 * len(ranking))


def partner_totals(counts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate ``partner_counts`` rows, which must be sorted by item, into one row per item."""
    rows = (
        pa.record_batch(
            {
                "item": pa.array([item], pa.int32()),
                "partners": [partners],
                "shared": [shared],
            }
        )
        for item, partners, shared in _sum_counts_by_item(counts)
    )
    return _rebatch(rows, lambda row: 16 * len(row["partners"].values))


def top_unheld_items(
    baskets: Iterable[pa.RecordBatch],
    weight_matrix: np.ndarray,
    first_item: int,
    keep: int,
) -> Iterator[pa.RecordBatch]:
    """For each ``client_id``, yield the top ``keep`` items by total ``weight``, excluding the client's own ``items``.

    ``weight_matrix[i, j]`` is the weight that holding item ``i`` contributes to item ``first_item + j``. Row 0
    applies to every client. Items with zero weight are excluded, and ties go to the lowest item id.
    """
    for batch in baskets:
        row_indices, items, weights = [], [], []
        for row_index, held_items in enumerate(
            batch["items"].to_numpy(zero_copy_only=False)
        ):
            scores = weight_matrix[0] + weight_matrix[held_items].sum(
                axis=0, dtype=np.int64
            )
            scores[
                held_items[
                    (held_items >= first_item) & (held_items < first_item + len(scores))
                ]
                - first_item
            ] = -1
            candidates = np.flatnonzero(
                scores
                >= max(np.partition(scores, -min(keep, len(scores)))[-keep:].min(), 1)
            )
            top_indices = candidates[
                np.argsort(-scores[candidates], kind="stable")[:keep]
            ]
            row_indices += [row_index] * len(top_indices)
            items += (top_indices + first_item).tolist()
            weights += scores[top_indices].tolist()
        if row_indices:
            yield pa.record_batch(
                {
                    "client_id": batch["client_id"].take(row_indices),
                    "item": items,
                    "weight": weights,
                }
            )


def _sum_counts_by_item(
    counts: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    current_item = partners = shared = None
    for batch in counts:
        for item, row_partners, row_shared in zip(
            batch["item"].to_pylist(), batch["partners"], batch["shared"]
        ):
            if item != current_item:
                if current_item is not None:
                    yield current_item, partners, shared
                current_item = item
                partners = np.empty(0, np.int32)
                shared = np.empty(0, np.int64)
            partners, inverse_indices = np.unique(
                np.append(partners, row_partners.values.to_numpy()), return_inverse=True
            )
            shared = np.bincount(
                inverse_indices, np.append(shared, row_shared.values.to_numpy())
            ).astype(np.int64)
    if current_item is not None:
        yield current_item, partners, shared


def _rank_partners(
    item: int, partners: np.ndarray, shared: np.ndarray, keep: int
) -> pa.RecordBatch:
    order = np.argsort(-shared, kind="stable")
    top_indices = order[partners[order] != item][:keep]
    return pa.record_batch(
        {
            "item": np.full(len(top_indices), item, np.int32),
            "place": np.arange(1, len(top_indices) + 1, dtype=np.int32),
            "partner": partners[top_indices],
            "shared": shared[top_indices],
        }
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
