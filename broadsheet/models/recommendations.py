"""Stock recommendations for advisors to discuss with clients, using item-based collaborative filtering.

Each stock a client holds adds a weight to every other stock, based on the fraction of its holders who hold both.
A small popularity weight breaks ties and fills any remaining slots.

The weights form an item-item matrix. It is broadcast one bounded chunk at a time and summed per client within
each partition of baskets, so only each client's top candidates are emitted as rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from broadsheet.changes.feed import POSITION_KEY
from broadsheet.operators.columns import INSERT
from broadsheet.operators.cooccurrence import count_cooccurrences
from broadsheet.operators.kernels import top_unheld_items
from broadsheet.operators.limits import limit_per_key
from broadsheet.reports.stocks import Baskets
from broadsheet.session import map_concurrently
from broadsheet.sources.reader import Sources
from broadsheet.sources.scratch import materialize
from broadsheet.sources.snapshots import SnapshotTable, Version

STOCKS = "stocks"
VOTES = "votes"

# Added to every stock's holder count to down-weight stocks with few holders.
_SHRINKAGE = 10
_POPULARITY_WEIGHT = 0.01
# Weights are integer multiples of this unit, so sums don't depend on summation order.
_WEIGHT_UNIT = 1e-9
# Maximum number of weights per broadcast chunk, at four bytes each.
_VOTES_PER_PART = 1 << 23


def _compute_item_weights(baskets: Baskets) -> DataFrame:
    """Compute the ``weights`` that holding the stock ``item`` contributes to each of its ``partners``."""
    weights_expr = f"transform(shared, clients -> int(clients / (holders + {_SHRINKAGE}) / {_WEIGHT_UNIT}))"
    cooccurrences = count_cooccurrences(baskets.clients).join(baskets.stocks, "item")
    return cooccurrences.selectExpr("item", "partners", f"{weights_expr} AS weights")


def _build_weight_matrix(
    item_weights: DataFrame, num_items: int, candidates: range
) -> np.ndarray:
    candidate_filter = (
        f"vote -> vote.partners BETWEEN {candidates[0]} AND {candidates[-1]}"
    )
    chunk = item_weights.selectExpr(
        "item", f"inline(filter(arrays_zip(partners, weights), {candidate_filter}))"
    ).toArrow()
    item, partner, weight = (values.to_numpy() for values in chunk.columns)
    matrix = np.zeros((num_items + 1, len(candidates)), np.int32)
    matrix[item, partner - candidates[0]] = weight
    return matrix


def recommend_stocks(
    clients: DataFrame, stocks: DataFrame, item_weights: DataFrame | None, top_k: int
) -> DataFrame:
    """Return the ``top_k`` stocks each client doesn't hold. Without ``item_weights``, rank by popularity alone."""
    max_item, max_holders = stocks.selectExpr(
        "coalesce(max(item), 1)", "coalesce(max(holders), 1)"
    ).first()
    popularity_expr = (
        f"int(ceil(holders / {max_holders} * {_POPULARITY_WEIGHT / _WEIGHT_UNIT}))"
    )
    popularity_weights = stocks.selectExpr(
        "0 AS item", "array(item) AS partners", f"array({popularity_expr}) AS weights"
    )
    all_weights = (
        popularity_weights
        if item_weights is None
        else popularity_weights.union(item_weights)
    )
    items = range(1, max_item + 1)
    chunk_size = max(1, _VOTES_PER_PART // (max_item + 1))
    chunks = [
        items[start : start + chunk_size] for start in range(0, max_item, chunk_size)
    ]

    def score_chunk(candidates: range) -> DataFrame:
        matrix = clients.sparkSession.sparkContext.broadcast(
            _build_weight_matrix(all_weights, max_item, candidates)
        )
        chunk_scores = clients.mapInArrow(
            lambda baskets: top_unheld_items(
                baskets, matrix.value, candidates[0], top_k
            ),
            "client_id bigint, item bigint, weight bigint",
        )
        if candidates != chunks[-1]:
            chunk_scores = materialize(chunk_scores, "suggestions")
            matrix.destroy()
        return chunk_scores

    candidate_scores = reduce(DataFrame.union, map(score_chunk, chunks))
    recommendations = limit_per_key(
        candidate_scores, ["client_id"], ["weight DESC", "item"], top_k
    ).join(stocks, "item")
    return recommendations.selectExpr(
        "client_id", "place", "stock_code", f"weight * {_WEIGHT_UNIT} AS score"
    )


def train_recommender(
    sources: Sources, target: SnapshotTable, top_k: int = 5
) -> Version:
    """Publish each client's recommendations, storing the model as the snapshot parts ``STOCKS`` and ``VOTES``.

    Training uses only the holdings; the change feed is used for evaluation. In the version's notes, ``hits`` counts
    recommended positions that were later opened, and ``baseline_hits`` does the same for a popularity baseline.
    """
    sources.open("holding", "stock", "holding_feed")
    baskets = Baskets.gather(sources["holding"], sources["stock"])
    new_positions = (
        sources["holding_feed"]
        .where(f"operate_type = '{INSERT}'")
        .selectExpr(*POSITION_KEY)
        .distinct()
    )
    with target.draft() as draft:
        draft.write_all({STOCKS: baskets.stocks, VOTES: _compute_item_weights(baskets)})
        stocks = draft.read(STOCKS)
        draft.write(recommend_stocks(baskets.clients, stocks, draft.read(VOTES), top_k))
        baseline = recommend_stocks(
            baskets.clients.join(new_positions, "client_id", "semi"),
            stocks,
            None,
            top_k,
        )
        draft.notes["hits"], draft.notes["baseline_hits"] = map_concurrently(
            sources.spark,
            lambda df: df.join(new_positions, POSITION_KEY, "semi").count(),
            [draft.read(), baseline],
        )
    return draft
