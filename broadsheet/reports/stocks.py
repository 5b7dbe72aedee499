"""Per-stock reports: holder counts, lot value quantiles and co-occurrence with other stocks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.cooccurrence import top_cooccurrences
from broadsheet.operators.numbering import sequential_id
from broadsheet.sources.scratch import materialize

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_HOLDER_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of about 0.2%.
_VALUE_SKETCH_SIZE = 2000
# Sketches store 64-bit integers. A decimal(19,2) in cents fits after adding this offset if negative, else subtracting it.
_CENTS_SHIFT = 5 * 10**18
# Sketch quantile lookups require constant ranks, so the sketch is queried at this many evenly spaced steps.
_RANK_STEPS = 400


@dataclass(frozen=True)
class Baskets:
    """Per-client baskets of listed stocks, with stock codes encoded as small integer IDs.

    ``clients`` has ``client_id`` and the distinct ``items`` held, bounded by the number of listed stocks.
    ``stocks`` has the ``item``, ``stock_code`` and number of ``holders`` of each held stock. Item IDs are
    assigned in stock code order.
    """

    clients: DataFrame
    stocks: DataFrame

    @classmethod
    def gather(cls, holding: DataFrame, stock: DataFrame) -> Baskets:
        """Build and materialize the baskets in a single scan of the holdings."""
        codes = stock.where("stock_code IS NOT NULL").select("stock_code").distinct()
        indexed = sequential_id(codes, ["stock_code"], "item").selectExpr(
            "stock_code", "CAST(item AS INT) AS item"
        )
        items = materialize(indexed, "stock_items")
        client_items = holding.where("client_id IS NOT NULL").join(items, "stock_code")
        clients = materialize(
            client_items.groupBy("client_id").agg(F.expr("collect_set(item) AS items")),
            "baskets",
        )
        holder_counts = (
            clients.selectExpr("explode(items) AS item")
            .groupBy("item")
            .agg(F.expr("count(*) AS holders"))
        )
        return cls(clients, holder_counts.join(items, "item"))


def find_co_held_stocks(baskets: Baskets, top: int) -> DataFrame:
    """Return the ``top`` stocks most often held together with each stock, with ``confidence`` and ``lift``."""
    stocks = baskets.stocks.selectExpr("item", "stock_code", "holders")
    return (
        top_cooccurrences(baskets.clients, top)
        .join(stocks, "item")
        .join(stocks.toDF("partner", "other_code", "other_holders"), "partner")
        .selectExpr(
            "stock_code",
            "place",
            "other_code",
            "shared AS shared_clients",
            "shared / holders AS confidence",
            f"confidence * {baskets.clients.count()} / other_holders AS lift",
        )
    )


def holder_estimates(holding: DataFrame) -> DataFrame:
    """Return exact ``lots``, approximate distinct ``holders``, and approximate median and p95 lot value per stock.

    Values are sketched as integer cents, so each estimate is the exact value of some lot. Negative and non-negative
    values use separate sketches, and their exact counts determine which one contains a given quantile.
    """

    def build_sketch(condition: str, offset: int, alias: str) -> Column:
        cents = f"IF({condition}, bigint(market_value * 100 + {offset}), NULL)"
        return F.expr(
            f"kll_sketch_agg_bigint({cents}, {_VALUE_SKETCH_SIZE}) AS {alias}"
        )

    def value_expr(sketch_col: str, offset: int, rank: str) -> str:
        ranks = f"array({', '.join(f'{step / _RANK_STEPS}D' for step in range(_RANK_STEPS + 1))})"
        cents = f"kll_sketch_get_quantile_bigint({sketch_col}, {ranks})[int(round({rank} * {_RANK_STEPS}))]"
        return (
            f"CAST((CAST({cents} AS DECIMAL(20)) - {offset}) * 0.01 AS DECIMAL(19, 2))"
        )

    def quantile_expr(rank: float, alias: str) -> str:
        position = f"{rank}D * valued"
        return f"""CASE WHEN {position} < negatives THEN {value_expr("negative", _CENTS_SHIFT, f"{position} / negatives")}
            WHEN valued > 0 THEN {value_expr("other", -_CENTS_SHIFT, f"({position} - negatives) / (valued - negatives)")}
            END AS {alias}"""

    sketches = (
        holding.where("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(
            F.expr("count(*) AS lots"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(client_id, {_HOLDER_SKETCH_BITS})) AS holders"
            ),
            F.expr("count(market_value) AS valued"),
            F.expr("count_if(market_value < 0) AS negatives"),
            build_sketch("market_value < 0", _CENTS_SHIFT, "negative"),
            build_sketch("market_value >= 0", -_CENTS_SHIFT, "other"),
        )
    )
    quantiles = quantile_expr(0.5, "median_value"), quantile_expr(0.95, "p95_value")
    return sketches.selectExpr("stock_code", "lots", "holders", *quantiles)
