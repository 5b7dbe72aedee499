"""Find the records dropped by the export's inner joins, and those that could be recovered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import skew_join
from broadsheet.plans.factors import accounts_with_known_branch, known_advisors
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import WIDE_TABLES

# The reason a client is dropped at each of the eight joins, in join order.
LOSS_REASONS = (
    "no_account",
    "no_info",
    "unknown_branch",
    "no_advisor",
    "unknown_advisor",
    "no_status",
    "no_holding",
    "unknown_stock",
)
STOCK_CODE_WIDTH = 6

_REGISTERED_BIT = 1


def _reason_bit(reason: str) -> int:
    return 2 << LOSS_REASONS.index(reason)


def find_dropped_clients(sources: Sources) -> DataFrame:
    """Return registered clients without export rows, with the ``stage_no`` and ``reason`` of the first failing join.

    Each source row sets bits for the reasons it rules out. The bitmasks are ORed per client in a single shuffle.
    """
    sources.open(*WIDE_TABLES)
    listed_codes = (
        sources["stock"]
        .selectExpr("stock_code", f"{_reason_bit('unknown_stock')} AS listed")
        .distinct()
    )
    lots = skew_join(sources["holding"], listed_codes, ["stock_code"], "left")
    source_masks = [
        (sources["counter_client"], _REGISTERED_BIT),
        (sources["client_account"], _reason_bit("no_account")),
        (sources["client_info"], _reason_bit("no_info")),
        (accounts_with_known_branch(sources), _reason_bit("unknown_branch")),
        (sources["client_advisor"], _reason_bit("no_advisor")),
        (known_advisors(sources), _reason_bit("unknown_advisor")),
        (sources["client_status"], _reason_bit("no_status")),
        (lots, f"{_reason_bit('no_holding')} | coalesce(listed, 0)"),
    ]
    client_masks = reduce(
        DataFrame.union,
        (df.selectExpr("client_id", f"{mask} AS bits") for df, mask in source_masks),
    )
    stage_cases = " ".join(
        f"WHEN bits & {_reason_bit(reason)} = 0 THEN {stage_no}"
        for stage_no, reason in enumerate(LOSS_REASONS, 1)
    )
    reasons = ", ".join(f"'{reason}'" for reason in LOSS_REASONS)
    return (
        client_masks.groupBy("client_id")
        .agg(F.expr("bit_or(bits) AS bits"))
        .where(f"bits & {_REGISTERED_BIT} != 0")
        .selectExpr(
            "client_id",
            f"CASE {stage_cases} END AS stage_no",
            f"elt(stage_no, {reasons}) AS reason",
        )
        .where("stage_no IS NOT NULL")
    )


def find_repairable_codes(sources: Sources) -> DataFrame:
    """Return each unlisted stock code in the holdings, with its lot count, market value and likely ``listed_code``.

    Codes are trimmed, uppercased and zero-padded to undo common spreadsheet and data entry errors.
    ``listed_code`` is null if the normalized code matches no listed stock.
    """
    sources.open("holding", "stock")
    listed_codes = sources["stock"].select("stock_code").distinct()
    cleaned_code = "upper(trim(stock_code))"
    repaired_code = f"IF({cleaned_code} = '', NULL, repeat('0', {STOCK_CODE_WIDTH} - char_length({cleaned_code})) || {cleaned_code})"
    return (
        sources["holding"]
        .where("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(F.expr("count(*) AS lots"), F.expr("sum(market_value) AS market_value"))
        .join(listed_codes, "stock_code", "anti")
        .join(
            listed_codes.toDF("listed_code"),
            F.expr(f"listed_code = {repaired_code}"),
            "left",
        )
        .selectExpr("stock_code", "listed_code", "lots", "market_value")
    )
