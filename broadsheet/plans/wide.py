"""Denormalize nine source tables into one row per client, fund account and stock holding.

Holdings belong to a client, not to an account, so each joins to every account of its client. There is
no filter on client or advisor status, and duplicate source rows multiply the result.

The plan is built around that single fan-out join. All account attributes are joined first, on tables
the size of the client base. The holdings, by far the largest table, are shuffled once while their
rows are still narrow, and the wide rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from broadsheet.operators.joins import JoinGrid, select_join_columns
from broadsheet.operators.skew import find_hot_keys, with_salt
from broadsheet.plans.layout import WIDE_COLUMNS
from broadsheet.session import map_concurrently
from broadsheet.sources.buckets import Buckets, bucket_count
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import WIDE_TABLES

CLIENT = ["client_id"]


@dataclass(frozen=True)
class JoinSpec:
    """A source table's join keys and output columns, each mapping wide column names to source column names."""

    on: Mapping[str, str]
    columns: Mapping[str, str]


_CLIENT_JOIN_KEYS = {"client_id": "client_id"}

# Listed in a valid join order, starting from counter_client.
JOIN_SPECS = {
    "client_account": JoinSpec(
        _CLIENT_JOIN_KEYS,
        {
            "fund_account": "fund_account",
            "client_org_id": "branch_no",
            "open_date": "open_date",
        },
    ),
    "client_info": JoinSpec(
        _CLIENT_JOIN_KEYS,
        {
            "client_name": "client_name",
            "client_telephone": "phonecode",
            "client_email": "email",
        },
    ),
    "org_unit": JoinSpec(
        {"client_org_id": "organization_id"},
        {
            "client_org_name": "organization_name",
            "main_serv_org_id": "organization_id",
            "main_serv_org_name": "organization_name",
        },
    ),
    "client_advisor": JoinSpec(_CLIENT_JOIN_KEYS, {"main_serv_id": "main_servuserid"}),
    "staff": JoinSpec(
        {"main_serv_id": "user_id"},
        {
            "main_serv_hrid": "login_id",
            "main_serv_name": "user_name",
            "main_serv_telephone": "phonecode",
        },
    ),
    "client_status": JoinSpec(_CLIENT_JOIN_KEYS, {"is_available": "valid_client"}),
    "holding": JoinSpec(_CLIENT_JOIN_KEYS, {"product_code": "stock_code"}),
    "stock": JoinSpec({"product_code": "stock_code"}, {"product_name": "stock_name"}),
}

# Tables that can have any number of rows per client.
FANOUT_TABLES = ("client_advisor", "client_account", "holding")


@dataclass(frozen=True)
class WideJoinInputs:
    """The two sides of the fan-out join, and the grid that spreads skewed clients across partitions."""

    accounts: DataFrame
    lots: DataFrame
    grid: JoinGrid

    @classmethod
    def gather(
        cls, sources: Sources, how: str = "inner", per_client: Sequence[DataFrame] = ()
    ) -> WideJoinInputs:
        """Build both join sides: one row per client, account and advisor, and one per lot and stock listing.

        With ``how="left"``, unmatched rows are kept and each table adds an ``_in_<table>`` flag. The
        ``per_client`` tables must have at most one row per client and are joined before the fan-out.
        """
        sources.open(*WIDE_TABLES)
        hot_key_results = map_concurrently(
            sources.spark,
            lambda name: find_hot_keys(sources[name], CLIENT),
            FANOUT_TABLES,
        )
        hot_keys = dict(zip(FANOUT_TABLES, hot_key_results))

        def prepare_source(name: str) -> DataFrame:
            df = select_join_columns(
                sources[name], JOIN_SPECS[name].on, JOIN_SPECS[name].columns
            )
            df = with_salt(df) if hot_keys.get(name) else df
            return df if how == "inner" else df.selectExpr("*", f"true AS _in_{name}")

        clients = sources["counter_client"].join(
            prepare_source("client_info"), CLIENT, how
        )
        clients = clients.join(prepare_source("client_status"), CLIENT, how)
        for lookup in per_client:
            clients = clients.join(lookup, CLIENT, "left")
        # Join each dimension directly on the table scans. There Spark broadcasts it if it is small enough,
        # and otherwise automatically splits the skewed partitions of a hot advisor, branch or stock.
        advisors = prepare_source("client_advisor").join(
            prepare_source("staff"), "main_serv_id", how
        )
        accounts = prepare_source("client_account").join(
            prepare_source("org_unit"), "client_org_id", how
        )
        lots = prepare_source("holding").join(
            prepare_source("stock"), "product_code", how
        )
        clients_with_advisors = JoinGrid(
            CLIENT, right_hot=hot_keys["client_advisor"]
        ).join(clients, advisors, how)
        return cls(
            accounts=JoinGrid(
                CLIENT, hot_keys["client_advisor"], hot_keys["client_account"]
            ).join(clients_with_advisors, accounts, how),
            lots=lots,
            grid=JoinGrid(
                CLIENT,
                hot_keys["client_advisor"] | hot_keys["client_account"],
                hot_keys["holding"],
            ),
        )

    def joined(self, how: str = "inner") -> DataFrame:
        """Return the wide rows. A sort-merge join keeps a client's rows together, which improves compression."""
        return self.grid.join(self.accounts, self.lots.hint("merge"), how)


def wide_rows(sources: Sources) -> DataFrame:
    """Inner-join the sources into the 17 wide columns, dropping clients that fail any of the joins."""
    return WideJoinInputs.gather(sources).joined().selectExpr(*WIDE_COLUMNS)


def bucketed_wide_rows(sources: Sources) -> tuple[Buckets, DataFrame]:
    """Return the bucket spec and ``wide_rows`` bucketed by client, reusing the join's partitioning to avoid a shuffle."""
    inputs = WideJoinInputs.gather(sources)
    accounts, lots = inputs.grid.place(inputs.accounts, inputs.lots.hint("merge"))
    rows = accounts.join(lots, inputs.grid.cell_keys).select(
        *dict.fromkeys([*WIDE_COLUMNS, *inputs.grid.cell_keys])
    )
    return Buckets(CLIENT, bucket_count(sources["holding"]), inputs.grid.cells), rows


def wide_rows_outer(sources: Sources) -> DataFrame:
    """Return the wide rows of every registered client, with nulls where a join has no match.

    The rows marked ``complete`` are exactly those of ``wide_rows``.
    """
    all_matched = " AND ".join(f"_in_{name} IS NOT NULL" for name in JOIN_SPECS)
    return (
        WideJoinInputs.gather(sources, "left")
        .joined("left")
        .selectExpr(*WIDE_COLUMNS, f"{all_matched} AS complete")
    )
