"""Read and write queries that run against a folder of source tables. Results are read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources import clustered
from broadsheet.sources.catalog import CatalogTable
from broadsheet.sources.reader import Sources
from broadsheet.sources.sample import sample_clients
from broadsheet.sources.snapshots import SnapshotTable


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fund accounts table by name and validate it against its declared schema."""
    return Sources.in_folder(spark, data_dir)["client_account"]


def _registered_accounts(sources: Sources) -> DataFrame:
    accounts = sources["counter_client"].join(sources["client_account"], "client_id")
    return accounts.selectExpr(
        "client_id", "fund_account", "branch_no AS client_org_id", "open_date"
    )


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog table from the accounts of registered clients."""
    accounts = _registered_accounts(Sources.in_folder(spark, data_dir))
    return CatalogTable.scratch(spark, "registered_accounts").create_as(accounts)


def drop_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join registered accounts to client names via a staging table, then drop the staging table."""
    sources = Sources.in_folder(spark, data_dir).open(
        "counter_client", "client_account", "client_info"
    )
    staging_table = CatalogTable.scratch(spark, "registered_accounts")
    client_names = sources["client_info"].select("client_id", "client_name")
    joined_df = staging_table.create_as(_registered_accounts(sources)).join(
        client_names, "client_id"
    )
    result_df = CatalogTable.scratch(spark, "named_accounts").create_as(joined_df)
    staging_table.drop()
    return result_df


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot of all accounts, then replace it with only the accounts of registered clients."""
    sources = Sources.in_folder(spark, data_dir).open(
        "counter_client", "client_account"
    )
    table = SnapshotTable.scratch(spark, "accounts")
    table.publish(sources["client_account"])
    table.publish(_registered_accounts(sources.replacing(client_account=table.read())))
    return table.read()


def _account_holdings(accounts: DataFrame, holdings: DataFrame) -> DataFrame:
    totals = holdings.groupBy("client_id").agg(
        F.expr("count(*) AS holding_rows"),
        F.expr("count(DISTINCT stock_code) AS stocks"),
        F.expr("sum(market_value) AS market_value"),
    )
    return accounts.join(totals, "client_id").selectExpr(
        "fund_account", *totals.columns
    )


def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts and holdings by client, then aggregate each account's holdings without shuffling stored rows."""
    table_names = ("client_account", "holding")
    sources = Sources.in_folder(spark, data_dir).open(*table_names)
    tables = [
        (sources[name], CatalogTable.scratch(spark, name)) for name in table_names
    ]
    accounts, holdings = clustered.cluster_by_key(tables, "client_id")
    return _account_holdings(accounts.regular(), holdings.regular()).union(
        _account_holdings(accounts.hot(), holdings.hot())
    )


def client_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 42
) -> DataFrame:
    """Write a client sample with all related rows, then count accounts, holdings and service links per client."""
    sample = sample_clients(
        Sources.in_folder(spark, data_dir),
        SnapshotTable.scratch(spark, "sample"),
        rate,
        seed,
    )
    tables_to_count = {
        "accounts": "client_account",
        "holdings": "holding",
        "links": "service_rel",
    }
    clients = sample["counter_client"]
    for count_column, table_name in tables_to_count.items():
        counts = (
            sample[table_name]
            .groupBy("client_id")
            .agg(F.expr(f"count(*) AS {count_column}"))
        )
        clients = clients.join(counts, "client_id", "left")
    return clients.fillna(0, list(tables_to_count))
