"""Pseudonymize the wide rows for analysts and testers: drop names and contacts, and replace ids with pseudonyms.

Branch and opening year could still re-identify a client, so both are suppressed for small cohorts. Suppression is
applied to the accounts before the fan-out join with the holdings, and the wide rows are never shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import skew_join
from broadsheet.plans.wide import CLIENT, WideJoinInputs
from broadsheet.sources.reader import Sources
from broadsheet.sources.scratch import materialize, scratch_scope
from broadsheet.sources.snapshots import SnapshotTable, Version

MIN_COHORT_SIZE = 5

# Maps each pseudonym column to the id column it replaces.
PSEUDONYM_COLUMNS = {
    "client_key": "client_id",
    "account_key": "fund_account",
    "advisor_key": "main_serv_id",
}
_CLEARTEXT_COLUMNS = (
    "client_org_id",
    "open_year",
    "suppressed",
    "is_available",
    "product_code",
    "product_name",
)


def pseudonym(secret: Column, name: str) -> Column:
    """Hash ``<secret>:<name>:<value>`` with SHA-256. The name makes equal ids in different columns hash differently."""
    return F.sha2(F.concat(secret, F.lit(f":{name}:"), F.col(name).cast("string")), 256)


def _suppress_small_cohorts(inputs: WideJoinInputs, min_clients: int) -> DataFrame:
    """Null out branch and year and set ``suppressed`` on accounts whose cohort has too few clients with wide rows."""
    cohort_expr = "struct(client_org_id, year(open_date) AS open_year) AS cohort"
    accounts = materialize(
        inputs.accounts.selectExpr(
            *PSEUDONYM_COLUMNS.values(), "is_available", cohort_expr
        ),
        "accounts",
    )
    members = (
        accounts.select(*CLIENT, "cohort")
        .distinct()
        .join(inputs.lots.select(CLIENT).distinct(), CLIENT, "semi")
    )
    cohorts = materialize(
        members.groupBy("cohort").agg(
            F.expr(f"count(*) < {min_clients} AS suppressed")
        ),
        "cohorts",
    )
    masked_columns = {
        name: F.expr(f"IF(suppressed, NULL, cohort.{name})")
        for name in ("client_org_id", "open_year")
    }
    return (
        skew_join(accounts, cohorts, ["cohort"])
        .withColumns(masked_columns)
        .drop("cohort")
    )


def pseudonymous_rows(
    sources: Sources, secret: str | None, min_clients: int = MIN_COHORT_SIZE
) -> DataFrame:
    """Return all wide rows, including duplicates, with only pseudonyms, branch, opening year, availability and stock.

    Where fewer than ``min_clients`` distinct clients share a branch and a year, both are null and ``suppressed``
    is true. A null year is treated as a separate year. Pseudonyms are deterministic for a given ``secret``, so
    outputs of different nightly runs can be joined. The id space is small enough to brute-force, so anyone who
    knows or can guess the secret can reverse the pseudonyms; a missing or empty secret is rejected.
    """
    if not secret or min_clients < 1:
        raise ValueError(
            "pseudonyms need a secret, and the least number of clients must be positive"
        )
    # Use a scalar subquery, since a literal would expose the secret in query plans and event logs.
    secret_col = sources.spark.createDataFrame(pa.table({"secret": [secret]})).scalar()
    inputs = WideJoinInputs.gather(sources)
    accounts, lots = inputs.grid.place(
        _suppress_small_cohorts(inputs, min_clients), inputs.lots
    )
    accounts = accounts.withColumns(
        {key: pseudonym(secret_col, name) for key, name in PSEUDONYM_COLUMNS.items()}
    )
    # The join partitions and sorts by its keys. Lead with a hash so a row's file and position do not leak the id.
    shuffle_key = F.xxhash64(pseudonym(secret_col, "client_id"))
    accounts, lots = (
        side.withColumn("scattered", shuffle_key) for side in (accounts, lots)
    )
    return accounts.join(
        lots.hint("merge"), ["scattered", *inputs.grid.cell_keys]
    ).select(*PSEUDONYM_COLUMNS, *_CLEARTEXT_COLUMNS)


def publish_pseudonymous(
    sources: Sources,
    target: SnapshotTable,
    secret: str | None,
    min_clients: int = MIN_COHORT_SIZE,
) -> Version:
    """Overwrite ``target`` with ``pseudonymous_rows``. Neither the secret nor a mapping back to the ids is stored."""
    with scratch_scope(sources.spark):
        return target.publish(pseudonymous_rows(sources, secret, min_clients))
