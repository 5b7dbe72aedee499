"""Deterministic client sampling that keeps all related rows, so joins still match in trial builds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from broadsheet.operators.joins import skew_join
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import EXPORT_TABLES
from broadsheet.sources.snapshots import SnapshotTable

_HASH_RANGE = 1 << 32


def sample_clients(
    sources: Sources, target: SnapshotTable, rate: float, seed: int
) -> Sources:
    """Write the export's source tables for a fraction ``rate`` of registered clients, and return them as sources.

    Clients are selected by a hash of the seed and client ID, so each table is filtered during its scan and
    a higher rate yields a superset of a lower one. Tables without ``client_id`` are copied in full.
    """
    if not 0 <= rate <= 1:
        raise ValueError("rate must be between 0 and 1")
    sources.open(*EXPORT_TABLES)
    is_sampled = f"pmod(xxhash64({seed}L, client_id), {_HASH_RANGE}) < {round(rate * _HASH_RANGE)}"
    sampled_clients = sources["counter_client"].where(is_sampled)

    def sample_table(name: str) -> DataFrame:
        df = sources[name]
        if name == "counter_client":
            return sampled_clients
        if "client_id" not in df.columns:
            return df
        return skew_join(
            df.where(is_sampled), sampled_clients, ["client_id"], "semi"
        ).selectExpr(*df.columns)

    with target.draft() as draft:
        draft.write_all({name: sample_table(name) for name in EXPORT_TABLES})
    return Sources(sources.spark, {name: draft.read(name) for name in EXPORT_TABLES})
