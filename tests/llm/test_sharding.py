"""Tests that the shard lookup table is balanced and stable, and that assigning rows to shards needs no shuffle."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from broadsheet.llm import sharding
from broadsheet.llm.queries import sharded_documents
from broadsheet.llm.sharding import ShardTable, assign_shards, preferences, write_shards
from tests.llm.corpus import documents, with_conflicting_columns
from tests.llm.spark_hashes import xxhash64
from tests.support import to_multiset, data_dir, physical_plan

WEIGHTS = st.dictionaries(
    st.text("abé", min_size=1), st.integers(1, 3), min_size=1, max_size=7
)


def reference_slot_table(weights, size):
    """Return the shard name for each slot, probing from each shard's initial slot with its own stride."""
    digests = {name: hashlib.sha256(name.encode()).hexdigest() for name in weights}
    positions = {name: int(digest[:16], 16) % size for name, digest in digests.items()}
    owners = [None] * size
    num_free = size
    while num_free:
        for name in sorted(Counter(weights).elements())[:num_free]:
            while owners[positions[name]]:
                positions[name] = (
                    positions[name] + int(digests[name][16:32], 16) % (size - 1) + 1
                ) % size
            owners[positions[name]], num_free = name, num_free - 1
    return owners


@given(WEIGHTS, st.sampled_from([23, 211]))
def test_shard_table_matches_reference(weights, size):
    table = ShardTable.build(weights, size)
    assert [table.shards[owner] for owner in table.owners] == reference_slot_table(
        weights, size
    )


def test_shards_claim_first_free_preferred_slot_in_round_robin_order(monkeypatch):
    preferred_slots = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "preferences", lambda shard, size: iter(preferred_slots[shard])
    )
    assert ShardTable.build("cab", 7).owners == (1, 0, 1, 0, 2, 2, 0)


def test_slot_counts_are_balanced_and_proportional_to_weights():
    assert sorted(preferences("any", 101)) == list(range(101))
    assert set(Counter(ShardTable.numbered(64).owners).values()) == {1024, 1025}
    assert Counter(ShardTable.build({"small": 1, "large": 3}, 401).owners) == {
        0: 301,
        1: 100,
    }


def test_adding_shard_causes_near_minimal_reassignment():
    assert (
        1 / 65
        <= ShardTable.numbered(64).moved_share(ShardTable.numbered(65))
        < 1.5 / 65
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (["a"], 9), ("abc", 2), ({"a": 0}, 7)]
)
def test_rejects_invalid_table_configuration(shards, size):
    with pytest.raises(ValueError):
        ShardTable.build(shards, size)


def test_shard_assignments_match_reference_on_generated_corpus(at_scale):
    sharded_df = sharded_documents(at_scale, data_dir("sf0.01"))
    assert not re.search(
        "Exchange hashpartitioning|Python|Arrow|ExistingRDD", physical_plan(sharded_df)
    )
    owners = reference_slot_table(
        {f"shard-{index:05d}": 1 for index in range(64)}, 65_537
    )
    slots = [xxhash64(str(doc_id)) % 65_537 for doc_id in range(1000)]
    assert to_multiset(sharded_df.select("doc_id", "slot", "shard")) == to_multiset(
        zip(range(1000), slots, map(owners.__getitem__, slots))
    )


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, None), (1, None), (None, ""), (None, "x" * 10**6), (2, "b")]
        )
    )
    table = ShardTable.build(["it's", 'a "b"', "c"], 31)
    sharded_df = assign_shards(docs.withColumn("shard", docs.lang), table)
    assert (
        to_multiset(sharded_df.drop("slot", "shard")) == to_multiset(docs)
        and sharded_df.select("doc_id", "shard").distinct().count() == 3
    )
    write_shards(docs, table, f"{tmp_path}/shards")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/shards")) == to_multiset(
        assign_shards(docs, table)
    )
    assert assign_shards(documents(spark, []), table).collect() == []
    write_shards(documents(spark, []), table, f"{tmp_path}/none")
    assert [path.name for path in tmp_path.glob("none/*")] == ["_SUCCESS"]
