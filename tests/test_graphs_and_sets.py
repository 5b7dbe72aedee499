"""Tests comparing graph, co-occurrence, similarity and sketch operators with brute-force results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pyarrow as pa

from broadsheet.operators import kernels
from broadsheet.operators.cooccurrence import top_cooccurrences
from broadsheet.operators.graphs import (
    ancestor_pairs,
    connected_components,
    resolve_chains,
)
from broadsheet.operators.set_similarity import (
    candidate_buckets,
    choose_signature_params,
    similar_sets,
)
from broadsheet.operators.sketches import frequent_values, range_bounds
from tests.support import to_multiset, make_df


def test_connected_components_handles_long_chains_and_hubs_across_tasks(at_scale):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1060), 60)
    components = [
        list(range(60)),
        shuffled,
        list(range(2000, 2100)),
        [-(2**63), 2**63 - 1],
        [5000],
    ]
    edges = [
        *zip(components[0], components[0][1:]),
        *zip(shuffled, shuffled[1:]),
        tuple(components[3]),
        (5000, 5000),
    ]
    edges += [(2050, leaf) for leaf in components[2]] * 2
    rng.shuffle(edges)
    result_df = connected_components(make_df(at_scale, edges, "src bigint, dst bigint"))
    assert to_multiset(result_df) == to_multiset(
        (node, min(nodes)) for nodes in components for node in nodes
    )


def test_graph_without_edges_has_no_components(spark):
    assert (
        connected_components(make_df(spark, [], "src bigint, dst bigint")).count() == 0
    )


def test_resolve_chains_detects_terminal_nodes_dead_ends_and_cycles(spark):
    rng = random.Random(2)
    nodes = {n: (n + 1, n == 70) for n in range(71)}
    nodes |= {n: (n + 1, False) for n in range(100, 117)}
    nodes |= {
        n: (rng.choice([None, 9999, *range(200, 260)]), rng.random() < 0.05)
        for n in range(200, 260)
    }
    nodes |= {
        300: (300, False),
        301: (302, False),
        302: (303, False),
        303: (302, False),
        304: (304, True),
    }

    def traverse_chain(node):
        visited = []
        while node in nodes and node not in visited:
            if nodes[node][1]:
                return "found", node, len(visited)
            visited.append(node)
            node = nodes[node][0]
        return "cycle" if node in visited else "dead_end", None, None

    df = make_df(
        spark,
        [(node, *link) for node, link in nodes.items()],
        "node bigint, next bigint, is_end boolean",
    )
    assert to_multiset(resolve_chains(df)) == to_multiset(
        (node, *traverse_chain(node)) for node in nodes
    )


def test_ancestor_pairs_handles_deep_hierarchies_and_cycles_without_duplicates(spark):
    parents = {n: n - 1 for n in range(1, 41)} | {
        0: None,
        50: 999,
        60: 60,
        70: 71,
        71: 72,
        72: 70,
        73: 72,
    }
    expected = []
    for start in parents:
        chain, node = [], start
        while node in parents and node not in chain:
            chain.append(node)
            node = parents[node]
        expected += [(start, ancestor, depth) for depth, ancestor in enumerate(chain)]
    assert to_multiset(
        ancestor_pairs(make_df(spark, parents.items(), "node bigint, parent bigint"))
    ) == to_multiset(expected)


def random_baskets():
    rng = random.Random(3)
    return [rng.sample(range(30), rng.randrange(8)) for _ in range(200)] + [
        list(range(30)),
        [99],
    ]


def expected_partners(baskets, keep):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    for item in {item for item, _ in pair_counts}:
        ranked = sorted(
            (-count, partner)
            for (left_item, partner), count in pair_counts.items()
            if left_item == item
        )
        yield from (
            (item, rank, partner, -count)
            for rank, (count, partner) in enumerate(ranked[:keep], 1)
        )


def test_top_cooccurrences_match_brute_force(at_scale):
    baskets = random_baskets()
    result_df = top_cooccurrences(
        make_df(at_scale, [(basket,) for basket in baskets], "items array<int>"), 4
    )
    assert to_multiset(result_df) == to_multiset(expected_partners(baskets, 4))


def test_cooccurrence_kernels_match_brute_force_with_small_blocks(monkeypatch):
    monkeypatch.setattr(kernels, "BLOCK_VALUES", 50)
    baskets = random_baskets()
    batches = pa.table({"items": pa.array(baskets, pa.list_(pa.int32()))}).to_batches(7)
    counts = pa.Table.from_batches(kernels.partner_counts(batches)).sort_by("item")
    actual = pa.Table.from_batches(kernels.best_partners(counts.to_batches(5), keep=3))
    assert to_multiset(row.values() for row in actual.to_pylist()) == to_multiset(
        expected_partners(baskets, 3)
    )


def test_signature_params_cover_worst_case_pair():
    assert choose_signature_params(8, Fraction(4, 5), 0.01) == (6, 33)
    assert choose_signature_params(3, Fraction(1), 0.01) == (3, 1)


def test_similar_sets_has_no_false_positives_and_high_recall(at_scale):
    rng = random.Random(4)
    sets = [set(range(9))] * 25 + [set(range(10))] * 3 + [set(range(7))] * 2
    for _ in range(60):
        original = set(rng.sample(range(400), rng.choice([9, 10, 18, 45])))
        sets += [original, original - {min(original)} | {rng.randrange(400, 500)}]
    expected = {
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 8
        and 5 * len(left & right) >= 4 * len(left | right)
    }
    sets_df = make_df(
        at_scale, enumerate(map(list, sets)), "owner bigint, items array<int>"
    )
    actual = to_multiset(similar_sets(sets_df, 8, Fraction(4, 5)))
    assert set(actual.values()) == {1} and actual.keys() <= expected
    assert len(expected - actual.keys()) <= 3 and all(
        pair[3] < 1 for pair in expected - actual.keys()
    )


def test_sets_with_common_subset_produce_few_candidate_pairs(spark):
    rng = random.Random(5)
    sets = [[*range(20), *rng.sample(range(100, 5000), 7)] for _ in range(1500)]
    sets.append([*sets[0][:-1], 9999])
    sets_df = make_df(spark, enumerate(sets), "set_id bigint, items array<int>")
    buckets = defaultdict(list)
    for signature, set_id, _ in sorted(
        candidate_buckets(sets_df, 8, Fraction(4, 5), 0.01).collect()
    ):
        buckets[signature].append(set_id)
    candidates = {
        pair for members in buckets.values() for pair in combinations(members, 2)
    }
    assert (0, 1500) in candidates and len(candidates) < 0.01 * len(sets) ** 2 / 2


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_column(spark):
    value_sql = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2 WHEN id % 300 = 5 THEN -3 ELSE id END"
    df = spark.range(300_000, numPartitions=6).selectExpr(f"{value_sql} AS v")
    nulls_df = spark.range(90_000).selectExpr("NULL")
    actual = dict(frequent_values(df.union(nulls_df), "v", 0.01).collect())
    assert actual.keys() == {-1, -2}
    assert abs(actual[-1] - 100_000) <= 750 and abs(actual[-2] - 3000) <= 750


def test_range_bounds_are_input_values_within_rank_tolerance(spark):
    base, row_count = 2**62 + 1, 150_000
    values = sorted(base + (0 if n % 3 == 0 else 2 * n) for n in range(row_count))
    df = spark.range(row_count, numPartitions=6).selectExpr(
        f"{base} + IF(id % 3 = 0, 0, 2 * id) AS v"
    )
    bounds = sorted(range_bounds(df, "v", 64).collect())
    tolerance = 0.002 * row_count + 1
    assert [index for index, _ in bounds] == list(range(1, 64))
    for index, bound in bounds:
        assert values[bisect_left(values, bound)] == bound
        assert (
            bisect_left(values, bound) - tolerance
            <= index * row_count / 64
            <= bisect_right(values, bound) + tolerance
        )


def test_sketches_are_empty_for_all_null_input(spark):
    nulls_df = spark.range(3).selectExpr("IF(id < 0, id, NULL) AS v")
    assert (
        range_bounds(nulls_df, "v", 4).collect() == []
        and frequent_values(nulls_df, "v", 0.01).collect() == []
    )
