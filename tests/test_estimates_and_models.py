"""Tests that compare approximate queries and ML models with exact results or baselines."""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from heapq import nlargest

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from broadsheet.models import recommendations
from broadsheet.models.features import SIZE_COLUMNS, client_business
from broadsheet.models.recommendations import train_recommender
from broadsheet.models.segments import train_segmentation_model, assign_segments
from broadsheet.models.validity import (
    build_labelled_features,
    train_validity_model,
    score_clients,
)
from broadsheet.period import PERIOD_START_DATE
from broadsheet.plain_sql import plain_sql
from broadsheet.quality.queries import approx_hot_keys, approx_range_bounds
from broadsheet.relations import persons
from broadsheet.relations.persons import find_duplicate_registrations
from broadsheet.relations.queries import similar_portfolios
from broadsheet.reports.queries import approx_stock_holders
from broadsheet.reports.stocks import holder_estimates
from broadsheet.sources.reader import Sources
from broadsheet.sources.schemas import SCHEMAS
from broadsheet.sources.snapshots import SnapshotTable
from tests.datasets import write_edge_case_tables, write_tables
from tests.support import (
    assert_same_as_sql,
    to_multiset,
    data_dir,
    connect_duckdb,
    make_df,
)


@pytest.fixture
def folder():
    return data_dir("sf0.01")


def fetch_sql_rows(folder, sql):
    return connect_duckdb(folder).execute(sql).fetchall()


def test_approx_hot_keys_are_within_tolerance(spark, folder):
    estimates_by_column = defaultdict(dict)
    for name, value, row_count in approx_hot_keys(spark, folder).collect():
        estimates_by_column[name][value] = row_count
    assert len(estimates_by_column) == 4
    exact_rows = fetch_sql_rows(folder, plain_sql("rows_per_join_key"))
    for name, estimates in estimates_by_column.items():
        counts = {
            value: row_count
            for column, value, row_count in exact_rows
            if column == name
        }
        total = sum(counts.values())
        assert {
            value for value, row_count in counts.items() if row_count >= total / 100
        } <= estimates.keys()
        assert all(
            counts[value] >= total / 200 >= abs(row_count - counts[value])
            for value, row_count in estimates.items()
        )


def test_approx_range_bounds_are_within_tolerance(spark, folder):
    ids = [
        row[0]
        for row in fetch_sql_rows(
            folder, "SELECT client_id FROM holding WHERE client_id NOTNULL ORDER BY 1"
        )
    ]
    bounds = sorted(approx_range_bounds(spark, folder).collect())
    tolerance = 0.002 * len(ids) + 1
    assert len(bounds) == 63
    for bound_no, bound in bounds:
        assert (
            bisect_left(ids, bound) - tolerance
            <= bound_no * len(ids) / 64
            <= bisect_right(ids, bound) + tolerance
        )


def test_approx_stock_holders_are_within_tolerance(spark, folder):
    estimates = {
        row.stock_code: row for row in approx_stock_holders(spark, folder).collect()
    }
    for code, lot_count, holder_count, values in fetch_sql_rows(
        folder, plain_sql("exact_stock_holders")
    ):
        row = estimates.pop(code)
        assert row.lots == lot_count and abs(row.holders - holder_count) <= max(
            2, 0.05 * holder_count
        )
        for quantile, value in ((0.5, row.median_value), (0.95, row.p95_value)):
            assert value in (values or [None])
            assert bisect_left(values, value) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, value) >= (quantile - 0.01) * len(values) - 1
    assert not estimates


def test_approx_quantiles_preserve_decimal_precision_for_extreme_values(spark):
    values = {
        "A": Decimal("12345678901234567.89"),
        "B": Decimal("-99999999999999999.99"),
        "C": None,
    }
    lots_df = make_df(
        spark,
        [(None, code, 1, value) for code, value in values.items()],
        SCHEMAS["holding"].toDDL(),
    )
    assert to_multiset(holder_estimates(lots_df)) == to_multiset(
        (code, 1, 0, value, value) for code, value in values.items()
    )


def test_approx_quantiles_are_within_tolerance_across_full_decimal_range(spark):
    rng, max_cents = random.Random(4), 10**19 - 1
    ranges = {
        "high": (93 * 10**17, max_cents),
        "low": (-max_cents, -93 * 10**17),
        "all": (-max_cents, max_cents),
        "owing": (-max_cents, 10**18),
    }
    values = {
        code: sorted(Decimal(rng.randint(*bounds)) / 100 for _ in range(9000))
        for code, bounds in ranges.items()
    }
    lots_df = make_df(
        spark,
        [(1, code, 1, value) for code in values for value in values[code]],
        SCHEMAS["holding"].toDDL(),
    )
    for row in holder_estimates(lots_df).collect():
        for quantile, value in ((0.5, row.median_value), (0.95, row.p95_value)):
            assert abs(values[row.stock_code].index(value) / 9000 - quantile) <= 0.01


def test_similar_portfolios_has_high_recall_and_no_false_positives(spark, folder):
    expected = to_multiset(fetch_sql_rows(folder, plain_sql("all_similar_portfolios")))
    actual = to_multiset(similar_portfolios(spark, folder))
    assert expected and not actual - expected
    assert len(expected - actual) <= math.ceil(0.05 * len(expected))


def test_duplicate_registrations_require_similar_name_and_shared_attribute(spark):
    # Synthetic names, phone numbers and email addresses.
    people = [
        (1, "Marta Ellison", "0005-11", "a@x.test"),
        (2, 'ELLISON MARTA, "senior"', "(0005) 11", "b@x.test"),
        (3, "Marta Elliosn", None, " B@X.TEST"),
        (4, "Marta Ellyson", "000511", None),
        (5, "Peter Ellison", "000511", "a@x.test"),
        (6, "Marta Ellison", "0005-99", "other@x.test"),
        (7, "樾澈栩", "22", None),
        (8, " 樾栩澈𠮷", "22", None),
        (9, "樾澈岚", "22", None),
        *((client, "Joanna Doering", "0000", "none") for client in (10, 11, 12)),
        *((client, "王小明", None, None) for client in (15, 16)),
        *(
            (client, name, "44", None)
            for client, name in enumerate(
                ["王小明", "王晓明", "Robert Miller", "R. Miller"], 20
            )
        ),
        *(
            (client, name, "55", None)
            for client, name in enumerate(
                ["Mario Rossi", "Maria Rossi", "M. Rossi"], 30
            )
        ),
        *(
            (client, name, "66", "d@x.test")
            for client, name in enumerate(["Daniel Smith", "Daniela Smith"], 40)
        ),
        *(
            (client, f"{given_name} Chen", "77", None)
            for client, given_name in enumerate(["Amy", "May", "Tim", "Tom"], 50)
        ),
        (13, None, "33", None),
        (14, "", "33", None),
    ]
    open_date = datetime(2020, 5, 5, 9)
    sentinel_date = datetime(1970, 1, 1)
    accounts = [
        (1, 10, 7, open_date),
        (2, 11, 7, open_date.replace(hour=15)),
        (3, 11, 8, sentinel_date),
        (4, 12, 8, sentinel_date),
    ]
    accounts += [(5, None, 7, open_date), (6, 15, 7, open_date), (7, 16, 7, open_date)]
    matches_df = find_duplicate_registrations(
        make_df(spark, people, SCHEMAS["client_info"].toDDL()),
        make_df(spark, accounts, SCHEMAS["client_account"].toDDL()),
    )
    assert to_multiset(matches_df.drop("client_name", "score")) == to_multiset(
        [
            (1, 1, 4, "phone"),
            (2, 1, 4, "email,phone"),
            (3, 1, 4, "email"),
            (4, 1, 4, "phone"),
            (7, 7, 2, "phone"),
            (8, 7, 2, "phone"),
            (10, 10, 2, "account"),
            (11, 10, 2, "account"),
            *((client, 15, 2, "account") for client in (15, 16)),
            *((client, client // 2 * 2, 2, "phone") for client in range(20, 24)),
        ]
    )
    scores = dict(matches_df.select("client_id", "score").collect())
    assert 0.5 < scores[4] < scores[3] < scores[2] < 1


def test_open_date_counts_as_evidence_without_fuzzy_matching_unrelated_clients(
    spark, monkeypatch
):
    # Synthetic names and phone numbers. Each consecutive pair of clients shares a branch and account open date.
    people = [
        (0, "Ann Marie Lund"),
        (1, "Annlund Marie"),
        (2, "Marta Ellison", "11"),
        (3, "Marta Ellyson", "11"),
    ]
    people += [
        (4, "Jonas Petersen"),
        (5, "Jonas Peterson"),
        (6, "Otto Berg"),
        (7, "Otto Otto Berg"),
    ]
    accounts = [
        (client, client, client // 2, datetime(2020, 5, 5)) for client, *_ in people
    ]
    fuzzy_match_inputs = []
    original_alike = persons._alike
    monkeypatch.setattr(
        persons,
        "_alike",
        lambda names_df: fuzzy_match_inputs.extend(names_df.collect())
        or original_alike(names_df),
    )
    matches_df = find_duplicate_registrations(
        make_df(spark, people, SCHEMAS["client_info"].toDDL()),
        make_df(spark, accounts, SCHEMAS["client_account"].toDDL()),
    )
    assert to_multiset(
        matches_df.select("client_id", "person_id", "evidence")
    ) == to_multiset(
        [
            (0, 0, "account"),
            (1, 0, "account"),
            (2, 2, "account,phone"),
            (3, 2, "account,phone"),
        ]
    )
    assert {row.client_id for row in fuzzy_match_inputs} == {2, 3}


def latin_variants(chance, name):
    """Return a variant of ``name`` for a duplicate registration and a near-identical name for a relative."""
    (given_name, surname), index = name.split(), chance.randrange(1, 4)
    duplicate_names = [
        name.upper(),
        f"{surname}, {given_name}",
        name[:index] + name[index + 1 :],
        f"{name[:index]}x{name[index + 1 :]}",
    ]
    return (
        chance.choice(duplicate_names),
        f"{chance.choice([given_name + 'a', given_name[:-1] + 'q', 'Q' + given_name[1:]])} {surname}",
    )


def chinese_variants(chance, name):
    duplicate_names = [
        " ".join(name),
        name[0] + name[2] + name[1],
        f"{name[0]}晓{name[2]}",
        name,
    ]
    return chance.choice(duplicate_names), chance.choice(
        [f"{name[:2]}红", f"{name[0]}大伟", f"李{name[1:]}"]
    )


@pytest.mark.parametrize(
    ("shape", "variants"),
    [
        ("[A-Za-z]{5,} [A-Za-z]{5,}", latin_variants),
        ("[\u4e00-\u9fff]{3}", chinese_variants),
    ],
)
def test_precision_and_recall_on_synthetic_duplicates_and_relatives(
    spark, folder, shape, variants
):
    # Add synthetic duplicates and relatives of generated clients, all sharing the original client's phone number.
    rng = random.Random(3)
    sources = Sources.in_folder(spark, folder)
    people = fetch_sql_rows(
        folder,
        "SELECT * FROM client_info WHERE regexp_matches(phonecode, '[1-9]') AND client_name NOTNULL",
    )
    originals = rng.sample([row for row in people if re.fullmatch(shape, row[1])], 200)
    synthetic_rows = []
    for client, name, phone, _ in originals:
        duplicate_name, relative_name = variants(rng, name)
        synthetic_rows += [
            (-2 * client, duplicate_name, f"+{phone}"),
            (-2 * client - 1, relative_name, phone),
        ]
    all_clients_df = sources["client_info"].union(
        make_df(spark, synthetic_rows, SCHEMAS["client_info"].toDDL())
    )
    matches_df = find_duplicate_registrations(all_clients_df, sources["client_account"])
    person_ids = dict(matches_df.select("client_id", "person_id").collect())
    true_positives, false_positives = (
        sum(
            person_ids.get(client, "alone") == person_ids.get(-2 * client - is_relative)
            for client, *_ in originals
        )
        for is_relative in (0, 1)
    )
    recall = true_positives / len(originals)
    precision = true_positives / (true_positives + false_positives)
    assert (recall, precision) == (1, 1)


def auc(scores, labels):
    positives = labels.sum()
    return (
        pd.Series(scores).rank()[labels == 1].sum() - positives * (positives + 1) / 2
    ) / (positives * (len(labels) - positives))


def test_validity_model_beats_lot_count_baseline_and_saved_model_reproduces_scores(
    spark, folder, tmp_path
):
    sources = Sources.in_folder(spark, folder)
    target = SnapshotTable(spark, str(tmp_path))
    scores = train_validity_model(sources, target, PERIOD_START_DATE).read().toPandas()
    assert (
        len(scores) == sources["counter_client"].count()
        and scores.score.between(0, 1).all()
    )
    labelled = scores.dropna()
    lot_counts = labelled.client_id.map(
        dict(
            fetch_sql_rows(folder, "SELECT client_id, count(*) FROM holding GROUP BY 1")
        )
    ).fillna(0)
    assert auc(labelled.score, labelled.label) > auc(lot_counts, labelled.label) + 0.05
    assert abs(labelled.score.mean() - labelled.label.mean()) < 0.02
    snapshot = target.current()
    assert snapshot.notes["quality"]["auc"] == pytest.approx(
        auc(labelled.score, labelled.label), abs=1e-3
    )
    assert to_multiset(
        score_clients(build_labelled_features(sources, PERIOD_START_DATE), snapshot)
    ) == to_multiset(snapshot.read())


def test_client_label_does_not_leak_into_own_score(spark):
    sources = Sources.in_folder(spark, data_dir("sf0.001"))
    before = (
        train_validity_model(
            sources, SnapshotTable.scratch(spark, "before"), PERIOD_START_DATE
        )
        .read()
        .collect()
    )
    client = next(row for row in before if row.label == 1)
    flipped_label = F.expr(f"IF(client_id = {client.client_id}, '0', valid_client)")
    modified_sources = sources.replacing(
        client_status=sources["client_status"].withColumn("valid_client", flipped_label)
    )
    after = (
        train_validity_model(
            modified_sources, SnapshotTable.scratch(spark, "after"), PERIOD_START_DATE
        )
        .read()
        .collect()
    )
    scores = {row.client_id: row.score for row in after}
    assert scores[client.client_id] == pytest.approx(client.score, abs=1e-9)
    assert any(abs(scores[row.client_id] - row.score) > 1e-4 for row in before)


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, folder, tmp_path
):
    sources = Sources.in_folder(spark, folder)
    target = SnapshotTable(spark, str(tmp_path))
    segmented_df = train_segmentation_model(sources, target).read()
    assert_same_as_sql(segmented_df.drop("segment"), folder, plain_sql("client_sizes"))
    clients = segmented_df.toPandas()
    features = np.log1p(clients[list(SIZE_COLUMNS)].to_numpy(float))
    features, labels = (features - features.mean(0)) / features.std(
        0
    ), clients.segment.to_numpy() - 1
    assert set(labels) == set(range(8))
    distances = (
        (
            features[:, None]
            - np.array([features[labels == segment].mean(0) for segment in range(8)])
        )
        ** 2
    ).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.97
    assert distances[np.arange(len(labels)), labels].sum() <= (features**2).sum() / 5
    assert to_multiset(
        assign_segments(client_business(sources), target.current())
    ) == to_multiset(segmented_df)


def test_recommendations_exclude_held_stocks_and_beat_popularity_baseline(
    spark, folder, tmp_path
):
    snapshot = train_recommender(
        Sources.in_folder(spark, folder), SnapshotTable(spark, str(tmp_path))
    )
    portfolios = defaultdict(set)
    recommendations_by_client = defaultdict(list)
    for client, code in fetch_sql_rows(
        folder,
        "SELECT client_id, stock_code FROM holding SEMI JOIN stock USING (stock_code)",
    ):
        portfolios[client].add(code)
    del portfolios[None]
    for row in sorted(snapshot.read().collect()):
        recommendations_by_client[row.client_id].append(row)
    holder_counts = Counter(code for codes in portfolios.values() for code in codes)
    codes_by_popularity = sorted(
        holder_counts, key=lambda code: (-holder_counts[code], code)
    )
    new_positions = set(
        fetch_sql_rows(
            folder,
            "SELECT client_id, stock_code FROM holding_feed WHERE operate_type = '1'",
        )
    )

    hits = baseline_hits = 0
    for client, codes in portfolios.items():
        rows, candidates = recommendations_by_client.pop(client, []), [
            code for code in codes_by_popularity if code not in codes
        ]
        assert [row.place for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.stock_code for row in rows} & set(candidates)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += sum((client, row.stock_code) in new_positions for row in rows)
        baseline_hits += sum((client, code) in new_positions for code in candidates[:5])
    assert not recommendations_by_client and hits > 1.3 * baseline_hits
    assert snapshot.notes == {"hits": hits, "baseline_hits": baseline_hits}


def test_recommendations_are_limited_to_available_candidates(spark, tmp_path):
    sources = Sources.in_folder(spark, write_edge_case_tables(tmp_path / "sources"))
    recommendations_df = train_recommender(
        sources, SnapshotTable(spark, f"{tmp_path}/out")
    ).read()
    expected = [
        (3, 1, "001"),
        *((client, 1, "002") for client in (2, 4, 5, 6, 7, 8, 9, 12)),
    ]
    assert to_multiset(recommendations_df.drop("score")) == to_multiset(expected)


def test_recommendation_scores_include_all_votes_across_broadcast_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommendations, "_VOTES_PER_PART", 400)
    rng = random.Random(5)
    codes = [f"{number:02d}" for number in range(30)]
    portfolios = {
        client: set(rng.sample(codes[:-1], rng.randint(1, 20))) for client in range(40)
    }
    holding_rows = [
        (client, code)
        for client, held_codes in portfolios.items()
        for code in held_codes
    ]
    sources = Sources.in_folder(
        spark,
        write_tables(
            tmp_path / "sources", holding=holding_rows, stock=list(zip(codes))
        ),
    )
    holders = {
        code: {client for client in portfolios if code in portfolios[client]}
        for code in codes[:-1]
    }

    def compute_expected_score(client, code):
        votes = sum(
            len(holders[held_code] & holders[code]) / (len(holders[held_code]) + 10)
            for held_code in portfolios[client]
        )
        return votes + 0.01 * len(holders[code]) / max(map(len, holders.values()))

    recommendation_rows = sorted(
        train_recommender(sources, SnapshotTable(spark, f"{tmp_path}/out"))
        .read()
        .collect()
    )
    top_scores = [
        nlargest(
            5,
            (
                compute_expected_score(client, code)
                for code in holders.keys() - portfolios[client]
            ),
        )
        for client in portfolios
    ]
    assert [row.score for row in recommendation_rows] == pytest.approx(
        sum(top_scores, []), abs=1e-6
    )
    assert all(
        row.score
        == pytest.approx(
            compute_expected_score(row.client_id, row.stock_code), abs=1e-6
        )
        for row in recommendation_rows
    )
