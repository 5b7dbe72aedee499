"""Tests for column functions."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from datetime import datetime

import pytest

from broadsheet.functions.contacts import (
    normalize_email,
    tokenize_name,
    normalize_phone,
)
from broadsheet.functions.dates import (
    day_offset,
    day_start,
    first_run_after,
    next_run_time,
)
from broadsheet.functions.fragments import quoted, text_literal, time_literal
from broadsheet.functions.numbers import get_batch_id, get_chunk_id
from broadsheet.functions.text import concat_null_safe, join_fields
from broadsheet.functions.tokens import TOKEN_ALPHABET, keyed_token, random_token
from tests.support import make_df


def evaluate_columns(spark, ddl, rows, *columns):
    results = (
        make_df(spark, [row if isinstance(row, tuple) else (row,) for row in rows], ddl)
        .select(*columns)
        .collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in results]


def test_concatenation_treats_null_as_empty_string(spark):
    rows = [("a", None, "b|"), (None, "", None), (" ", None, None)]
    columns = concat_null_safe("a", "b", "c"), join_fields("|", "a", "b", "c")
    actual = evaluate_columns(spark, "a string, b string, c string", rows, *columns)
    assert actual == [("ab|", "a||b|"), (None, "||"), (" ", " ||")]


def test_next_run_time_is_0412_on_next_day(at_scale):
    # In the session time zone, a DST transition skips midnight on 8 September 2024.
    timestamps = [
        datetime(2024, 2, 28, 1),
        datetime(2024, 12, 31, 23, 59, 59),
        datetime(2024, 9, 8, 9),
        datetime(1969, 7, 1, 5),
    ]
    actual = evaluate_columns(
        at_scale,
        "t timestamp_ntz",
        [*timestamps, None],
        day_start("t"),
        day_offset("t", 1.175),
    )
    assert actual == [
        (datetime(2024, 2, 28), datetime(2024, 2, 29, 4, 12)),
        (datetime(2024, 12, 31), datetime(2025, 1, 1, 4, 12)),
        (datetime(2024, 9, 8), datetime(2024, 9, 9, 4, 12)),
        (datetime(1969, 7, 1), datetime(1969, 7, 2, 4, 12)),
        (None, None),
    ]
    assert [next_run_time(timestamp) for timestamp in timestamps] == [
        run_time for _, run_time in actual[:-1]
    ]


def test_day_offset_accepts_negative_offset(spark):
    actual = evaluate_columns(
        spark, "t timestamp_ntz", [datetime(2025, 3, 1, 9)], day_offset("t", -0.25)
    )
    assert actual == [datetime(2025, 2, 28, 18)]


def test_first_run_after_is_strictly_after_timestamp(spark):
    timestamps = [datetime(2025, 6, 2, 4, 11, 59, 999_999), datetime(2025, 6, 2, 4, 12)]
    actual = evaluate_columns(
        spark, "t timestamp_ntz", timestamps, first_run_after("t")
    )
    assert actual == [datetime(2025, 6, 2, 4, 12), datetime(2025, 6, 3, 4, 12)]


def test_chunks_are_assigned_to_batches_round_robin(spark):
    ids = [1, 10_000, 10_001, 70_000, 70_001, 80_001]
    actual = evaluate_columns(
        spark, "id bigint", ids, get_chunk_id("id"), get_batch_id(get_chunk_id("id"))
    )
    assert actual == [(1, 2), (1, 2), (2, 3), (7, 8), (8, 1), (9, 2)]


def test_chunk_ids_are_exact_across_bigint_range(spark):
    ids = [0, -1, -10_001, 10**18 + 1, 2**63 - 1, -(2**63)]
    assert evaluate_columns(spark, "id bigint", ids, get_chunk_id("id")) == [
        -(-row_id // 10_000) for row_id in ids
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: get_chunk_id("id", 0),
        lambda: get_batch_id("id", 0),
        lambda: random_token(0),
    ],
)
def test_sizes_must_be_positive(spark, build):
    with pytest.raises(ValueError):
        build()


def test_random_tokens_are_uniform_and_unique_across_runs(spark):
    first_run, second_run = (
        [row[0] for row in spark.range(20_000).select(random_token()).collect()]
        for _ in range(2)
    )
    char_counts = Counter("".join(first_run))
    expected = 200_000 / 94
    assert {len(token) for token in first_run} == {10}
    assert sorted(map(ord, char_counts)) == list(range(33, 127))
    assert all(
        abs(count - expected) <= 3 + 6 * math.sqrt(expected)
        for count in char_counts.values()
    )
    assert len({*first_run, *second_run}) == 40_000


def test_keyed_tokens_are_deterministic_for_seed_and_key(spark):
    def compute_token(seed, key):
        digests = (
            hashlib.md5(f"{seed}:{key}:{position}".encode()).digest()
            for position in range(1, 11)
        )
        return "".join(
            TOKEN_ALPHABET[int.from_bytes(digest[:4], "big") % 94] for digest in digests
        )

    keys = [0, -5, 3_100_000_000]
    actual = evaluate_columns(
        spark, "id bigint", keys, keyed_token("id", 42), keyed_token("id", 7)
    )
    assert actual == [(compute_token(42, key), compute_token(7, key)) for key in keys]


def test_placeholder_contacts_normalize_to_null(spark):
    # Synthetic phone numbers and email addresses.
    phones = ["(0005) 12-34", "0000-000", "１２３", "", None]
    assert evaluate_columns(spark, "p string", phones, normalize_phone("p")) == [
        "00051234",
        None,
        None,
        None,
        None,
    ]
    emails = ["  Ab@X.Test ", "\tÉ@x", "none", None]
    assert evaluate_columns(spark, "e string", emails, normalize_email("e")) == [
        "ab@x.test",
        "\tÉ@x",
        None,
        None,
    ]


def test_tokenize_name_strips_remarks_and_normalizes_whitespace(spark):
    # Synthetic names.
    names = [
        'Ana Bell, "senior"',
        "A\u3000na BELL\nc/o desk\\2",
        " 张 三|\t2",
        "Bell, Ana",
    ]
    assert evaluate_columns(spark, "n string", names, tokenize_name("n")) == [
        "ana bell",
        "ana bell",
        "张三",
        "ana bell",
    ]


def test_sql_fragments_escape_special_characters(spark):
    text = "it's \\ a `b` {c}\n张 ${spark.app.name}"
    timestamp = datetime(2025, 1, 2, 3, 4, 5, 6)
    row = (
        spark.range(1)
        .selectExpr(
            f"{text_literal(text)} AS {quoted('a`b c')}", time_literal(timestamp)
        )
        .first()
    )
    assert (row["a`b c"], row[1]) == (text, timestamp)
