"""Tests for column operators, delimited lists, slot filling and table reconciliation."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.errors import SchemaError
from broadsheet.operators.columns import (
    Field,
    add_columns,
    add_audit_columns,
    conform_schema,
    update_columns,
)
from broadsheet.operators.compare import reconcile
from broadsheet.operators.lists import (
    delimited_lists,
    list_agg,
    paged_lists,
    split_list,
)
from broadsheet.operators.slots import fill_slots
from broadsheet.session import session_settings
from tests.support import to_multiset, make_df, physical_plan


def test_add_columns_adds_typed_nulls_and_rejects_existing_names(spark):
    result_df = add_columns(spark.range(1), [Field("quota", "decimal(19,2)")])
    assert result_df.dtypes[1] == ("quota", "decimal(19,2)") and to_multiset(
        result_df
    ) == to_multiset([(0, None)])
    with pytest.raises(SchemaError, match="ID"):
        add_columns(result_df, [Field("ID", "string")])


def test_update_columns_reads_original_values_and_preserves_types(spark):
    df = make_df(spark, [(1, 2, None)], "a bigint, b bigint, c bigint")
    updated_df = update_columns(df, {"a": "b", "B": "a", "c": "'7'"})
    assert updated_df.dtypes == df.dtypes and to_multiset(updated_df) == to_multiset(
        [(2, 1, 7)]
    )
    with pytest.raises(SchemaError, match="unknown columns: d"):
        update_columns(df, {"d": "1"})


def test_conform_schema_rounds_decimals_half_away_from_zero(spark):
    amounts_df = make_df(spark, [("1.005",), ("-1.005",), (None,)], "v string")
    conformed_df = conform_schema(amounts_df, [Field("v", "decimal(19,2)")])
    assert to_multiset(conformed_df) == to_multiset(
        [(Decimal("1.01"),), (Decimal("-1.01"),), (None,)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_schema_raises_on_overflow_regardless_of_ansi_mode(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="does not fit"
    ):
        conform_schema(
            make_df(spark, [(10**17,)], "v bigint"), [Field("v", "decimal(19,2)")]
        ).collect()


def test_conform_schema_checks_width_in_characters_or_bytes(spark):
    names_df = make_df(spark, [("张三丰",)], "v string")
    fields = [Field("v", "string", 3)]
    assert to_multiset(conform_schema(names_df, fields)) == to_multiset(names_df)
    with pytest.raises(Exception, match="wider than 3 bytes"):
        conform_schema(names_df, fields, "bytes").collect()
    with pytest.raises(Exception, match="wider than 3 chars"):
        conform_schema(make_df(spark, [("abc ",)], "v string"), fields).collect()


def test_conform_schema_raises_on_missing_column_unless_fill_missing_is_set(spark):
    with pytest.raises(SchemaError, match="missing: v"):
        conform_schema(spark.range(1), [Field("v", "string")])
    assert to_multiset(
        conform_schema(spark.range(1), [Field("v", "string")], fill_missing=True)
    ) == to_multiset([(None,)])


def test_audit_columns_share_a_local_timestamp_truncated_to_seconds(at_scale):
    run_time = datetime(2025, 7, 1, 4, 12)
    assert to_multiset(
        add_audit_columns(at_scale.range(1), run_time.replace(microsecond=9))
    ) == to_multiset([(0, "1", run_time, run_time)])


def test_delimited_lists_share_sort_order_and_skip_empty_values_per_column(spark):
    df = make_df(
        spark,
        [(1, 12, "a|b"), (1, 7, ""), (1, 7, ""), (None, 3, None)],
        "k int, n int, s string",
    )
    lists_df = delimited_lists(df, ["k"], {"ns": "n", "ss": "s"}, ["n"])
    assert to_multiset(lists_df) == to_multiset(
        [(1, "|7|7|12|", "|a|b|"), (None, "|3|", "||")]
    )


def test_list_agg_keeps_duplicates_and_returns_null_without_entries(spark):
    df = make_df(
        spark,
        [(1, 2, "x"), (1, 1, "y"), (1, 2, "x"), (2, 1, "")],
        "k int, n int, s string",
    )
    assert to_multiset(
        list_agg(df, ["k"], "s", ["n"], "list", delimiter=", ")
    ) == to_multiset([(1, "y, x, x"), (2, None)])


def test_split_list_preserves_empty_elements(spark):
    lists_df = make_df(
        spark,
        [("||",), ("|a|",), ("|a||b||",), ("|||",), ("|a\n|",), (None,)],
        "s string",
    )
    arrays = [row[0] for row in lists_df.select(split_list("s")).collect()]
    assert arrays == [[], ["a"], ["a", "", "b", ""], ["", ""], ["a\n"], []]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2, None]),
            st.integers(0, 5),
            st.text("ab张 ", max_size=2),
        ),
        min_size=12,
    )
)
def test_paged_lists_contain_each_entry_once_in_order(spark, rows):
    expected = []
    for key in (1, 2, None):
        entries = [
            text
            for _, text in sorted((n, text) for k, n, text in rows if k == key and text)
        ]
        pages = [entries[start : start + 3] for start in range(0, len(entries), 3)]
        expected += [
            (key, page_no, len(page), f"|{'|'.join(page)}|")
            for page_no, page in enumerate(pages, 1)
        ]
    assert to_multiset(
        paged_lists(
            make_df(spark, rows, "k int, n int, s string"), ["k"], "s", ["n"], "list", 3
        )
    ) == to_multiset(expected)


def test_fill_slots_pivots_in_order_and_counts_overflow_rows(spark):
    df = make_df(
        spark,
        [(1, "c", 3), (1, "a", 1), (1, "b", 2), (2, "z", 9)],
        "k int, name string, v int",
    )
    slots_df = fill_slots(df, ["k"], ["name"], {"key": "name", "value": "v"}, 2)
    assert slots_df.columns == ["k", "key_1", "key_2", "value_1", "value_2", "unplaced"]
    assert to_multiset(slots_df) == to_multiset(
        [(1, "a", "b", 1, 2, 1), (2, "z", None, 9, None, 0)]
    )


def test_reconcile_matches_rows_one_to_one(spark):
    ddl = "k int, a string, b string"
    source_df = make_df(
        spark,
        [(1, "x", None), (1, "x", None), (2, None, None), (3, "x", None), (4, "", "")],
        ddl,
    )
    target_df = make_df(
        spark,
        [(1, "x", None), (2, None, None), (3, None, "x"), (4, "", None), (5, "y", "y")],
        ddl,
    )
    expected = [(1, 2, 1, 1, 0), (3, 1, 1, 1, 1), (4, 1, 1, 1, 1), (5, 0, 1, 0, 1)]
    assert to_multiset(reconcile(source_df, target_df, ["k"])) == to_multiset(expected)
    with pytest.raises(SchemaError, match="b is missing"):
        reconcile(source_df, target_df.drop("b"), ["k"])


def test_reconcile_detects_mismatch_despite_hash_collision(spark):
    # Synthetic strings constructed to collide under xxhash64 for any seed.
    texts = [
        f"!!!~~~~!{'x' * 24}!!!!~!~~{'x' * 24}",
        f"""5#j^"SK"{'x' * 24}!!!!81>g{'x' * 24}""",
    ]
    source_df, target_df = (
        make_df(spark, [(1, text)], "k int, text string") for text in texts
    )
    assert to_multiset(reconcile(source_df, target_df, ["k"])) == to_multiset(
        [(1, 1, 1, 1, 1)]
    )


def test_reconcile_distinguishes_similar_rows_without_shuffling_string_columns(spark):
    ddl = "k int, head string, tail string, at timestamp_ntz, share double"
    noon = datetime(2025, 7, 1, 12)
    texts = [
        ("a,", "b"),
        ("a", ",b"),
        ("a,1,b", None),
        ("a", "b"),
        ("-1", None),
        (None, "-1"),
        ("", ""),
        (None, None),
    ]
    rows = [
        *texts,
        ("a", "b", noon),
        ("a", "b", noon.replace(microsecond=1)),
        ("a", "b", noon, 0.5),
    ]
    pairs = list(enumerate(product(rows, repeat=2)))
    source_df, target_df = (
        make_df(spark, [(k, *pair[side]) for k, pair in pairs], ddl) for side in (0, 1)
    )
    report_df = reconcile(source_df, target_df, ["k"])
    assert not re.search("(Exchange|Aggregate).*(head|tail)#", physical_plan(report_df))
    assert to_multiset(report_df) == to_multiset(
        (k, 1, 1, 1, 1) for k, (left, right) in pairs if left != right
    )
