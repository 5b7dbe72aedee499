"""Source tables for the tests. All names, phone numbers and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from broadsheet.sources.schemas import SCHEMAS
from tests.support import make_arrow_table

NON_NULL_COLUMNS = {
    "counter_client": ["client_id"],
    "client_account": ["fund_account"],
    "client_info": ["client_id"],
    "org_unit": ["organization_id"],
    "staff": ["user_id"],
    "client_status": ["client_id"],
    "holding_feed": ["change_id", "changed_at", "sent_at"],
}

OPENED_AT = datetime(2020, 1, 2, 3, 4, 5)

# Clients 1 to 3 are exported. Clients 4 to 11 are each dropped by one of the eight joins, in order, and 12 is
# not registered. Client 2 is invalid and client 3's advisor is inactive; neither affects the export.
EDGE_CASES = {
    "counter_client": [(client_id,) for client_id in range(1, 12)],
    "client_account": [
        (101, 1, 10, OPENED_AT),
        (102, 1, 20, OPENED_AT),
        (601, 6, 99, OPENED_AT),
        *(
            (client_id * 100 + 1, client_id, 10, OPENED_AT)
            for client_id in (2, 3, 5, 7, 8, 9, 10, 11, 12)
        ),
    ],
    "client_info": [
        (client_id, f"n{client_id}", "555", None if client_id == 2 else "c@example.com")
        for client_id in range(1, 13)
        if client_id != 5
    ],
    "org_unit": [(10, "North"), (20, "South", 10)],
    "client_advisor": [
        (2, 9),
        (3, 8),
        (8, None),
        *((client_id, 7) for client_id in (1, 4, 5, 6, 9, 10, 11, 12)),
    ],
    "staff": [
        (7, "u7", "Zed", "1", "1"),
        (8, "u8", "Bo", "2", "0"),
        (9, None, "张三", "3", "1"),
        (12, "u12", "Al", "4", "1"),
    ],
    "client_status": [
        (client_id, "0" if client_id == 2 else "1")
        for client_id in range(1, 13)
        if client_id != 9
    ],
    "holding": [
        (1, "002"),
        (2, "001"),
        (3, "002"),
        (11, "999"),
        *((client_id, "001") for client_id in (1, 2, 4, 5, 6, 7, 8, 9, 12)),
    ],
    "stock": [("001", "Alpha"), ("002", "Beta")],
    "service_rel": [
        *((1, user_id, "2") for user_id in (12, 7, 7, 8, 9)),
        (2, 9, "2"),
        (2, 7, "1"),
        (3, 8, "2"),
        (4, 7, "2"),
    ],
}


def write_tables(folder: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write all source tables to ``folder``; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, ()), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path, **extra_rows: Sequence[Sequence]) -> str:
    """Write ``EDGE_CASES``, appending ``extra_rows`` to the named tables."""
    return write_tables(
        folder,
        **{
            name: [*EDGE_CASES.get(name, ()), *extra_rows.get(name, ())]
            for name in SCHEMAS
        },
    )


def write_skewed_tables(source_dir: str, folder: Path) -> str:
    """Copy the tables in ``source_dir``, injecting nulls and assigning a third of each large table to one hot key."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    client_ids = [row["client_id"] for row in tables["counter_client"]]
    hot_holding = next(
        row
        for row in tables["holding"]
        if None not in row.values() and row["client_id"] == min(client_ids)
    )
    hot_advisor_id = next(
        row["user_id"] for row in tables["staff"] if row["rec_status"] == "1"
    )
    holder_ids = sorted(
        {row["client_id"] for row in tables["holding"]} & set(client_ids)
    )
    client_without_account = max(
        set(client_ids) - {row["client_id"] for row in tables["client_account"]}
    )
    skew_overrides = {
        "holding": hot_holding,
        "client_account": {
            "client_id": holder_ids[5],
            "branch_no": tables["org_unit"][5]["organization_id"],
        },
        "client_advisor": {
            "client_id": holder_ids[9],
            "main_servuserid": hot_advisor_id,
        },
        "client_info": {"phonecode": "0005-11111-22222"},
        "service_rel": {"client_id": client_without_account},
        "client_fact": {"client_id": holder_ids[3]},
        "holding_feed": {
            "client_id": hot_holding["client_id"],
            "stock_code": hot_holding["stock_code"],
        },
    }
    for name, rows in tables.items():
        nullable_columns = [
            column
            for column in SCHEMAS[name].names
            if column not in NON_NULL_COLUMNS.get(name, ())
        ]
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(skew_overrides.get(name, {}))
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.01}
            )
    messages_by_id = {row["change_id"]: row for row in tables["holding_feed"]}
    tables["holding_feed"] = [
        messages_by_id[row["change_id"]] for row in tables["holding_feed"]
    ]
    return write_tables(
        folder,
        **{
            name: [tuple(row.values()) for row in rows] for name, rows in tables.items()
        },
    )


def write_boundary_tables(folder: Path) -> str:
    """Write random tables with extreme IDs, edge-case strings, timestamps at nightly run boundaries and many ties."""
    rng = random.Random(1)

    def generate_rows(row_count: int, *domains: Sequence) -> list[tuple]:
        return [
            tuple(
                None if rng.random() < 0.12 else rng.choice(domain)
                for domain in domains
            )
            for _ in range(row_count)
        ]

    def generate_keyed_rows(keys: Sequence[int], *domains: Sequence) -> list[tuple]:
        return [
            (key, *row)
            for key, row in zip(keys, generate_rows(len(keys), *domains))
            if rng.random() < 0.9
        ]

    client_ids = [-(2**63), 2**63 - 1, *range(-8, 18)]
    user_ids = [-5, 0, 3, 4, 5, 7, 12, 17, 71, 100, 2**62]
    org_ids = range(-1, 9)
    codes = [
        "",
        "A",
        "a",
        " A",
        "A ",
        "001",
        "1",
        "|",
        "a|b",
        "\uffff",
        "\U00020bb7",
        "张",
        "q'",
        "\\",
    ]
    texts = [
        "",
        " ",
        "a",
        "a|b",
        "|",
        "张三",
        "\U00020bb7" * 31,
        "é" * 16,
        "x\ny",
        '"q",',
        "x" * 30,
        "x" * 31,
    ]
    numeric_strings = [
        "1",
        "-1.005",
        " 2.5 ",
        "+3",
        "1e3",
        "00.10",
        "99999999999999999.995",
    ]
    timestamps = [
        datetime(1500, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        OPENED_AT,
        datetime(9000, 1, 1),
    ]
    run_times = [
        datetime(2025, month, day, 4, 12)
        for month, day in ((5, 20), (6, 1), (6, 2), (6, 15), (7, 1), (7, 2))
    ]
    boundary_times = [
        run_time + timedelta(microseconds=offset)
        for run_time in run_times
        for offset in (-1, 0, 1)
    ]
    amounts = [
        Decimal(text)
        for text in (
            "0",
            "-1.01",
            "5.55",
            "99999999999999999.99",
            "-99999999999999999.99",
        )
    ]
    quantities = [0, -3, 5, 2**40]
    phones = ["0", "00-0", "1", "(1)", "２", "x9", "09", "", *map(str, range(20, 40))]
    emails = [
        "@",
        " A@b ",
        "a@B",
        "É@",
        "é@",
        "none",
        "\ta@b",
        *(f"{n}@" for n in range(20)),
    ]
    changes = generate_keyed_rows(
        range(-60, 220),
        client_ids[:9],
        codes[:7],
        ["1", "2", "3", "3", "9", "1 "],
        quantities,
    )
    feed = [(*change, *rng.choices(boundary_times, k=2)) for change in changes]
    fact_types = ["quota", "quota", "extend", "tag", "TAG"]
    return write_tables(
        folder,
        counter_client=generate_keyed_rows(client_ids),
        client_account=generate_keyed_rows(
            [*range(-30_000, 30_000, 1000), -1, 1, 10**15 + 1],
            client_ids,
            org_ids,
            timestamps,
        ),
        client_info=generate_keyed_rows(client_ids, texts, phones, emails),
        org_unit=generate_keyed_rows(org_ids, texts, org_ids),
        client_advisor=generate_rows(60, client_ids, user_ids),
        staff=generate_keyed_rows(
            user_ids, texts, texts, texts, ["1", "1", "0", "1 "], user_ids
        ),
        client_status=generate_keyed_rows(client_ids, ["1", "0", "", "Y"]),
        holding=generate_rows(
            420, client_ids[:-3], codes, quantities, amounts, timestamps
        ),
        stock=generate_rows(22, codes, texts, ["1", "2"]),
        service_rel=generate_rows(
            110, client_ids, user_ids, ["2", "2", "2", "1", "2 "], timestamps
        ),
        holding_feed=feed + rng.choices(feed, k=60),
        client_fact=generate_rows(
            900,
            client_ids[:5],
            fact_types,
            texts + codes,
            texts + numeric_strings * 2,
            timestamps,
        ),
    )
