"""Helpers shared by the tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.sources.schemas import SCHEMAS


def data_dir(name: str) -> str:
    """Return the directory of a generated dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``source_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
        )
    return conn


def assert_same_as_sql(result_df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that ``result_df`` matches ``sql`` in schema and rows, counting duplicates and ignoring row order."""
    conn = connect_duckdb(source_dir)
    conn.register("spark_result", result_df.toArrow())
    conn.execute("CREATE TABLE actual AS SELECT * FROM spark_result")
    conn.execute(f"CREATE TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        [row[:2] for row in conn.execute(f"DESCRIBE {table}").fetchall()]
        for table in ("actual", "expected")
    )
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    extra_rows = conn.execute(
        "SELECT * FROM (FROM actual EXCEPT ALL FROM expected) LIMIT 5"
    ).fetchall()
    missing_rows = conn.execute(
        "SELECT * FROM (FROM expected EXCEPT ALL FROM actual) LIMIT 5"
    ).fetchall()
    assert (
        not extra_rows and not missing_rows
    ), f"surplus: {extra_rows}\nmissing: {missing_rows}"


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from ``rows``, filling missing trailing values with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string. Before execution, this is the initial plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the ``with`` block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def run_with_plan_checks(job: Callable[[], DataFrame]) -> DataFrame:
    """Return the result of ``job``, asserting that nothing it writes or returns uses a cross join or row-wise UDF."""
    with written_plans() as plans:
        result_df = job()
    for plan in [*plans, physical_plan(result_df)]:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        ), plan
    return result_df


def get_ancestor_operators(plan: str, marker: str) -> list[str]:
    """Return the ancestor operators, root first, of the only plan line containing ``marker``."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    (marker_index,) = (index for index, (_, line) in enumerate(lines) if marker in line)
    ancestors, depth = [], lines[marker_index][0]
    for indent, line in reversed(lines[:marker_index]):
        if indent < depth:
            ancestors = [line[indent:], *ancestors]
            depth = indent
    return ancestors


def assert_bucketed_join_without_shuffle(plans: Sequence[str], table_dir: str) -> None:
    """Assert that ``plans`` read ``table_dir`` in one bucketed scan and join it once, without a shuffle or sort."""
    (plan,) = (plan for plan in plans if table_dir in plan)
    ancestors = get_ancestor_operators(plan, table_dir)
    assert (
        "Bucketed: true" in plan and sum("Join" in line for line in ancestors) == 1
    ), plan
    assert not any(line.startswith(("Exchange", "Sort")) for line in ancestors), plan
