"""Update per-client columns of a stored export without rebuilding or renumbering it.

An export is bucketed by client, so only the new values are shuffled, never its wide rows. A table with a
different layout is bucketed by its first update. Each update publishes a new version, and a failed or
interrupted update leaves the export unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from broadsheet.functions.fragments import quoted
from broadsheet.functions.text import WidthUnit
from broadsheet.operators.columns import add_audit_columns
from broadsheet.operators.lookups import combine_scalar_lookups
from broadsheet.plans.teams import (
    validated_team_lists,
    require_fitting_lists,
    team_links,
)
from broadsheet.plans.wide import CLIENT
from broadsheet.sources.reader import Sources
from broadsheet.sources.snapshots import ROWS, SnapshotTable, Version

TEAMS = "teams"
CONTACTS = "contacts"


def _update_export_part(
    export: SnapshotTable,
    part: str,
    values: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
) -> Version:
    """Write ``values`` (one row per client) as ``part`` and overwrite the matching columns on every export row."""
    current = export.current()
    buckets, rows = current.in_buckets(CLIENT)
    unchanged_parts = {
        name: current.read(name) for name in current.parts if name not in (ROWS, part)
    }
    with export.draft() as draft:
        draft.write_all({part: values, **unchanged_parts})
        updated = finalize(
            buckets.join(rows.drop(*values.drop(*CLIENT).columns), draft.read(part))
        )
        columns = dict.fromkeys([*rows.columns, *updated.columns])
        draft.write_in_buckets(updated.selectExpr(*map(quoted, columns)), buckets)
    return draft


def update_team_lists(
    export: SnapshotTable, sources: Sources, unit: WidthUnit = "chars"
) -> Version:
    """Overwrite the three team lists on every row, keeping all other columns and parts.

    A client without a team gets nulls. The update fails if an exported client's list exceeds the column width.
    """
    sources.open("service_rel", "staff")
    teams = validated_team_lists(
        team_links(sources["service_rel"], sources["staff"]), unit
    )
    return _update_export_part(export, TEAMS, teams, require_fitting_lists)


def refresh_contacts(
    export: SnapshotTable,
    client_info: DataFrame,
    client_status: DataFrame,
    run_time: datetime,
) -> Version:
    """Overwrite ``client_email`` and ``is_available`` on every row, and set its insert time to ``run_time``.

    A client missing from a source gets null for that source's column. The refresh fails if an exported client has
    multiple rows in a source, even if they are identical.
    """
    values, validate = combine_scalar_lookups(
        CLIENT,
        client_info.selectExpr("client_id", "email AS client_email"),
        client_status.selectExpr("client_id", "valid_client AS is_available"),
    )
    return _update_export_part(
        export, CONTACTS, values, lambda df: add_audit_columns(validate(df), run_time)
    )
