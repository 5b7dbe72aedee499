"""Command-line interface with one subcommand per scheduled or manually run job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from broadsheet.changes.backfill import backfill
from broadsheet.changes.merge import merge_feed, publish_opening_state
from broadsheet.functions.numbers import BATCH_COUNT, CHUNK_SIZE
from broadsheet.functions.text import WIDTH_FUNCTIONS
from broadsheet.plans.delivery import deliver_export, publish_documents
from broadsheet.plans.export import ExportOptions, build_export, publish_with_quarantine
from broadsheet.plans.gate import MAX_LOST_SHARE, publish_with_quality_gate
from broadsheet.plans.nightly import FAILURE, SUCCESS, run_nightly
from broadsheet.plans.staged import build_stages
from broadsheet.plans.updates import refresh_contacts, update_team_lists
from broadsheet.plans.wide import wide_rows
from broadsheet.privacy.erasure import erase_clients
from broadsheet.privacy.pseudonyms import MIN_COHORT_SIZE, publish_pseudonymous
from broadsheet.session import build_session
from broadsheet.sources.catalog import CatalogTable
from broadsheet.sources.extracts import load_extracts
from broadsheet.sources.increments import IncrementLog
from broadsheet.sources.reader import Sources, scan_table
from broadsheet.sources.schemas import RECORD_KEYS, SCHEMAS
from broadsheet.sources.snapshots import SnapshotTable
from broadsheet.sources.stored import find_stored_table, open_stored_table
from broadsheet.streaming.inbox import read_inbox
from broadsheet.streaming.messages import NumberedMessages, forward_changes
from broadsheet.streaming.state import (
    track_nightly_activity,
    track_positions,
    track_teams,
)

_QUERY_PACKAGES = (
    *("plans", "changes", "quality", "reports", "relations", "models", "privacy"),
    *("operators", "functions", "sources"),
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"broadsheet.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    factory = Sources.in_folder if "/" in args.sources else Sources.in_database
    return factory(spark, args.sources).replacing(
        **dict(override.split("=", 1) for override in args.table)
    )


def _get_target_table(spark: SparkSession, args: argparse.Namespace) -> SnapshotTable:
    return SnapshotTable(spark, args.target, args.view)


def _options(args: argparse.Namespace) -> ExportOptions:
    return ExportOptions(
        args.run_time,
        args.chunk_size,
        args.batch_count,
        args.width_unit,
        args.fill_slots,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Rebuild and replace the export; the exit code indicates success or failure."""
    return asdict(
        run_nightly(
            _resolve_sources(spark, args),
            _get_target_table(spark, args),
            _options(args),
        )
    )


def _refresh_leniently(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Replace the export, quarantining clients whose team lists exceed the column width."""
    return {
        "published": publish_with_quarantine(
            _resolve_sources(spark, args),
            _get_target_table(spark, args),
            _options(args),
        ).path
    }


def _update_teams(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Overwrite the team lists of the stored export without rebuilding it."""
    return {
        "published": update_team_lists(
            _get_target_table(spark, args),
            _resolve_sources(spark, args),
            args.width_unit,
        ).path
    }


def _refresh_contacts(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Overwrite the email, availability and audit columns of the stored export without rebuilding it."""
    sources = _resolve_sources(spark, args)
    export = _get_target_table(spark, args)
    return {
        "published": refresh_contacts(
            export, sources["client_info"], sources["client_status"], args.run_time
        ).path
    }


def _gate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Replace the wide table unless too many clients are missing; the exit code indicates whether it was replaced."""
    name, _, path = (args.stage or "").partition("=")
    staging_table = (
        CatalogTable(spark, name, path or None)
        if name
        else CatalogTable.scratch(spark, "staged_positions")
    )
    report = publish_with_quality_gate(
        wide_rows(_resolve_sources(spark, args)),
        staging_table,
        _get_target_table(spark, args),
        args.max_lost_share,
    )
    return {**asdict(report), "code": SUCCESS if report.accepted else FAILURE}


def _erase(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Erase clients from the stored export and sources, and list the directories that still contain their data."""
    tables = {
        name: open_stored_table(spark, path)
        for name, path in (spec.split("=", 1) for spec in args.stored)
    }
    return {
        "tables": list(
            map(
                asdict,
                erase_clients(
                    tables,
                    _get_target_table(spark, args),
                    scan_table(spark, args.clients),
                ),
            )
        )
    }


def _pseudonymize(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Publish the wide table with ids pseudonymized and names and contact details removed."""
    secret = args.secret_file.read_text(encoding="utf-8").rstrip("\r\n")
    version = publish_pseudonymous(
        _resolve_sources(spark, args),
        _get_target_table(spark, args),
        secret,
        args.min_clients,
    )
    return {"published": version.path}


def _build_in_stages(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build the wide table, materializing each join. Pass the same --run-time to resume an interrupted build."""
    stages = build_stages(
        _resolve_sources(spark, args), SnapshotTable(spark, args.target), args.run_time
    )
    return {"stages": list(map(asdict, stages))}


def _deliver(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write the export in batches with a manifest. Pass the same --run-time to resume an interrupted delivery."""
    delivery = deliver_export(
        _resolve_sources(spark, args), args.target, _options(args)
    )
    return {
        "batches": delivery.batches_folder,
        "manifest": delivery.manifest.current().folder(),
    }


def _documents(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write the export as JSON documents for a search index."""
    export = build_export(_resolve_sources(spark, args), _options(args))
    return {
        "published": publish_documents(
            export, SnapshotTable(spark, args.target), args.compression
        ).path
    }


def _merge(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Merge the feed into the stored positions, initializing them from the holdings on the first run."""
    sources = _resolve_sources(spark, args)
    positions = _get_target_table(spark, args)
    if positions.latest() is None:
        publish_opening_state(positions, sources["holding"])
    return {"published": merge_feed(positions, sources["holding_feed"]).path}


def _backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Recompute the nightly totals per stock for a range of dates."""
    sources = _resolve_sources(spark, args)
    totals = _get_target_table(spark, args)
    return {
        "published": backfill(
            totals, sources["holding"], sources["holding_feed"], args.first, args.last
        ).path
    }


def _load(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load the new text extracts of a source table."""
    load_extracts(
        args.inbox,
        SCHEMAS[args.name],
        IncrementLog(spark, args.target),
        RECORD_KEYS.get(args.name),
    )
    return {"loaded": args.target}


def _follow(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a streaming job to process new files in its inbox."""
    stream = read_inbox(
        spark, "service_rel" if args.job == "teams" else "holding_feed", args.inbox
    )
    match args.job:
        case "messages":
            forward_changes(
                stream, _resolve_sources(spark, args), args.target, args.every
            )
        case "numbering":
            NumberedMessages(spark, args.target).catch_up(stream, args.every)
        case "positions":
            track_positions(stream, args.target, args.every)
        case "activity":
            track_nightly_activity(stream, args.target, args.every)
        case "teams":
            track_teams(
                stream, _resolve_sources(spark, args)["staff"], args.target, args.every
            )
    return {"current": args.target}


def _query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a predefined query on a directory of source tables and publish its result."""
    result = discover_queries()[args.name](spark, args.folder)
    return {"published": _get_target_table(spark, args).publish(result).folder()}


def _compact(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Compact the new increments of a loaded table or message log into large files. Safe while its stream runs."""
    table = open_stored_table(spark, args.target)
    if not isinstance(table, IncrementLog):
        raise ValueError(
            f"{args.target} is not an append-only table, and needs no compaction"
        )
    segment = table.compact()
    return {"published": segment and segment.path}


def _superseded(spark: SparkSession, args: argparse.Namespace) -> dict:
    """List the directories of a table that a retention job may remove."""
    table = find_stored_table(spark, args.target)
    return {"superseded": table.superseded() if table else []}


def _parser() -> argparse.ArgumentParser:
    target, view, sources, widths, run_time, export = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    target.add_argument("--target", required=True, help="the folder of the result")
    view.add_argument("--view", help="a catalog view to point at the result")
    sources.add_argument(
        "--sources",
        required=True,
        help="a folder of <table>.parquet, or a catalog database",
    )
    sources.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="a table elsewhere",
    )
    widths.add_argument(
        "--width-unit",
        choices=WIDTH_FUNCTIONS,
        default="chars",
        help="how the target counts widths",
    )
    run_time.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    export.add_argument("--chunk-size", type=int, default=CHUNK_SIZE)
    export.add_argument("--batch-count", type=int, default=BATCH_COUNT)
    export.add_argument(
        "--fill-slots", action="store_true", help="fill the slots from client_fact"
    )

    parser = argparse.ArgumentParser(
        prog="broadsheet", description="Build and maintain the client position export."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[*parents, target],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, sources, widths, run_time, export, view)
    add_command(
        "refresh-leniently", _refresh_leniently, sources, widths, run_time, export, view
    )
    add_command("update-teams", _update_teams, sources, widths, view)
    add_command("refresh-contacts", _refresh_contacts, sources, run_time, view)
    gate_parser = add_command("gate", _gate, sources, view)
    gate_parser.add_argument(
        "--max-lost-share", type=Fraction, default=MAX_LOST_SHARE, help="default: 0.1"
    )
    gate_parser.add_argument(
        "--stage",
        metavar="NAME[=FOLDER]",
        help="the staging table; default: one in scratch space",
    )
    erase_parser = add_command("erase", _erase, view)
    erase_parser.add_argument(
        "clients", help="a Parquet path or catalog table with the column client_id"
    )
    erase_parser.add_argument(
        "--stored",
        action="append",
        default=[],
        metavar="NAME=FOLDER",
        help="a stored source",
    )
    pseudonymize_parser = add_command("pseudonymize", _pseudonymize, sources, view)
    pseudonymize_parser.add_argument(
        "--secret-file",
        type=Path,
        required=True,
        help="a local file that holds only the secret",
    )
    pseudonymize_parser.add_argument(
        "--min-clients",
        type=int,
        default=MIN_COHORT_SIZE,
        help="per branch and year; default: 5",
    )
    add_command("build-in-stages", _build_in_stages, sources, run_time)
    add_command("deliver", _deliver, sources, widths, run_time, export)
    documents_parser = add_command(
        "documents", _documents, sources, widths, run_time, export
    )
    documents_parser.add_argument(
        "--compression",
        choices=("gzip", "none"),
        default="gzip",
        help="of the JSON files",
    )
    add_command("merge", _merge, sources, view)
    add_command("compact", _compact)
    add_command("superseded", _superseded)
    backfill_parser = add_command("backfill", _backfill, sources, view)
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)
    load_parser = add_command("load", _load)
    load_parser.add_argument("name", choices=SCHEMAS, metavar="TABLE")
    load_parser.add_argument("inbox")
    follow_parser = add_command("follow", _follow, sources)
    follow_parser.add_argument(
        "job", choices=("messages", "numbering", "positions", "activity", "teams")
    )
    follow_parser.add_argument("inbox")
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, for example every '30 seconds'",
    )
    query_parser = add_command("query", _query, view)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="QUERY"
    )
    query_parser.add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result as a line of JSON, and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("broadsheet").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    print(json.dumps(result, default=str))
    return result.get("code", SUCCESS)
