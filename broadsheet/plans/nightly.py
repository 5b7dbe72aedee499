"""Entry point for the nightly export, called by an external scheduler."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from broadsheet.functions.dates import next_run_time
from broadsheet.plans.export import ExportOptions, publish_export
from broadsheet.sources.reader import Sources
from broadsheet.sources.snapshots import SnapshotTable

SUCCESS, FAILURE = 0, 1
NOTE_WIDTH = 200

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunStatus:
    """The result of a nightly run: a status code, a message of at most 200 characters, and the next run time."""

    started_at: datetime
    code: int
    note: str
    next_run_at: datetime

    @property
    def succeeded(self) -> bool:
        """Whether a new export was published."""
        return self.code == SUCCESS


def run_nightly(
    sources: Sources, target: SnapshotTable, options: ExportOptions
) -> RunStatus:
    """Rebuild and publish the export, returning a failure status instead of raising.

    The previous export stays intact until the new one is complete, so failures and reruns are
    safe. A failure code always means that readers still see the previous export.
    """
    try:
        published = publish_export(sources, target, options)
        code, message = SUCCESS, ", but ".join(
            filter(None, [f"published version {published.number}", published.warning])
        )
    except Exception as error:
        _log.exception("the export of %s failed", options.run_time)
        code, message = FAILURE, " ".join(f"{type(error).__name__}: {error}".split())
    return RunStatus(
        options.run_time, code, message[:NOTE_WIDTH], next_run_time(options.run_time)
    )
