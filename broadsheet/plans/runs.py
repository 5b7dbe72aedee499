"""Distinguish a resumed run from a different run that targets the same directory."""

from __future__ import annotations

from collections.abc import Mapping

from broadsheet.errors import RunConflictError
from broadsheet.sources.snapshots import Draft, Version

# The named parameters that identify a run: its run time, options and source locations.
Run = Mapping[str, object]

_RUN_METADATA_KEY = "run"


def _serialize_run(run: Run) -> dict[str, str]:
    return {name: str(value) for name, value in run.items()}


def record_run(draft: Draft, run: Run) -> None:
    """Record the parameters of ``run`` in the metadata of ``draft``."""
    draft.notes[_RUN_METADATA_KEY] = _serialize_run(run)


def require_same_run(version: Version, run: Run) -> None:
    """Raise unless ``run`` wrote ``version``. Resuming a different run would present stale rows as current."""
    stored = version.notes.get(_RUN_METADATA_KEY, {})
    current = _serialize_run(run)
    if stored != current:
        changed_keys = (
            name
            for name in sorted({*stored, *current})
            if stored.get(name) != current.get(name)
        )
        details = ", ".join(f"{name} was {stored.get(name)}" for name in changed_keys)
        raise RunConflictError(
            f"{version.path} belongs to another run ({details}); give this one a new folder"
        )
