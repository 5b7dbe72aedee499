"""Broadsheet: wide, export-ready client position tables built with Spark."""

from broadsheet.sources.reader import Sources
from broadsheet.sources.snapshots import SnapshotTable

__all__ = ["SnapshotTable", "Sources"]
