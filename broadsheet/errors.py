"""Errors raised before or between Spark jobs.

Row-level checks run inside the job that writes the rows, so their failures surface as Spark's
``USER_RAISED_EXCEPTION`` instead.
"""


class SchemaError(ValueError):
    """A column is missing, unknown, already present or of the wrong type."""


class NotPublishedError(LookupError):
    """A table was read before any version of it was published."""


class RunConflictError(RuntimeError):
    """A directory contains partial or complete output from a run with a different run time, options or sources."""
