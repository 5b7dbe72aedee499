"""Disable Hypothesis deadlines, since the first call to an Arrow kernel is much slower than later calls."""

from hypothesis import settings

settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")
