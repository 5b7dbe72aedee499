"""Structured Streaming jobs that keep results up to date between nightly runs.

Each job processes the data that arrived since its last run and then returns; if ``every`` is set to a trigger
interval, it runs continuously instead. A job can be stopped at any point without data loss or duplicates. There
are no watermarks: late messages are always processed, and duplicates are detected however late they arrive.
"""
