"""Utilities for reading source tables and writing results."""
