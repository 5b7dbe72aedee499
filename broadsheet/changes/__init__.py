"""Incremental updates to positions and the export from the change data capture (CDC) feed."""
