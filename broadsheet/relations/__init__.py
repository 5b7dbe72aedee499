"""Relationships between org units, staff and clients: hierarchy, handovers, households and similarity."""
