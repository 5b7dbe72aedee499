"""Client erasure from stored tables, and pseudonymization of the wide rows for sharing."""
