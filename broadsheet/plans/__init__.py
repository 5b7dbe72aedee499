"""Build, publish, update and deliver the client position export."""
