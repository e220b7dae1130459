"""Schemas, readers and document flattening for the landed source feeds."""
