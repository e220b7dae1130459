"""Warehouse table definitions and their append and merge operations."""
