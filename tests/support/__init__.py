"""Helpers for building small test feeds and comparing results."""
