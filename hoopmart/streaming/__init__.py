"""Streaming jobs that keep tables up to date as feed files land."""
