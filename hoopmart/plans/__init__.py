"""Batch jobs that build, update and publish from the warehouse."""
