"""Data quality checks that return violations as rows, since Spark enforces no key constraints."""
