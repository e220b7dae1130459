"""Tests for intermediate table storage and concurrent actions."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from hoopmart import workspace


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    checkpoint_dir = workspace.get_checkpoint_dir(spark).removeprefix("file:")
    assert checkpoint_dir == (
        spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    ).rstrip("/")
    assert materialized_df.count() == 3 and all(
        checkpoint_dir in file for file in materialized_df.inputFiles()
    )


def test_staging_cleans_up_only_its_own_files(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    with workspace.staging(spark) as stage:
        staged_files = [
            Path(urlparse(file).path) for file in stage(materialized_df).inputFiles()
        ]
        assert staged_files and all(file.exists() for file in staged_files)
    assert not any(file.exists() for file in staged_files)
    assert materialized_df.count() == 3


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(spark)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
