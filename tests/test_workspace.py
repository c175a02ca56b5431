"""Tests that intermediate data is written to the configured checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from viewledger.workspace import materialize, generate_staging_path, get_checkpoint_dir


def test_intermediate_data_uses_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(generate_staging_path(spark, "trial")).is_relative_to(checkpoint_dir)
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > checkpoints_before


def test_missing_checkpoint_dir_raises_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
