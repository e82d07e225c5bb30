from pathlib import Path
from unittest.mock import Mock

import pytest

from airtally.workspace import materialize, new_scratch_path, get_checkpoint_dir


def mock_session_without_folder(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark):
    lineage = materialize(spark.range(100).repartition(2)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_folder("yarn"))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = mock_session_without_folder("local[2]")
    checkpoint_dir = get_checkpoint_dir(spark)
    assert Path(checkpoint_dir).parent == tmp_path
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
