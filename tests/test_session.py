"""Where intermediate tables are kept."""

from unittest.mock import MagicMock

import pytest

from sensor_analytics.session import checkpoint_root


def session(master: str, folder: str | None) -> MagicMock:
    """A stand-in for a session whose checkpoint folder is not set yet."""
    spark = MagicMock()
    settings = {"spark.checkpoint.dir": folder, "spark.sql.warehouse.dir": "file:/warehouse/"}
    spark.conf.get.side_effect = lambda key, default=None: settings[key] or default
    spark.sparkContext.master = master
    chosen = []
    spark.sparkContext.setCheckpointDir.side_effect = chosen.append
    spark.sparkContext.getCheckpointDir.side_effect = lambda: chosen[-1] if chosen else None
    return spark


def test_checkpoint_folder_is_the_one_set():
    assert checkpoint_root(session("yarn", "hdfs://shared/tables/")) == "hdfs://shared/tables"


def test_only_local_sessions_choose_a_checkpoint_folder():
    assert checkpoint_root(session("local[8]", None)) == "file:/warehouse/_checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session("yarn", None))
