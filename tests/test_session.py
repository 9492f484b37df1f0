"""Where intermediate tables may go."""

from types import SimpleNamespace

import pytest

from roastline.session import checkpoint_root


def test_cluster_without_a_shared_folder_is_refused():
    unset = SimpleNamespace(get=lambda name, default=None: default)
    context = SimpleNamespace(master="yarn", getConf=lambda: unset, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf=unset, sparkContext=context))
