"""The held-out report, and how training keeps its rows in place."""

from __future__ import annotations

import math
import threading

import pytest
from emocascade.sources import storage


def test_a_cluster_without_a_shared_folder_is_refused():
    class Cluster:
        class conf:
            get = staticmethod(lambda name, default=None: default)

        class sparkContext:
            master = "spark://some-host:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(Cluster)
