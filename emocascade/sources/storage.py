"""Where jobs put what they write: under the cluster's shared checkpoint folder.

Jobs never pick a machine-local temporary folder. They read
``spark.checkpoint.dir`` (or the folder given to ``setCheckpointDir``) from
the session, and each run writes under a fresh, uniquely named subfolder of
it, so reruns and concurrent runs never collide.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    ``spark.checkpoint.dir`` (or a folder already given to
    ``setCheckpointDir``) when the session names one. Only a session that runs on
    one machine may leave it out, and then uses its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/emocascade-checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` (not created yet)."""
    return f"{checkpoint_root(spark)}/emocascade/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used inside iterative jobs so that plans stay small and a lost executor
    recomputes from the checkpoint, not from the first epoch.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of steps whose results are stored.

    Spark deletes them once nothing on the driver refers to them, and only a garbage
    collection finds that out. A driver with little to do may not collect for a long
    time, while the executors' disks fill up.
    """
    spark.sparkContext._jvm.System.gc()
