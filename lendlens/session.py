"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs that write (logs, merged tables, stream checkpoints) need a folder every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; it is read from the running session, never assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing to a machine-local folder
    would lose data as soon as an executor is lost.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise a DataFrame into the reliable checkpoint folder.

    Used where a plan is reused many times or grows long; reliable
    checkpoints survive the loss of the executor that computed them.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
