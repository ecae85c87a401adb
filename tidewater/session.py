"""Where jobs keep the files they write.

A cluster names one shared, fault-tolerant folder in ``spark.checkpoint.dir``.
Jobs put their checkpoints, written tables and streaming state under it, so an
executor lost mid-job never takes the only copy of an intermediate result.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured(spark: SparkSession) -> str | None:
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    A single-machine session (master ``local``) without the setting gets a fresh
    folder of its own; on a cluster the setting is required, because a folder local
    to one machine is not visible to the executors.
    """
    root = _configured(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for their "
                "checkpoints and written tables")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="tidewater-"))
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name`` under the shared root."""
    return f"{shared_root(spark)}/tidewater/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is set.

    Only for single-machine sessions (tests, local runs): a cluster always names
    its own shared folder, and that one wins.
    """
    conf = _configured(spark)
    if conf:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    try:
        spark.conf.set("spark.checkpoint.dir", fallback)
    except Exception:
        pass  # a core setting may be read-only at runtime; the context setting below suffices
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
