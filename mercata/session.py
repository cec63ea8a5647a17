"""Spark session settings and the shared folders that jobs write to.

Jobs never pick a machine-local folder on a cluster: iterative jobs cut
lineage with ``DataFrame.checkpoint()`` into the folder named by
``spark.checkpoint.dir``, and jobs that publish a table write it below
``spark.mercata.output.dir`` (or, when that is unset, below the checkpoint folder).
Only a local-mode session without either setting gets a fresh temporary
folder, because there the "cluster" is the one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces small shuffle partitions, and splits skewed join partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "mercata", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SCALE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="mercata-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's published output.

    The root is ``spark.mercata.output.dir`` when set, else a folder below the
    checkpoint folder. Each call gets a fresh subfolder, so a run never
    overwrites or removes what another run wrote.
    """
    root = spark.conf.get("spark.mercata.output.dir", None)
    if not root:
        root = os.path.join(checkpoint_dir(spark).rstrip("/"), "mercata-output")
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
