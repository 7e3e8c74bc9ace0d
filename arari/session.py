"""Spark session settings for the library's jobs, and the shared work folder.

Jobs that write (exports, snapshots, partitioned layouts, streaming progress) put their
output under the folder the cluster names in ``spark.checkpoint.dir``; they never fall
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "arari", shuffle_partitions: int | None = None,
                  **conf) -> SparkSession:
    """A session with AQE (coalescing, skew join) on and the UI off.

    Without ``shuffle_partitions`` the cluster's own setting holds.
    """
    b = SparkSession.builder.master(master).appName(app)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**DEFAULTS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when the session names none."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return d.rstrip("/")


def default_work_dir(spark: SparkSession) -> str:
    """A new folder under ``/tmp`` of the session's default file system.

    That is the cluster's shared storage wherever one is configured. The local disk only serves local mode: on a
    cluster each executor would write to its own, so a missing setting is an error there.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    store = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf).toString().rstrip("/")
    if store.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that the driver and all executors share")
    return f"{store}/tmp/arari-{uuid.uuid4().hex}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of ``job``."""
    return f"{shared_dir(spark)}/arari/{job}/{uuid.uuid4().hex}"
