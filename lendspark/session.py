"""Spark session defaults and shared working folders.

Jobs that persist intermediate tables (staging, published warehouses,
streaming checkpoints, run logs) write below one shared root. On a cluster that
root is the folder named by ``spark.checkpoint.dir``, which every executor can
reach. Only when the setting is absent (a local session, as in tests) does the
library create its own folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI arithmetic (overflow raises instead of
# wrapping), a fixed session time zone so text timestamps parse the same on
# every executor, and adaptive execution for shuffle sizing and skewed joins.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state grows with the payments ever seen, so it lives on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "lendspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for the library's own tables.

    Reads ``spark.checkpoint.dir``; if the session has none, creates a private
    folder, registers it as the checkpoint directory and returns it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lendspark-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    return path


def partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size bucketed steps."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
