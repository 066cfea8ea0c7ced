"""Session construction and per-run working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew
# join splitting, broadcast conversion once real sizes are known), UTC
# session time and ANSI casts so malformed values fail instead of turning
# into NULLs silently.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "pricewise",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to roughly input bytes / 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def needs_shared_folder(master: str) -> bool:
    """Whether the tasks of ``master`` run on other machines than the driver."""
    return not master.startswith("local[") and master != "local"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session uses for checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  Without the setting a
    local session gets a private folder; on a cluster that would lose data,
    so it is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if needs_shared_folder(spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="pricewise-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root.

    Each call returns a new path, so concurrent or repeated runs never write
    into each other's tables.
    """
    return f"{checkpoint_root(spark)}/pricewise/{name}-{uuid.uuid4().hex[:12]}"
