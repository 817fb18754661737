"""Session helpers: recommended settings and shared working folders.

Jobs that must persist state between runs (landing tables, streaming progress,
published marts) keep it under the cluster's shared folder, named by
``spark.checkpoint.dir``, so that every executor and a restarted driver see the
same files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed around. AQE re-plans joins from runtime sizes
# (broadcasting a side only once its shuffle shows it is small) and splits
# skewed shuffle partitions of hot companies; the session time zone is pinned so
# dates and timestamps mean the same on every executor. Letting a join on
# (company, month) reuse a partitioning by company alone means the latest
# versions, the spine join and the growth windows share one shuffle by company.
RECOMMENDED_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# The private folder of each local-mode application that runs without the setting.
_PRIVATE_ROOTS: dict[str, str] = {}


def builder(app_name: str = "kpiloom") -> SparkSession.Builder:
    """A SparkSession builder carrying the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same in every session.

    Spark itself checkpoints into a new random subfolder per session, which a
    restarted job could not find again. Only a local-mode session without the
    setting, such as a test run, gets a fresh private folder; on a cluster a
    missing setting is an error, because other executors cannot see a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _PRIVATE_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder configured: set spark.checkpoint.dir "
                "to a path every executor can reach."
            )
        root = _PRIVATE_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_root(spark), "kpiloom", *parts])


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path under the shared folder."""
    return shared_path(spark, *parts, f"run-{uuid.uuid4().hex}")


@contextmanager
def joined_where_rows_are(spark: SparkSession) -> Iterator[None]:
    """Let joins on company and month in what is written here use rows dealt by company alone, as windows do."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of what is written here as soon as it is written.

    Otherwise they stay until the driver's memory is next cleaned, which may be after the job.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
