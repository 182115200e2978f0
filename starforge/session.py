"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar parts, hour buckets and the text hashed into comment keys are
    defined in UTC, so every job sets this before building its plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and job-owned tables.

    It is the folder named by ``spark.checkpoint.dir``. Only when that is unset
    and Spark runs in local mode (tests, a laptop) does this make a fresh
    temporary folder and register it as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            # set on the session after start-up: register it for checkpoint()
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="starforge-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared folder for one job's tables.

    ``fresh=True`` appends a unique suffix so concurrent or repeated runs never
    share state.
    """
    path = "/".join([shared_dir(spark), "starforge", *parts])
    if fresh:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path
