"""Session-level helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings the jobs are designed for; a cluster sets these in its defaults.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    # A local session without a checkpoint folder: make one for this process.
    root = tempfile.mkdtemp(prefix="tablecraft-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only when unset."""
    root = _checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job.

    Every call returns a new, not yet existing path, so concurrent or repeated
    runs never overwrite each other's output.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "tablecraft", f"{purpose}-{uuid.uuid4().hex}")


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply :data:`RECOMMENDED_CONF` (adaptive execution with skew-join
    splitting, UTC, Arrow) for every setting the session has not set itself."""
    wanted = {**RECOMMENDED_CONF, **(overrides or {})}
    for key, value in wanted.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this context, Spark removes a job's shuffle files when the job ends,
    not when the driver happens to collect garbage. For loops that write each step."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def checkpointed(df):
    """Write ``df`` to the session's checkpoint folder and return a DataFrame
    that reads it back, cutting the lineage.

    The rows are cached while the checkpoint is written, so the plan is
    computed once rather than once for the action and again for the write.
    """
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
