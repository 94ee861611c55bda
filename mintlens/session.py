"""Session settings and shared scratch locations.

Every job in this package runs in UTC and writes intermediate tables under the
session's checkpoint directory, which on a cluster must be a shared folder
(``spark.checkpoint.dir``).  Only a local-mode session without that setting
gets a private folder, so unit tests can run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings a job of this package expects; applied by ``build_session``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "mintlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All stored times are UTC instants; day boundaries are UTC days."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session; only a local-mode session without one gets a fresh
    private folder, registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="mintlens-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Reliably checkpoint ``df`` (eagerly) and return the checkpointed frame.

    Used for small per-key tables that later steps read several times (for
    thresholds and labels), so their lineage is computed once and survives
    the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df, max_rows: int = 1_000_000):
    """``df``, checkpointed, for one side of a join: broadcast if it has at most
    ``max_rows`` rows; beyond that Spark shuffles both sides."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df
