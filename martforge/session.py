"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# handling, and no web UI for batch runs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # HotSpot does not JIT-compile methods over 8000 bytes of bytecode; beyond
    # that a stage runs faster with per-expression code than interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "martforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Jobs cut long lineages with reliable checkpoints there.  The folder comes
    from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).  When
    neither is set, a folder under the session's warehouse is used, since the
    warehouse is the storage that every executor already writes tables to.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        # Unset: use the warehouse, which is shared storage wherever tables are.
        configured = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_root(spark: SparkSession, source: str | None = None) -> str:
    """Folder under the session's warehouse where the jobs' tables live.

    Tables are grouped per ``source`` (the folder the raw inputs come from) so
    that warehouses fed by different sources never mix.  The folder stays the
    same from one application to the next: bookmarks, surrogate keys and stream
    checkpoints are found again.  Run one application at a time per source.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{base}/martforge"
    if source is None:
        return root
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", source.rstrip("/").rsplit("/", 1)[-1]) or "source"
    return f"{root}/{name}-{tag}"
