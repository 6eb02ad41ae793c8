"""Spark session settings and the shared work folder.

Readings carry wall-clock hours (``timestamp_ntz``) and file times are instants, so every
session used with this package runs in UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.caseSensitive": "false",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "gridcube", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the pipelines rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode session without
    the setting gets a fresh temporary folder, which is then registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or _conf_or_none(spark, "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="gridcube-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def _conf_or_none(spark: SparkSession, key: str) -> str | None:
    try:
        return spark.conf.get(key)
    except Exception:
        return None


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
