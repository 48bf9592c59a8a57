"""Spark session settings that the jobs in this package are tuned for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, skew handling splits a hot
# customer's partition, and the session time zone keeps dates stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "furrow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` overrides or extends them, for example
    ``{"spark.sql.shuffle.partitions": "2000"}`` on a large cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names, also set on the context.

    Only a session whose tasks run in this process may leave it unset; it gets a new temporary
    folder. On a cluster that raises an error, as executors can't see each other's disks.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="furrow-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(current)
    return current


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job's side outputs (metrics, importances, saved models).

    Every call returns ``<root>/<name>/<run id>``, so a run never replaces what an earlier run wrote.
    ``furrow.output.dir`` names the shared root; without it the outputs go under the shared
    checkpoint folder.
    """
    root = spark.conf.get("furrow.output.dir", None) or checkpoint_dir(spark).rstrip("/") + "/furrow-output"
    return root.rstrip("/") + "/" + name + "/" + uuid.uuid4().hex
