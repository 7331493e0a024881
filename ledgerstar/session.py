"""Spark session settings and the shared working folder.

Jobs that persist intermediate or final results write below the folder the
cluster names in ``spark.checkpoint.dir`` (a shared, reliable file system).
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI semantics, adaptive
# execution with skew-join splitting (one shop receives a tenth of the rows).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerstar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session (static ones are left alone)."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def workspace(spark: SparkSession) -> str:
    """Root folder for stored results, model versions and stream state.

    Read from ``spark.checkpoint.dir``. A local session without it gets a
    fresh temporary folder, registered as its checkpoint folder; a cluster
    session without it is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerstar jobs")
    folder = tempfile.mkdtemp(prefix="ledgerstar-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def dataset_tag(tables_dir: str) -> str:
    """Short stable name of an input folder, so results of different inputs never mix."""
    name = os.path.basename(os.path.normpath(tables_dir))
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
    return f"{name}-{digest}"


def job_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder below the workspace for one job over one input folder."""
    return "/".join([workspace(spark), dataset_tag(tables_dir), *parts])
