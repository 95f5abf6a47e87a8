"""Spark session settings and the shared storage a job writes to.

A job never picks a machine-local folder on its own: named tables, staged
files and lineage cuts live under the shared folder the cluster names in
``spark.checkpoint.dir`` (or ``spark.cellarbook.dir`` when a deployment wants
job output elsewhere). Only when neither is set, as in a local test run, does
the session get a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing of small shuffles, skew-join splitting), and Arrow for the few
# Python-side batches (workbook codec, title normalisation).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split hot keys also where the rows are grouped by the join key afterwards.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Target sizes for scan splits and for post-shuffle partitions after
    # adaptive coalescing; set spark.sql.shuffle.partitions high enough that
    # the largest shuffle starts at or below this size per partition.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
}

OUTPUT_DIR_CONF = "spark.cellarbook.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cellarbook") -> SparkSession:
    """Session for local runs and tests; on a cluster, submit with JOB_CONF instead."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a scratch one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    # Only a session without a configured folder (a local run) gets a scratch folder.
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="cellarbook-ckpt-"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for job output: the configured output folder, else the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Operators that run Python inside tasks (the workbook codec, the title
    normal form) call this once per application; it adds a zip of the package
    with ``SparkContext.addPyFile``, the same as ``--py-files`` at submit time.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cellarbook-pkg-"), "cellarbook.zip")
    with zipfile.ZipFile(archive, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
