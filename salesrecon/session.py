"""Spark session settings and the shared work folder.

Jobs that cut lineage or stage results write into the folder named by the
session's ``spark.checkpoint.dir``. On a cluster that setting must point to
shared storage; only a local session may fall back to a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins at run time
# (broadcasting only a side measured small, splitting skewed partitions), and
# the session time zone is pinned so that no wall-clock value shifts.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "salesrecon", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only locally.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that value is
    used as is. When it is unset and the master is local (tests, a laptop), a
    fresh private folder is made and registered for the rest of the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="salesrecon-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), job, uuid.uuid4().hex)


def lasting_dir(spark: SparkSession, job: str, data_dir: str, *inputs: str) -> str:
    """The folder of ``job`` over ``data_dir``, the same on every call.

    A job that keeps state between runs finds it here again. ``inputs`` are the paths
    of the tables the state was built from: when one of their files has changed, the
    folder is another one and the job starts afresh. Files are listed, not read.
    """
    parts = [data_dir.rstrip("/")]
    for path in inputs:
        files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
        row = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
        parts.append(f"{row[0]}:{row[1]}")
    return os.path.join(checkpoint_dir(spark), job, hashlib.sha256("|".join(parts).encode()).hexdigest())


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``folder`` and read it back.

    Used where one result feeds several branches of a plan: the branches then
    read the written table (with column pruning) instead of each recomputing
    it from the raw feeds, and the lineage is cut at shared storage, so a lost
    executor costs a re-read rather than a rebuild.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)
