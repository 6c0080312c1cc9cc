"""Versions of stored tables: written in full, then published by one log row.

A job that replaces its last result writes the new one to a folder of its own under
``<target>/runs`` and then appends the run's ID to the publish log. Readers take the
latest logged run, so they see the old result or the new one, never a mixture, and a
run that stopped midway is never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.session import materialize

LOG_SCHEMA = "run_id string, published_at timestamp"


def run_folder(target: str, run_id: str) -> str:
    return os.path.join(target, "runs", run_id)


def publish(spark: SparkSession, target: str, run_id: str) -> None:
    """Make the tables of ``run_id`` the published ones, in place of the last run's."""
    (spark.createDataFrame([(run_id,)], "run_id string")
     .withColumn("published_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(os.path.join(target, "published")))


def published_folder(spark: SparkSession, target: str) -> str | None:
    """The folder of the run published last under ``target``, if there is one."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(target, "published"))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    latest = log.orderBy(F.desc("published_at")).first()
    return latest and run_folder(target, latest["run_id"])


def published_table(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """The table ``name`` of the run published last under ``target``, if there is one."""
    folder = published_folder(spark, target)
    return folder and spark.read.parquet(os.path.join(folder, name))


def stored_table(spark: SparkSession, target: str, name: str,
                 **builds: Callable[[], DataFrame]) -> DataFrame:
    """The published table ``name`` under ``target``.

    When there is none yet, all tables of ``builds`` are made and published together.
    """
    table = published_table(spark, target, name)
    if table is None:
        run_id = uuid.uuid4().hex
        made = {n: materialize(build(), os.path.join(run_folder(target, run_id), n)) for n, build in builds.items()}
        publish(spark, target, run_id)
        table = made[name]
    return table


def name_published(spark: SparkSession, target: str, names: list[str], database: str) -> None:
    """Let the catalog's users read the published ``names`` as ``database.<name>``.

    A name is a view of the run published last, replaced in one step, so a reader sees the
    old table or the new one. Names last as long as the catalog: with a metastore every
    application finds them, without one only this application.
    """
    folder = published_folder(spark, target)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{folder}/{name}`")
