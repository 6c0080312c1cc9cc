"""Bringing back the usable records of rejected order and scan files.

One short record or a renamed column rejects a whole file. Its other records are still
good: they have the declared number of fields, and these are taken by position. Under a
wrong header that is only safe if the IDs stand where they should, so a file in which any
first field is not an ID of its feed stays out. A recovered record takes the place in the
delivery order that its file had, so later versions still replace it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.plans import ingest
from salesrecon.session import materialize
from salesrecon.sources import deliveries
from salesrecon.sources.published import publish, published_folder, run_folder
from salesrecon.sources.tables import FEED_COLUMNS, read_feed

ID_PREFIX = {"online_orders": "WEB-", "pos_transactions": "POS-"}


def judge_rejected(parsed: DataFrame) -> DataFrame:
    """The data records of rejected files, with why each can't be used: ``unusable``, NULL if it can.

    ``field_count``: the record has too few or too many fields. ``columns``: the header is
    wrong and the file's columns seem to be in another order.
    """
    feeds = parsed.sparkSession.createDataFrame(
        [(feed, prefix, len(FEED_COLUMNS[feed])) for feed, prefix in ID_PREFIX.items()],
        "feed string, prefix string, width int")
    records = parsed.where("record_no > 0 and reason is not null").join(F.broadcast(feeds), "feed")
    fits = F.size("fields") == F.col("width")
    moved = (records.where(fits & (F.col("reason") == "header") & ~F.get("fields", F.lit(0)).startswith(F.col("prefix")))
             .select("file_name", F.lit(True).alias("moved")).distinct())
    return records.join(moved, "file_name", "left").select(
        *parsed.columns, F.when(~fits, "field_count").when(F.col("moved"), "columns").alias("unusable"))


def recover_files(raw: dict[str, DataFrame], feed_files: DataFrame, target: str) -> DataFrame:
    """The merged sales table with the usable records of rejected files, written under ``target``.

    ``target`` is new or a branch of a merge. The records are one more batch, so only the days
    that they touch are written again. ``target/unusable`` holds those that stay out, with
    file, position and reason.
    """
    ingest.merge_sales_deliveries(raw, feed_files, target)
    rejected = materialize(deliveries.parse_deliveries(feed_files.where(F.col("feed").isin(*ID_PREFIX)))
                           .where("record_no > 0 and reason is not null"), os.path.join(target, "rejected"))
    judged = judge_rejected(rejected)
    materialize(judged.where("unusable is not null").select("file_name", "feed", "record_no", "fields", "unusable"),
                os.path.join(target, "unusable"))
    usable = judged.where("unusable is null").drop("unusable").withColumn("reason", F.lit(None).cast("string"))
    return ingest.merge_late_records(usable, target)


def recover_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows that change when the usable records of rejected files are merged too.

    They are merged into a branch, which is kept until the feeds or files change, so
    recovering the same files again changes nothing.
    """
    merge = ingest.merge_dir(spark, "sales_merge", data_dir)
    ingest.run_sales_merge(spark, data_dir, merge)
    target = ingest.merge_dir(spark, "recovered_files", data_dir, "feed_files")
    branch = published_folder(spark, target)
    if branch is None:
        run_id = uuid.uuid4().hex
        branch = run_folder(target, run_id)
        ingest.branch_merge(spark, merge, branch)
        recover_files({f: read_feed(spark, data_dir, f) for f in ID_PREFIX},
                      deliveries.read_feed_files(spark, data_dir), branch)
        publish(spark, target, run_id)
    return ingest.merge_changes(spark, merge, branch)
