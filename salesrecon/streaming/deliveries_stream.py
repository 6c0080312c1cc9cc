"""Delivered files as a stream: append every accepted record, keep the sales table current.

The delivered-files folder is read with Structured Streaming and a declared
schema; each new file landing there is a new micro-batch input. A batch is
handled by ``foreachBatch`` with ordinary DataFrame code: files are parsed
and audited, rejected files are quarantined with their reason, accepted
records are appended to one all-text table per feed, and records that do not
cast are quarantined as staging would. Every output is partitioned by the
batch ID and written with dynamic partition overwrite, so a batch that is
replayed after a restart replaces its own partition instead of appending
twice; the checkpoint records which files are done.

Nothing is upserted: the sales table is the ordinary staging, match and union
over the raw tables plus every appended record. A scan's place in it may
change while its 48-hour window is open; after the last file it equals the
rebuild over all rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.plans import history, marts, staging
from salesrecon.session import lasting_dir, materialize
from salesrecon.sources import deliveries
from salesrecon.sources.published import publish, run_folder
from salesrecon.sources.tables import FEED_COLUMNS, read_feed, table_path

FEED_FILES_SCHEMA = "file_name string, feed string, delivered_at timestamp_ntz, content string"
STREAM_FEEDS = ("online_orders", "pos_transactions")


def _append(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _handle_batch(target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed_path = os.path.join(target, "parsed")
        _append(deliveries.parse_deliveries(batch), parsed_path, batch_id)
        parsed = (batch.sparkSession.read.parquet(parsed_path)
                  .where(F.col("batch_id") == batch_id).drop("batch_id"))
        audit = deliveries.file_audit_of(batch, parsed)
        _append(audit, os.path.join(target, "audit"), batch_id)
        rejected = batch.join(audit.where(~F.col("accepted")).select("file_name", "reason"), "file_name")
        _append(rejected, os.path.join(target, "quarantine", "files"), batch_id)
        for feed in STREAM_FEEDS:
            records = deliveries.feed_records(parsed, feed)
            _append(records, os.path.join(target, "records", feed), batch_id)
            _append(staging.quarantine(records.select(*FEED_COLUMNS[feed]), feed),
                    os.path.join(target, "quarantine", feed), batch_id)
    return handle


def run_delivery_stream(spark: SparkSession, files_path: str, target: str,
                        checkpoint: str, files_per_batch: int = 64) -> None:
    """Process every file now in ``files_path`` as a stream, then stop.

    ``checkpoint`` keeps the stream's progress: running again with the same
    checkpoint processes only files that arrived since, and a stopped run
    resumes at the first unfinished batch.
    """
    reader = spark.readStream.schema(FEED_FILES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    # Written as a pattern, the path may be a folder or a single file of any file system.
    stream = reader.parquet(f"{files_path[:-1]}[{files_path[-1]}]")
    query = (stream.writeStream.foreachBatch(_handle_batch(target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def streamed_records(spark: SparkSession, target: str, feed: str) -> DataFrame:
    """Every record the stream appended for ``feed``, with its delivery time."""
    schema = ", ".join(["delivered_at timestamp_ntz", *(f"{c} string" for c in FEED_COLUMNS[feed])])
    try:
        return spark.read.schema(schema).parquet(os.path.join(target, "records", feed))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def streamed_feed(spark: SparkSession, raw: DataFrame, target: str, feed: str) -> DataFrame:
    """The raw table's rows plus every record the stream appended for ``feed``."""
    cols = FEED_COLUMNS[feed]
    return raw.select(*cols).unionByName(streamed_records(spark, target, feed).select(*cols))


def streamed_sales(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """The sales table over the raw feeds plus all streamed records."""
    orders, scans = _streamed_staged(spark, data_dir, target)
    return marts.sales_of(orders, scans)


def _streamed_staged(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, DataFrame]:
    orders = staging.stage_orders(streamed_feed(spark, read_feed(spark, data_dir, "online_orders"),
                                                target, "online_orders"))
    scans = staging.stage_scans(streamed_feed(spark, read_feed(spark, data_dir, "pos_transactions"),
                                              target, "pos_transactions"))
    return orders, scans


def streamed_pickup_matches(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Matched (order, scan) pairs over the raw feeds plus all streamed records."""
    orders, scans = _streamed_staged(spark, data_dir, target)
    return marts.matched_pairs_of(orders, scans).select("order_id", "txn_id", "lag_seconds")


def _stream_once(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stream the files not seen by an earlier call; the folder of all streamed records."""
    folder = lasting_dir(spark, job, data_dir, *[table_path(data_dir, feed) for feed in STREAM_FEEDS])
    run_delivery_stream(spark, table_path(data_dir, "feed_files"), os.path.join(folder, "out"),
                        os.path.join(folder, "checkpoint"))
    return os.path.join(folder, "out")


def publish_sales_changes(spark: SparkSession, raw: dict[str, DataFrame], streamed: str, target: str) -> DataFrame:
    """Write what each delivery day added to or removed from the streamed sales table.

    The table of changes is worked out from the stored records and replaces the last one
    in one step. Records are only ever appended, so what it said of earlier days is said
    again, and a stopped run neither loses nor repeats a change.
    """
    lives = [history.appended_lives(raw[f], streamed_records(spark, streamed, f), f) for f in STREAM_FEEDS]
    run_id = uuid.uuid4().hex
    changes = materialize(history.change_rows(history.sales_changes(*lives)),
                          os.path.join(run_folder(target, run_id), "sales_changes"))
    publish(spark, target, run_id)
    return changes


def streaming_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files; the sales rows that each delivery day added or removed."""
    streamed = _stream_once(spark, data_dir, "sales_stream")
    raw = {feed: read_feed(spark, data_dir, feed) for feed in STREAM_FEEDS}
    return publish_sales_changes(spark, raw, streamed, os.path.join(os.path.dirname(streamed), "changes"))


def streaming_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into append-only feeds; the sales table over them."""
    return streamed_sales(spark, data_dir, _stream_once(spark, data_dir, "sales_stream"))


def streaming_pickup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files; the pickup pairs over raw and streamed records."""
    return streamed_pickup_matches(spark, data_dir, _stream_once(spark, data_dir, "pickup_stream"))
