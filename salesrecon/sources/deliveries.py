"""Delivered CSV files: header contract, record parsing, audit and load.

Each delivered file arrives as one row (file_name, feed, delivered_at,
content). Parsing is one ``mapInPandas`` pass over those rows that emits, per
file, a header row (record 0) carrying the file's verdict and record count,
then one row per data record. Everything after that (accepting, auditing,
finding re-deliveries, loading) is ordinary DataFrame work. A file is the unit
of acceptance: a wrong header or any record with the wrong field count rejects
the whole file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrecon.functions.csv_text import split_records
from salesrecon.session import lasting_dir, materialize
from salesrecon.sources.published import publish, run_folder, stored_table
from salesrecon.sources.tables import FEED_COLUMNS, FEEDS, read_table, table_path

PARSED_SCHEMA = ("file_name string, feed string, delivered_at timestamp_ntz, record_no bigint, "
                 "fields array<string>, reason string, data_records bigint")


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of one file after another, so that a task holds those of one file."""
    for batch in batches:
        for name, feed, at, content in zip(batch["file_name"], batch["feed"],
                                           batch["delivered_at"], batch["content"]):
            records = split_records(content)
            declared = FEED_COLUMNS.get(feed)
            header = records[0] if records else None
            data = records[1:]
            if declared is None or header != declared:
                reason = "header"
            elif any(len(r) != len(declared) for r in data):
                reason = "field_count"
            else:
                reason = None
            yield pd.DataFrame({"file_name": name, "feed": feed, "delivered_at": at,
                                "record_no": range(len(data) + 1), "fields": pd.Series([header, *data]),
                                "reason": reason, "data_records": len(data)})


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Record 0 (header and verdict) and every data record of every delivered file."""
    return files.select("file_name", "feed", "delivered_at", "content").mapInPandas(
        _parse_batches, PARSED_SCHEMA)


def file_audit_of(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per file: accepted, reason, data_records and the earlier identical delivery."""
    verdict = parsed.where(F.col("record_no") == 0).select("file_name", "reason", "data_records")
    # Files are compared by a SHA-256 digest of their text, so the shuffle that
    # groups identical deliveries moves digests and names, not file contents.
    first = Window.partitionBy("feed", "_digest").orderBy("delivered_at", "file_name")
    digests = files.select("file_name", "feed", "delivered_at",
                           F.sha2(F.col("content"), 256).alias("_digest"))
    twins = (digests.withColumn("_first_name", F.first("file_name").over(first))
             .withColumn("_first_at", F.first("delivered_at").over(first))
             .select("file_name", "feed", "delivered_at",
                     F.when((F.col("_first_name") != F.col("file_name"))
                            & (F.col("_first_at") < F.col("delivered_at")),
                            F.col("_first_name")).alias("duplicate_of")))
    return (twins.join(verdict, "file_name")
            .select("file_name", "feed", "delivered_at", F.col("reason").isNull().alias("accepted"),
                    "reason", "data_records", "duplicate_of"))


def feed_records(parsed: DataFrame, feed: str) -> DataFrame:
    """Data records of accepted files of one feed, as named text columns."""
    cols = FEED_COLUMNS[feed]
    rows = parsed.where((F.col("feed") == feed) & (F.col("record_no") > 0) & F.col("reason").isNull())
    return rows.select("file_name", "record_no", "delivered_at",
                       *[F.col("fields")[i].alias(c) for i, c in enumerate(cols)])


def load_summary_of(audit: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """Files accepted and rejected and rows loaded per feed; always one row per feed."""
    spark = audit.sparkSession
    feeds = spark.createDataFrame([(f,) for f in FEEDS], "feed string")
    files = audit.groupBy("feed").agg(F.count_if("accepted").alias("files_accepted"),
                                      F.count_if(~F.col("accepted")).alias("files_rejected"))
    return (feeds.join(files, "feed", "left").join(loaded_rows, "feed", "left")
            .select("feed", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("files_accepted", "files_rejected", "rows_loaded")]))


def load_deliveries(files: DataFrame, target: str) -> DataFrame:
    """Load delivered files into all-text raw tables under ``target``; return the load summary.

    Writes ``target/parsed`` (every record, so that files are split only once),
    ``target/raw/<feed>`` (declared columns plus file and record position), ``target/audit`` and ``target/quarantine`` (rejected files with
    their reason and content). ``target`` must be a new folder: a load never
    appends to an earlier one, so loading the same files twice gives the same
    tables. The summary is computed from what was written.
    """
    spark = files.sparkSession
    parsed = materialize(parse_deliveries(files), os.path.join(target, "parsed"))
    audit = file_audit_of(files, parsed)
    audit.write.mode("errorifexists").parquet(os.path.join(target, "audit"))
    audit_back = spark.read.parquet(os.path.join(target, "audit"))
    (files.join(audit_back.where(~F.col("accepted")).select("file_name", "reason"), "file_name")
     .write.mode("errorifexists").parquet(os.path.join(target, "quarantine")))
    counts = None
    for feed in FEEDS:
        path = os.path.join(target, "raw", feed)
        feed_records(parsed, feed).write.mode("errorifexists").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(feed).alias("feed"), "rows_loaded")
        counts = part if counts is None else counts.unionByName(part)
    return load_summary_of(audit_back, counts)


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files under ``folder`` in the form of delivered files, one a row.

    A file belongs to the feed that its own folder is named after, or else it is itself:
    ``online_orders/july.csv`` or ``online_orders.csv``. Its modification time counts as
    the delivery. A record may span lines, so a file is read whole, by one task, and must
    stay under 2 GB; a large feed comes as many files.
    """
    path = F.col("path")
    parent = F.element_at(F.split(path, "/"), -2)
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv").load(folder)
            .select(path.alias("file_name"),
                    F.when(parent.isin(FEEDS), parent).otherwise(F.regexp_extract(path, r"([^/]*)\.csv$", 1)).alias("feed"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
                    F.col("content").cast("string").alias("content")))


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file: accepted or rejected with the reason, records, earlier twin.

    Stored on first use, with the content of rejected files beside it, until the files change.
    """
    target = lasting_dir(spark, "file_audit", data_dir, table_path(data_dir, "feed_files"))
    files = read_feed_files(spark, data_dir)

    def rejected() -> DataFrame:
        verdicts = parse_deliveries(files).where("record_no = 0 and reason is not null")
        return files.join(verdicts.select("file_name", "reason"), "file_name")

    return stored_table(spark, target, "audit", quarantine=rejected,
                        audit=lambda: file_audit_of(files, parse_deliveries(files)))


def load_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into raw tables that replace the last load; files and rows per feed."""
    target, run_id = lasting_dir(spark, "feed_load", data_dir), uuid.uuid4().hex
    summary = load_deliveries(read_feed_files(spark, data_dir), run_folder(target, run_id))
    publish(spark, target, run_id)
    return summary


def delivered_records(files: DataFrame, feed: str) -> DataFrame:
    """Data records of the accepted files of ``feed``; other feeds' files are not parsed."""
    return feed_records(parse_deliveries(files.where(F.col("feed") == feed)), feed)


def _parsed_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return delivered_records(read_feed_files(spark, data_dir), feed).drop("delivered_at")


def parse_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of accepted order files as text, with file and record position."""
    return _parsed_feed(spark, data_dir, "online_orders")


def parse_scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of accepted scan files as text, with file and record position."""
    return _parsed_feed(spark, data_dir, "pos_transactions")


def parse_member_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of accepted loyalty files as text, with file and record position."""
    return _parsed_feed(spark, data_dir, "loyalty_members")
