"""Keeping the marts current as CSV deliveries arrive.

The raw tables are the first delivery; accepted files follow in delivery
order (delivered_at, then file_name). For each feed and non-NULL ID only the
version from the latest delivery survives: within a file the last record
wins, within the raw tables the greatest row (column texts compared in order,
NULL lowest). Rows with a NULL ID have no identity to replace and all survive.
Survivors are staged, matched and built exactly as the full sales table is.

``merge_deliveries`` computes the surviving versions in one aggregation.
``run_sales_merge`` applies the same rule in batches of delivery days against a
stored state, recording processed files in a ledger so that a stopped run
resumes where it stopped and a processed file is never applied twice.
"""

from __future__ import annotations

import os
import re
import uuid
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesrecon.functions.casts import parse_timestamp
from salesrecon.operators import quality
from salesrecon.operators.conform import ColumnSpec, conform
from salesrecon.plans import checks, marts, staging
from salesrecon.session import lasting_dir, materialize, run_dir
from salesrecon.sources import deliveries
from salesrecon.sources.published import publish, run_folder
from salesrecon.sources.tables import FEED_COLUMNS, read_feed, table_path


def keyed_versions(raw: DataFrame | None, records: DataFrame | None, feed: str) -> DataFrame:
    """Raw rows and file records of one feed with a delivery-order key per row.

    The key ends with the row itself, so the greatest key is all that is left of an ID.
    """
    cols = FEED_COLUMNS[feed]
    parts = []
    if raw is not None:
        parts.append(raw.select(*cols, F.struct(F.lit(0).alias("src"),
                                                F.lit(None).cast("timestamp_ntz").alias("at"),
                                                F.lit(None).cast("string").alias("file"),
                                                F.lit(None).cast("bigint").alias("rec"),
                                                F.struct(*cols).alias("row")).alias("_key"),
                                F.lit(None).cast("timestamp_ntz").alias("_delivered_at")))
    if records is not None:
        parts.append(records.select(*cols, F.struct(F.lit(1).alias("src"),
                                                    F.col("delivered_at").alias("at"),
                                                    F.col("file_name").alias("file"),
                                                    F.col("record_no").alias("rec"),
                                                    F.struct(*cols).alias("row")).alias("_key"),
                                    F.col("delivered_at").alias("_delivered_at")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# What orders the versions of an ID: its delivery, and its place there.
VERSION_TYPE = "struct<src:int,at:timestamp_ntz,file:string,rec:bigint>"


def _version() -> F.Column:
    return F.struct("_key.src", "_key.at", "_key.file", "_key.rec").cast(VERSION_TYPE).alias("_version")


def _latest_keyed(raw: DataFrame | None, records: DataFrame | None, feed: str) -> DataFrame:
    """The surviving row per ID with its version, plus every NULL-ID row."""
    cols = FEED_COLUMNS[feed]
    versions = keyed_versions(raw, records, feed)
    keyed = (versions.where(F.col(cols[0]).isNotNull()).groupBy(cols[0])
             .agg(F.max("_key").alias("_key")).select("_key.row.*", _version()))
    return keyed.unionByName(versions.where(F.col(cols[0]).isNull()).select(*cols, _version()))


# Up to this many repeated IDs are sent to the rows; with more, the rows are grouped by ID.
REPEATED_IDS = 1_000_000


def _latest_raw(raw: DataFrame, feed: str, folder: str) -> DataFrame:
    """``_latest_keyed`` of a raw table, which repeats few IDs: rows of all others stay where they are.

    ``folder`` takes the repeated IDs.
    """
    id_col = FEED_COLUMNS[feed][0]
    repeated = materialize(raw.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count("*").alias("n"))
                           .where("n > 1").select(id_col), folder)
    if repeated.count() > REPEATED_IDS:
        return _latest_keyed(raw, None, feed)
    repeated = F.broadcast(repeated)
    single = keyed_versions(raw.join(repeated, id_col, "left_anti"), None, feed)
    return single.select(*FEED_COLUMNS[feed], _version()).unionByName(
        _latest_keyed(raw.join(repeated, id_col, "left_semi"), None, feed))


def latest_versions(raw: DataFrame | None, records: DataFrame | None, feed: str) -> DataFrame:
    """The surviving raw text row per ID of one feed, plus every NULL-ID row."""
    return _latest_keyed(raw, records, feed).select(*FEED_COLUMNS[feed])


def merged_feed_of(raw: DataFrame, feed_files: DataFrame, feed: str) -> DataFrame:
    """Surviving raw rows of ``feed`` after ``raw`` and every accepted file of that feed."""
    return latest_versions(raw, deliveries.delivered_records(feed_files, feed), feed)


def merge_deliveries(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Surviving raw rows of ``feed`` after the raw table and every accepted delivery."""
    return merged_feed_of(read_feed(spark, data_dir, feed), deliveries.read_feed_files(spark, data_dir), feed)


def merged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table over the surviving order and scan versions."""
    orders = staging.stage_orders(merge_deliveries(spark, data_dir, "online_orders"))
    scans = staging.stage_scans(merge_deliveries(spark, data_dir, "pos_transactions"))
    return marts.sales_of(orders, scans)


def _installed_members(raw: DataFrame | None, records: DataFrame | None) -> DataFrame:
    """What each delivery installs: one row per member and delivery, and every NULL-ID row.

    ``src``, ``at`` and ``file`` order the deliveries: the raw table first, then files.
    """
    cols = FEED_COLUMNS["loyalty_members"]
    versions = keyed_versions(raw, records, "loyalty_members").select(
        *cols, "_key", "_key.src", "_key.at", "_key.file")
    named = (versions.where(F.col("member_id").isNotNull()).groupBy("member_id", "src", "at", "file")
             .agg(F.max("_key").alias("_key")).select("_key.row.*", "src", "at", "file"))
    return named.unionByName(versions.where(F.col("member_id").isNull()).drop("_key"))


def apply_member_files(raw: DataFrame, feed_files: DataFrame, target: str) -> DataFrame:
    """Apply member files not applied yet to the store under ``target``; all stored versions.

    The store only grows: ``versions/<attempt>`` holds the rows that one call's files
    install, and the ledger names the files once those rows are written. Files in the
    ledger are neither parsed nor applied again, and rows of a stopped call are never read.
    """
    spark, ledger_path = raw.sparkSession, os.path.join(target, "ledger")
    files = feed_files.where(F.col("feed") == "loyalty_members")
    ledger = _read_ledger(spark, ledger_path)
    if ledger is not None:
        files = files.join(ledger.where("file_name is not null").select("file_name"), "file_name", "left_anti")
    if ledger is None or not files.isEmpty():
        attempt = uuid.uuid4().hex
        installed = _installed_members(raw if ledger is None else None,
                                       deliveries.delivered_records(files, "loyalty_members"))
        materialize(installed, os.path.join(target, "versions", attempt))
        names = files.select("file_name")
        if ledger is None:
            names = names.unionByName(spark.createDataFrame([(None,)], "file_name string"))
        _commit(ledger_path, names, 0, attempt)
        ledger = spark.read.parquet(ledger_path)
    attempts = [r["attempt"] for r in ledger.select("attempt").distinct().collect()]
    return spark.read.parquet(*[os.path.join(target, "versions", a) for a in sorted(attempts)])


def current_members(versions: DataFrame) -> DataFrame:
    """Each member's row of the latest delivery, and every NULL-ID row, as raw text."""
    cols = FEED_COLUMNS["loyalty_members"]
    latest = (versions.where(F.col("member_id").isNotNull()).groupBy("member_id")
              .agg(F.max_by(F.struct(*cols), F.struct("src", "at", "file")).alias("_v")).select("_v.*"))
    return latest.unionByName(versions.where(F.col("member_id").isNull()).select(*cols))


def _member_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    target = lasting_dir(spark, "member_versions", data_dir, table_path(data_dir, "loyalty_members"))
    return apply_member_files(read_feed(spark, data_dir, "loyalty_members"),
                              deliveries.read_feed_files(spark, data_dir), target)


def loyalty_member_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table kept current by weekly files, upserted on member_id and staged."""
    return staging.stage_members(current_members(_member_versions(spark, data_dir)))


def refresh_customers(sales: DataFrame, members: DataFrame, target: str) -> DataFrame:
    """Build the customer dimension, check it, then publish it under ``target`` in place of the last.

    Guest buyers and shared addresses can fail the checks, so failures don't hold the
    dimension back; they are stored beside it for its readers.
    """
    spark, run_id = sales.sparkSession, uuid.uuid4().hex
    run = run_folder(target, run_id)
    customers = materialize(marts.customers_of(sales, members), os.path.join(run, "dim_customers"))
    own = [c for c in checks.CONSTRAINTS if c[0] == "dim_customers"]
    materialize(checks.run_checks({"dim_customers": customers}, own), os.path.join(run, "checks"))
    publish(spark, target, run_id)
    return customers


def dim_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension after all deliveries, from the stored merged sales and members."""
    return refresh_customers(incremental_sales_merge(spark, data_dir), loyalty_member_upsert(spark, data_dir),
                             lasting_dir(spark, "customers_current", data_dir))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    diff = quality.diff_rows(before, after)
    return diff.select(F.when(F.col("side") == "missing", "added").otherwise("removed").alias("change"),
                       *marts.SALES_COLUMNS)


def sales_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the deliveries added to or removed from the sales table, from the stored merge."""
    return changed_rows(marts.fct_sales(spark, data_dir), incremental_sales_merge(spark, data_dir))


def loyalty_tier_history_of(raw: DataFrame, records: DataFrame) -> DataFrame:
    """Tier validity intervals per member from the raw table and file records."""
    return tier_intervals(_installed_members(raw, records))


def tier_intervals(versions: DataFrame) -> DataFrame:
    """Tier validity intervals per member from one version per delivery.

    Versions are ordered by delivery; an interval opens where the tier text differs
    from the previous version's, NULL equal to NULL, and closes where the next opens.
    """
    order = Window.partitionBy("member_id").orderBy("src", "at", "file")
    starts = (versions.where(F.col("member_id").isNotNull())
              .withColumn("_prev", F.lag(F.struct("loyalty_tier")).over(order))
              .where(F.col("_prev").isNull()
                     | ~F.col("_prev.loyalty_tier").eqNullSafe(F.col("loyalty_tier"))))
    return (starts.withColumn("valid_to", F.lead("at").over(order))
            .withColumn("_is_last", F.lead("src").over(order).isNull())
            .select("member_id", "loyalty_tier", F.col("at").alias("valid_from"), "valid_to",
                    F.col("_is_last").alias("is_current")))


def loyalty_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier history per member as validity intervals, from the stored versions of each delivery."""
    return tier_intervals(_member_versions(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and scan records per feed by days between event date and delivery date."""
    files = deliveries.read_feed_files(spark, data_dir)
    parts = []
    for feed, column in (("online_orders", "order_timestamp"), ("pos_transactions", "txn_datetime")):
        ts, _ = parse_timestamp(F.col(column))
        rows = deliveries.delivered_records(files, feed).select(
            F.lit(feed).alias("feed"), ts.alias("event_ts"), "delivered_at")
        parts.append(rows.where(F.col("event_ts").isNotNull()))
    lateness = F.datediff(F.to_date("delivered_at"), F.to_date("event_ts")).alias("lateness_days")
    return (parts[0].unionByName(parts[1]).groupBy("feed", lateness)
            .agg(F.count(F.lit(1)).alias("records")))


SALES_MERGE_FEEDS = ("online_orders", "pos_transactions")
# Typed column holding the event time of each merged feed.
EVENT_TIME = {"online_orders": marts.ORDER_SIDE.ts, "pos_transactions": marts.SCAN_SIDE.ts}
SALES_TABLE = "fct_sales"
# The manifest's name for the parsed records of each batch.
RECORDS = "records"
# A batch's files, or the delivery days that it took back out.
LEDGER_SCHEMA = "batch_no int, attempt string, file_name string, retracted date"
# Stands for the time before any delivery, when there are only the raw tables.
RAW_DAY = date(1000, 1, 1)
# Day key of rows whose event time is missing or not a timestamp.
NO_DAY = "none"
# Calendar days a pickup window spans: a sale on day X depends only on orders
# and scans dated within this many days of X (its order lies at most one
# window before it, and that order's candidate scans at most one window after).
MATCH_REACH_DAYS = -(-marts.PICKUP_WINDOW // timedelta(days=1))


def _day_key(ts) -> F.Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd"), F.lit(NO_DAY))


def _typed_versions(rows: DataFrame, feed: str) -> DataFrame:
    """Surviving raw versions as the state keeps them: typed once, for every later batch.

    Versions that don't cast are kept too, without ``_casts``: they replace earlier ones all the same.
    """
    specs = [*staging.SPECS[feed], ColumnSpec("_version", "_version")]
    return conform(rows, specs, FEED_COLUMNS[feed]).select(
        *[s.name for s in specs], F.col("failed_column").isNull().alias("_casts"),
        _day_key(F.col(EVENT_TIME[feed])).alias("_day"))


_TYPES = {"text": T.StringType(), "lower": T.StringType(), "timestamp": T.TimestampNTZType(),
          "int": T.IntegerType(), "decimal": T.DecimalType(18, 2)}


def _state_schema(feed: str) -> T.StructType:
    version = (T.StructType().add("src", T.IntegerType()).add("at", T.TimestampNTZType())
               .add("file", T.StringType()).add("rec", T.LongType()))
    typed = T.StructType([T.StructField(s.name, _TYPES[s.kind]) for s in staging.SPECS[feed]])
    return typed.add("_version", version).add("_casts", T.BooleanType()).add("_day", T.StringType())


def _sales_of_state(orders: DataFrame, scans: DataFrame, days: set[str] | None = None) -> DataFrame:
    """The sales of the stored versions, by day; only those on ``days`` if given.

    The state lies by day already and so do its online sales. Only scans are gathered again.
    """
    orders, scans = orders.where("_casts"), scans.where("_casts")
    online = marts.online_sales(orders)
    tills = marts.pos_sales(scans.drop("_version", "_casts", "_day"), marts.matched_ids_of(orders, scans))
    online, tills = (sales.withColumn("_day", _day_key(F.col("sale_ts"))) for sales in (online, tills))
    if days is not None:
        online, tills = (sales.where(F.col("_day").isin(sorted(days))) for sales in (online, tills))
    return online.unionByName(_gathered(tills))


def _reaches(spark: SparkSession, days: set[str], near: int, far: int) -> tuple[set[str], set[str]]:
    """Day keys within ``near`` and within ``far`` calendar days of ``days``, from one small job.

    The no-day key stands alone: rows without an event time match nothing.
    """
    if not days:
        return set(), set()
    keys = spark.createDataFrame([(d,) for d in sorted(days)], "_day string")
    day = F.to_date("_day")
    spread = (keys.where(F.col("_day") != NO_DAY)
              .select(F.explode(F.sequence(F.lit(-far), F.lit(far))).alias("offset"), day.alias("d"))
              .select(_day_key(F.date_add("d", F.col("offset"))).alias("_day"),
                      F.abs("offset").alias("offset"))
              .unionByName(keys.where(F.col("_day") == NO_DAY).select("_day", F.lit(0).alias("offset")))
              .groupBy("_day").agg(F.min("offset").alias("offset")))
    rows = spread.collect()
    return {r["_day"] for r in rows if r["offset"] <= near}, {r["_day"] for r in rows}


class _Manifest:
    """Which attempt's folder holds each (table, day) partition of the merge state.

    Partitions are written once and never changed; a batch writes only the
    days it touches and a new manifest naming the folder of every day. The
    manifest is metadata: one row per table and calendar day, not per record.
    """

    def __init__(self, parts: dict[tuple[str, str], str]):
        self.parts = parts

    def days(self, table: str) -> set[str]:
        return {d for t, d in self.parts if t == table}

    def read(self, spark: SparkSession, table: str, schema: T.StructType,
             days: set[str] | None = None) -> DataFrame:
        paths = sorted(p for (t, d), p in self.parts.items() if t == table and (days is None or d in days))
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)

    def replace(self, table: str, days: set[str], written: dict[str, str]) -> "_Manifest":
        kept = {k: p for k, p in self.parts.items() if not (k[0] == table and k[1] in days)}
        kept.update({(table, d): p for d, p in written.items()})
        return _Manifest(kept)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(t, d, p) for (t, d), p in sorted(self.parts.items())]
        (spark.createDataFrame(rows, "table_name string, day string, path string")
         .coalesce(1).write.mode("errorifexists").parquet(path))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "_Manifest":
        return _Manifest({(r["table_name"], r["day"]): r["path"] for r in spark.read.parquet(path).collect()})


def _gathered(df: DataFrame) -> DataFrame:
    """``df`` with its rows gathered by day, so that a day gets a few files of even size, not one from every task."""
    return df.hint("rebalance", F.col("_day"))


def _write_days(df: DataFrame, folder: str) -> dict[str, str]:
    """Write ``df`` partitioned by its day key under ``folder``; the folder of each day written.

    The written days are read off the file listing, so no job rereads the data.
    Day keys are ISO dates or the no-day key, which need no escaping in paths.
    """
    (df.withColumn("_part", F.col("_day"))
     .write.mode("errorifexists").partitionBy("_part").parquet(folder))
    schema = T.StructType([*df.schema.fields, T.StructField("_part", T.StringType())])
    files = df.sparkSession.read.schema(schema).parquet(folder).inputFiles()
    days = {m.group(1) for m in (re.search(r"/_part=([^/]+)/[^/]+$", f) for f in files) if m}
    return {d: f"{folder}/_part={d}" for d in days}


def _sales_schema(spark: SparkSession) -> T.StructType:
    empty = {f: spark.createDataFrame([], _state_schema(f)) for f in SALES_MERGE_FEEDS}
    return _sales_of_state(empty["online_orders"], empty["pos_transactions"]).schema


def _first_batch(spark: SparkSession, raw: dict[str, DataFrame], target: str, attempt: str) -> _Manifest:
    """Batch 0: the surviving raw versions and the sales table built from them, stored by day."""
    manifest = _Manifest({})
    for feed in SALES_MERGE_FEEDS:
        latest = _latest_raw(raw[feed], feed, os.path.join(target, "repeated", attempt, feed))
        written = _write_days(_gathered(_typed_versions(latest, feed)), os.path.join(target, "state", attempt, feed))
        manifest = manifest.replace(feed, set(), written)
    state = {f: manifest.read(spark, f, _state_schema(f)) for f in SALES_MERGE_FEEDS}
    sales = _sales_of_state(state["online_orders"], state["pos_transactions"])
    return manifest.replace(SALES_TABLE, set(), _write_days(sales, os.path.join(target, "sales", attempt)))


def _next_batch(spark: SparkSession, manifest: _Manifest, records: dict[str, DataFrame],
                target: str, attempt: str, late: bool) -> _Manifest:
    """Apply one delivery's records: later versions replace stored ones with the same ID.

    A delivery that is ``late``, applied after one of the same day or a later one, may
    hold versions older than the stored ones, by delivery time, file name and record
    number; those are left out.

    Only the days holding a replaced or a new version are rewritten; every other
    partition is carried over from the previous manifest.
    """
    changed: set[str] = set()
    for feed in SALES_MERGE_FEEDS:
        id_col = FEED_COLUMNS[feed][0]
        schema = _state_schema(feed)
        newest = _typed_versions(_latest_keyed(None, records[feed], feed), feed)
        if late:
            stored = manifest.read(spark, feed, schema).select(
                F.col(id_col).alias("_id"), F.col("_version").alias("_stored"))
            newest = newest.join(stored, (F.col(id_col) == F.col("_id"))
                                 & (F.col("_stored") > F.col("_version")), "left_anti")
        ids = newest.where(F.col(id_col).isNotNull()).select(id_col)
        replaced = manifest.read(spark, feed, schema).select(id_col, "_day").join(ids, id_col, "left_semi")
        days = {r["_day"] for r in newest.select("_day").unionByName(replaced.select("_day"))
                .distinct().collect()}
        if not days:
            continue
        touched = manifest.read(spark, feed, schema, days)
        kept = touched.where(F.col(id_col).isNotNull()).join(ids, id_col, "left_anti").select(*schema.names)
        rows = kept.unionByName(touched.where(F.col(id_col).isNull())).unionByName(newest)
        manifest = manifest.replace(feed, days, _write_days(_gathered(rows), os.path.join(target, "state", attempt, feed)))
        changed |= days
    return _refresh_sales(spark, manifest, changed, target, attempt)


def _refresh_sales(spark: SparkSession, manifest: _Manifest, changed: set[str], target: str,
                   attempt: str) -> _Manifest:
    """Rebuild the sales days within one pickup window of the ``changed`` days of the feeds.

    They depend on the orders and scans within two windows; every other partition stays.
    """
    affected, context = _reaches(spark, changed, MATCH_REACH_DAYS, 2 * MATCH_REACH_DAYS)
    if not affected:
        return manifest
    state = {f: manifest.read(spark, f, _state_schema(f), context) for f in SALES_MERGE_FEEDS}
    sales = _sales_of_state(state["online_orders"], state["pos_transactions"], affected)
    return manifest.replace(SALES_TABLE, affected, _write_days(sales, os.path.join(target, "sales", attempt)))


def run_sales_merge(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Merge the delivered order and scan files of ``data_dir`` under ``target``."""
    raw = {f: read_feed(spark, data_dir, f) for f in SALES_MERGE_FEEDS}
    return merge_sales_deliveries(raw, deliveries.read_feed_files(spark, data_dir), target)


def delivery_day() -> F.Column:
    """The day a file arrived; files without a time come first, as their versions do."""
    return F.coalesce(F.to_date("delivered_at"), F.lit(RAW_DAY))


def merge_sales_deliveries(raw: dict[str, DataFrame], feed_files: DataFrame, target: str,
                           days_per_batch: int = 7) -> DataFrame:
    """Merge delivered order and scan files, in delivery order, into the sales table under ``target``.

    A run that follows each delivery has one day to apply. One that has days to catch up
    with applies up to ``days_per_batch`` of them at a time: within a batch the latest
    version of each ID wins, so the result is the same and fewer partitions are rewritten.

    Layout: ``records/<attempt>`` holds the batch's parsed records,
    ``state/<attempt>/<feed>`` and ``sales/<attempt>`` the day partitions an
    attempt wrote, ``manifest/<attempt>`` names the folder of
    every day of the state and the sales table after that batch, and
    ``ledger`` has one row per processed file with its batch and attempt.
    A batch's ledger rows are appended only after its partitions and manifest
    are written, so the ledger is the commit point: a rerun after a stop
    resumes from the last committed batch, picks up files delivered since, and
    never applies a recorded file again; folders of an uncommitted attempt are
    never read. Batch 0 is the raw tables alone. Each batch parses only its
    own files. Files of a delivery day that was retracted stay out, also those that
    turn up later. Returns the latest committed sales table.
    """
    spark = feed_files.sparkSession
    ledger_path = os.path.join(target, "ledger")
    sales_files = feed_files.where(F.col("feed").isin(*SALES_MERGE_FEEDS))
    ledger = _read_ledger(spark, ledger_path)
    if ledger is None:
        attempt = uuid.uuid4().hex
        _first_batch(spark, raw, target, attempt).save(spark, os.path.join(target, "manifest", attempt))
        _commit(ledger_path, spark.createDataFrame([(None,)], "file_name string"), 0, attempt)
        ledger = _read_ledger(spark, ledger_path)
    batch_no, manifest = _last_batch(spark, target, ledger)
    done = ledger.where(F.col("file_name").isNotNull()).select("file_name")
    pending = (sales_files.where(~delivery_day().isin(_retracted_days(ledger)))
               .join(done, "file_name", "left_anti"))
    days = [r["day"] for r in pending.select(delivery_day().alias("day")).distinct().orderBy("day").collect()]
    applied = sales_files.join(done, "file_name", "left_semi").agg(F.max(delivery_day())).first()[0]
    for start in range(0, len(days), days_per_batch):
        first, final = days[start], days[min(start + days_per_batch, len(days)) - 1]
        batch = pending.where(delivery_day().between(F.lit(first), F.lit(final)))
        batch_no += 1
        manifest = _apply(manifest, deliveries.parse_deliveries(batch).where(F.col("record_no") > 0),
                          batch.select("file_name"), batch_no, target, late=applied is not None and first <= applied)
    return manifest.read(spark, SALES_TABLE, _sales_schema(spark)).drop("_day")


def _apply(manifest: _Manifest, parsed: DataFrame, names: DataFrame, batch_no: int, target: str,
           late: bool) -> _Manifest:
    """Merge the ``parsed`` records of the files ``names`` as one batch and enter it in the ledger."""
    spark, attempt = parsed.sparkSession, uuid.uuid4().hex
    # The batch's files are parsed once; every step of the batch reads the stored records.
    folder = os.path.join(target, "records", attempt)
    parsed = materialize(parsed, folder)
    records = {f: deliveries.feed_records(parsed, f) for f in SALES_MERGE_FEEDS}
    manifest = _next_batch(spark, manifest, records, target, attempt, late).replace(RECORDS, set(), {attempt: folder})
    manifest.save(spark, os.path.join(target, "manifest", attempt))
    _commit(os.path.join(target, "ledger"), names, batch_no, attempt)
    return manifest


def merge_late_records(parsed: DataFrame, target: str) -> DataFrame:
    """Merge ``parsed`` records under ``target``, each at its file's place in delivery order; the sales table."""
    spark = parsed.sparkSession
    batch_no, manifest = _last_batch(spark, target, _read_ledger(spark, os.path.join(target, "ledger")))
    manifest = _apply(manifest, parsed, parsed.select("file_name").distinct(), batch_no + 1, target, late=True)
    return manifest.read(spark, SALES_TABLE, _sales_schema(spark)).drop("_day")


def _read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _commit(ledger_path: str, entries: DataFrame, batch_no: int, attempt: str) -> None:
    """Append the batch's files or retracted days to the ledger: the batch counts as done from here on."""
    (entries.select(F.lit(batch_no).alias("batch_no"), F.lit(attempt).alias("attempt"), *entries.columns)
     .coalesce(1).write.mode("append").parquet(ledger_path))


def _last_batch(spark: SparkSession, target: str, ledger: DataFrame) -> tuple[int, _Manifest]:
    """The number of the batch committed last, and where its partitions lie."""
    last = ledger.orderBy(F.desc("batch_no")).first()
    return last["batch_no"], _Manifest.load(spark, os.path.join(target, "manifest", last["attempt"]))


def _retracted_days(ledger: DataFrame) -> list[date]:
    return [r["retracted"] for r in ledger.where("retracted is not null").select("retracted").distinct().collect()]


def merge_dir(spark: SparkSession, job: str, data_dir: str, *inputs: str) -> str:
    """Where ``job`` keeps its merge until the raw tables, ``inputs`` or the staging rules change."""
    names = (*SALES_MERGE_FEEDS, *inputs)
    return lasting_dir(spark, f"{job}-{staging.RULES_VERSION}", data_dir, *[table_path(data_dir, n) for n in names])


def incremental_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after merging every delivery day by upsert on ID, resumably."""
    return run_sales_merge(spark, data_dir, merge_dir(spark, "sales_merge", data_dir))


def _delivered_on(at: Column, days: list[date]) -> Column:
    """Is the delivery time ``at`` on one of ``days``? As ranges, which reach the Parquet scan."""
    found = F.lit(False)
    for day in days:
        # A file without a delivery time counts to ``RAW_DAY`` and is on no other day.
        found |= at.isNull() if day == RAW_DAY else (
            at.isNotNull() & (at >= F.lit(day)) & (at < F.lit(day + timedelta(days=1))))
    return found


def _without_days(spark: SparkSession, manifest: _Manifest, raw: dict[str, DataFrame], fresh: list[date],
                  out: list[date], target: str, attempt: str) -> _Manifest:
    """Take the versions delivered on the ``fresh`` days out and bring back those they replaced.

    What comes back is the latest version of each such ID among the raw tables and the
    stored records of days not in ``out``. Only days that lose or regain a row are rewritten.
    """
    changed: set[str] = set()
    for feed in SALES_MERGE_FEEDS:
        id_col, schema = FEED_COLUMNS[feed][0], _state_schema(feed)
        bad = (F.col("_version.src") == 1) & _delivered_on(F.col("_version.at"), fresh)
        taken = manifest.read(spark, feed, schema).where(bad).select(id_col, "_day")
        parsed = spark.read.parquet(*[manifest.parts[RECORDS, batch] for batch in sorted(manifest.days(RECORDS))])
        records = deliveries.feed_records(parsed, feed).where(~delivery_day().isin(out))
        back = _latest_keyed(raw[feed].join(taken, id_col, "left_semi"), records.join(taken, id_col, "left_semi"), feed)
        back = materialize(_typed_versions(back, feed), os.path.join(target, "restored", attempt, feed))
        days = {r["_day"] for r in taken.select("_day").union(back.select("_day")).distinct().collect()}
        if days:
            rows = manifest.read(spark, feed, schema, days).where(~bad).unionByName(back)
            manifest = manifest.replace(feed, days, _write_days(_gathered(rows), os.path.join(target, "state", attempt, feed)))
            changed |= days
    return _refresh_sales(spark, manifest, changed, target, attempt)


def retract_days(raw: dict[str, DataFrame], feed_files: DataFrame, target: str, *days: date) -> DataFrame:
    """Take delivery ``days`` back out of the merge under ``target``, as if their files had never arrived.

    A retraction is a batch like any other: it rewrites only the days it touches and counts
    once the ledger names it. Every later merge under ``target`` reads the same ledger, so it
    doesn't bring the files back. A day retracted before changes nothing. Returns the sales table.
    """
    spark, ledger_path = feed_files.sparkSession, os.path.join(target, "ledger")
    # Nobody reads the states in between, so all days up to now are one batch.
    sales = merge_sales_deliveries(raw, feed_files, target, days_per_batch=366)
    ledger = _read_ledger(spark, ledger_path)
    before = _retracted_days(ledger)
    fresh = sorted(set(days) - set(before))
    if not fresh:
        return sales
    batch_no, manifest = _last_batch(spark, target, ledger)
    attempt = uuid.uuid4().hex
    if manifest.days(RECORDS):
        manifest = _without_days(spark, manifest, raw, fresh, [*before, *fresh], target, attempt)
    manifest.save(spark, os.path.join(target, "manifest", attempt))
    _commit(ledger_path, spark.createDataFrame([(d,) for d in fresh], "retracted date"), batch_no + 1, attempt)
    return manifest.read(spark, SALES_TABLE, _sales_schema(spark)).drop("_day")


def branch_merge(spark: SparkSession, source: str, target: str) -> None:
    """Start a merge under ``target`` from the last batch under ``source``, unless it has begun.

    Stored partitions never change, so both merges share them and only the ledger and the
    manifest are copied. What is retracted or merged in one doesn't show in the other.
    """
    if _read_ledger(spark, os.path.join(target, "ledger")) is None:
        ledger = _read_ledger(spark, os.path.join(source, "ledger"))
        last = ledger.orderBy(F.desc("batch_no")).first()
        _last_batch(spark, source, ledger)[1].save(spark, os.path.join(target, "manifest", last["attempt"]))
        ledger.coalesce(1).write.mode("errorifexists").parquet(os.path.join(target, "ledger"))


def merge_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Sales rows to remove from the merge under ``before`` and to add to it, to get the one under ``after``.

    A stored partition never changes, so days that both merges read from the same folder are
    equal, and only the others are compared.
    """
    old, new = (_last_batch(spark, target, _read_ledger(spark, os.path.join(target, "ledger")))[1]
                for target in (before, after))
    days = {day for table, day in dict(old.parts.items() ^ new.parts.items()) if table == SALES_TABLE}
    schema = _sales_schema(spark)
    return changed_rows(old.read(spark, SALES_TABLE, schema, days), new.read(spark, SALES_TABLE, schema, days))


RETRACTED_DAY = date(2026, 7, 15)


def retract_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows that change when the files of one bad delivery day are taken back out.

    The day leaves a branch of the merge, so the merged table that other jobs read keeps it
    until someone retracts it there.
    """
    merge, branch = (merge_dir(spark, job, data_dir) for job in ("sales_merge", "sales_retraction"))
    run_sales_merge(spark, data_dir, merge)
    branch_merge(spark, merge, branch)
    raw = {f: read_feed(spark, data_dir, f) for f in SALES_MERGE_FEEDS}
    retract_days(raw, deliveries.read_feed_files(spark, data_dir), branch, RETRACTED_DAY)
    return merge_changes(spark, merge, branch)
