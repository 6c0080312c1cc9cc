"""How each delivery day changed the sales table.

Replaying the deliveries one by one would build the sales table once per day. Instead
every row carries its *life*: the delivery day on which it enters its feed and the one on
which it leaves. A candidate pair lives while both its rows do, a pair is matched while it
is the best of its order and of its scan, and a scan is a sale while it lives unmatched. So
the changes of all days come out of one plan whose work follows the rows, not the days.

Two rules say what a delivery does to a feed. Merged feeds keep one version per ID, the
one delivered last. Appended feeds keep every record. The raw tables are in place before the
first delivery.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrecon.operators import matching
from salesrecon.plans import marts, staging
from salesrecon.plans.ingest import RAW_DAY, SALES_MERGE_FEEDS, delivery_day, keyed_versions
from salesrecon.session import lasting_dir, materialize, run_dir
from salesrecon.sources import deliveries
from salesrecon.sources.published import stored_table
from salesrecon.sources.tables import FEED_COLUMNS, read_feed, table_path

# The end of a life that no delivery has ended yet.
OPEN_END = date(9999, 12, 31)

PAIR = [marts.ORDER_SIDE.id, marts.ORDER_SIDE.ts, marts.SCAN_SIDE.id, marts.SCAN_SIDE.ts, *marts.MATCH_KEYS]


def appended_lives(raw: DataFrame, records: DataFrame, feed: str) -> DataFrame:
    """Raw text rows with ``_from`` and ``_to`` where every delivered record is kept."""
    cols = FEED_COLUMNS[feed]
    rows = raw.select(*cols, F.lit(RAW_DAY).alias("_from")).unionByName(
        records.select(*cols, delivery_day().alias("_from")))
    return rows.withColumn("_to", F.lit(OPEN_END))


def merged_lives(raw: DataFrame, records: DataFrame, feed: str) -> DataFrame:
    """Raw text rows with ``_from`` and ``_to`` where the latest delivery of an ID wins.

    ``replaces`` marks versions that took the place of another one. An ID sent again
    unchanged goes on living as it was. Rows with a NULL ID replace nothing and all stay.
    """
    cols = FEED_COLUMNS[feed]
    versions = keyed_versions(raw, records, feed).withColumn(
        "_from", F.coalesce(F.to_date("_delivered_at"), F.lit(RAW_DAY)))
    by_day = Window.partitionBy("_id").orderBy("_from")
    row = F.col("_row")
    named = (versions.where(F.col(cols[0]).isNotNull()).groupBy(F.col(cols[0]).alias("_id"), "_from")
             .agg(F.max("_key").getField("row").alias("_row"))
             .withColumn("_last", F.lag("_row").over(by_day))
             .where(F.col("_last").isNull() | ~row.eqNullSafe(F.col("_last")))
             .withColumn("_to", F.coalesce(F.lead("_from").over(by_day), F.lit(OPEN_END)))
             .select("_row.*", "_from", "_to", F.col("_last").isNotNull().alias("replaces")))
    return named.unionByName(versions.where(F.col(cols[0]).isNull()).select(
        *cols, "_from", F.lit(OPEN_END).alias("_to"), F.lit(False).alias("replaces")))


def _candidates(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Candidate pairs with the time during which both their rows live."""
    sides = []
    for rows, side in ((marts.pickup_orders(orders), marts.ORDER_SIDE), (scans, marts.SCAN_SIDE)):
        needed = [side.id, side.ts, *marts.MATCH_KEYS]
        sides.append(matching.eligible(rows, needed).select(
            *needed, F.col("_from").alias(f"{side.id}_from"), F.col("_to").alias(f"{side.id}_to")))
    pairs = matching.band_join(*sides, marts.MATCH_KEYS, marts.ORDER_SIDE.ts, marts.SCAN_SIDE.ts,
                               upper=marts.PICKUP_WINDOW)
    return (pairs.select(*PAIR, F.greatest("order_id_from", "txn_id_from").alias("_from"),
                         F.least("order_id_to", "txn_id_to").alias("_to"))
            .where("_from < _to").distinct())


def _while_best(pairs: DataFrame, id_col: str, preference: list[Column]) -> DataFrame:
    """When each pair is the one its ``id_col`` prefers among those alive.

    The preferred pair can change only on days when a pair of that ID comes or goes.
    """
    turns = (pairs.select(id_col, F.col("_from").alias("_at"))
             .union(pairs.select(id_col, "_to")).where(F.col("_at") < F.lit(OPEN_END)).distinct()
             .withColumn("_next", F.coalesce(F.lead("_at").over(Window.partitionBy(id_col).orderBy("_at")),
                                             F.lit(OPEN_END))))
    place = F.row_number().over(Window.partitionBy(id_col, "_at").orderBy(*preference))
    return (pairs.join(turns, id_col).where("_from <= _at and _at < _to")
            .withColumn("_place", place).where("_place = 1")
            .select(*PAIR, F.col("_at").alias("_from"), F.col("_next").alias("_to")))


def matched_lives(pairs: DataFrame) -> DataFrame:
    """``txn_id, m_from, m_to``: when each scan ID stands for a pickup order; spells don't overlap."""
    of_order, of_scan = matching.preferences(marts.ORDER_SIDE, marts.SCAN_SIDE, marts.MATCH_KEYS)
    mine = _while_best(pairs, marts.ORDER_SIDE.id, of_order)
    theirs = _while_best(pairs, marts.SCAN_SIDE.id, of_scan).withColumnsRenamed({"_from": "s_from", "_to": "s_to"})
    return (mine.join(theirs, PAIR)
            .select("txn_id", F.greatest("_from", "s_from").alias("m_from"), F.least("_to", "s_to").alias("m_to"))
            .where("m_from < m_to"))


def _steps(rows: DataFrame, start: Column, end: Column, sign: int) -> DataFrame:
    """Each sale's copies gained at ``start`` and lost at ``end``, or the reverse for ``sign`` -1."""
    step = F.explode(F.array(F.struct(start.alias("day"), F.lit(sign).alias("n")),
                             F.struct(end.alias("day"), F.lit(-sign).alias("n"))))
    return rows.select(*marts.SALES_COLUMNS, step.alias("_step")).select(
        *marts.SALES_COLUMNS, F.col("_step.day").alias("delivery_date"), F.col("_step.n").alias("n"))


def sales_changes(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """What each delivery day changed: sales rows with ``delivery_date`` and ``copies`` gained or lost.

    ``orders`` and ``scans`` are raw text rows with their lives. The rows of the first
    table, before any delivery, stand under ``RAW_DAY``. Added up to a day, the copies are
    the sales table after that day's delivery.
    """
    orders = staging.stage(orders, "online_orders", "_from", "_to")
    scans = staging.stage(scans, "pos_transactions", "_from", "_to")
    pairs = materialize(_candidates(orders, scans), f"{run_dir(orders.sparkSession, 'sales_history')}/pairs")
    online, tills = marts.online_sales(orders, "_from", "_to"), marts.all_pos_sales(scans, "_from", "_to")
    matched = (tills.join(matched_lives(pairs), F.col("sale_id") == F.col("txn_id"))
               .where("m_from < _to and _from < m_to"))
    steps = (_steps(online.unionByName(tills), F.col("_from"), F.col("_to"), 1)
             .unionByName(_steps(matched, F.greatest("_from", "m_from"), F.least("_to", "m_to"), -1)))
    return (steps.where(F.col("delivery_date") < F.lit(OPEN_END))
            .groupBy(*marts.SALES_COLUMNS, "delivery_date").agg(F.sum("n").alias("copies")).where("copies <> 0"))


def change_rows(changes: DataFrame) -> DataFrame:
    """One row per sale that a delivery day added or removed, repeats as often as they count."""
    copies = F.explode(F.sequence(F.lit(1), F.abs("copies")))
    return (changes.where(F.col("delivery_date") > F.lit(RAW_DAY))
            .select(F.col("delivery_date").alias("batch_date"),
                    F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"),
                    *marts.SALES_COLUMNS, copies.alias("_copy")).drop("_copy"))


def restated_days_of(changes: DataFrame) -> DataFrame:
    """Sale days that already had rows and that a delivery changed, before and after it."""
    amount = F.col("sale_amount")
    daily = (changes.groupBy(F.to_date("sale_ts").alias("sale_date"), "delivery_date")
             .agg(F.sum("copies").alias("rows"), F.sum(amount * F.col("copies")).alias("revenue"),
                  F.sum(F.when(amount.isNotNull(), F.col("copies"))).alias("priced")))
    until = Window.partitionBy("sale_date").orderBy("delivery_date")
    totals = daily.select("sale_date", "delivery_date", F.sum("rows").over(until).alias("rows_after"),
                          F.when(F.sum("priced").over(until) > 0, F.sum("revenue").over(until))
                          .cast("decimal(38,2)").alias("revenue_after"))
    return (totals.withColumn("rows_before", F.lag("rows_after").over(until))
            .withColumn("revenue_before", F.lag("revenue_after").over(until))
            .where("rows_before > 0")
            .select("delivery_date", "sale_date", "rows_before", "rows_after", "revenue_before", "revenue_after"))


def batch_report_of(parsed: DataFrame, lives: list[DataFrame], changes: DataFrame) -> DataFrame:
    """Per delivery day: accepted files, IDs whose row was replaced, and sales rows afterwards."""
    files = (parsed.where("record_no = 0 and reason is null").groupBy(delivery_day().alias("delivery_date"))
             .agg(F.count("*").alias("files_applied")))
    replaced = lives[0].select("_from", "replaces").unionByName(lives[1].select("_from", "replaces"))
    replaced = (replaced.where("replaces").groupBy(F.col("_from").alias("delivery_date"))
                .agg(F.count("*").alias("rows_replaced")))
    gained = changes.groupBy("delivery_date").agg(F.sum("copies").alias("gained"))
    # One row per delivery day is left here, so a single running total is small.
    until = Window.orderBy("delivery_date")
    return (gained.join(files, "delivery_date", "full").join(replaced, "delivery_date", "left")
            .withColumn("sales_rows", F.coalesce(F.sum("gained").over(until), F.lit(0)))
            .where("files_applied > 0")
            .select("delivery_date", "files_applied",
                    F.coalesce("rows_replaced", F.lit(0)).alias("rows_replaced"), "sales_rows"))


def _merge_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Parsed deliveries, lives per feed and sales changes; stored until the input files change."""
    inputs = [table_path(data_dir, name) for name in (*SALES_MERGE_FEEDS, "feed_files")]
    target = lasting_dir(spark, "merge_history", data_dir, *inputs)

    def stored(name, build):
        return stored_table(spark, os.path.join(target, name), name, **{name: build})

    files = deliveries.read_feed_files(spark, data_dir).where(F.col("feed").isin(*SALES_MERGE_FEEDS))
    parsed = stored("parsed", lambda: deliveries.parse_deliveries(files))
    lives = [stored(feed, lambda: merged_lives(read_feed(spark, data_dir, feed),
                                               deliveries.feed_records(parsed, feed), feed))
             for feed in SALES_MERGE_FEEDS]
    return parsed, lives, stored("changes", lambda: sales_changes(*lives))


def merge_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivery day did to the merged feeds: files, replaced rows, sales rows after it."""
    return batch_report_of(*_merge_history(spark, data_dir))


def restated_sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported sale days that a later delivery changed, with rows and revenue before and after."""
    return restated_days_of(_merge_history(spark, data_dir)[2])
