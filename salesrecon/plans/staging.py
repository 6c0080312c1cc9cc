"""Staging layer: the three raw feeds typed to line up with each other.

Orders and scans are renamed to one vocabulary (customer_email, sku, quantity,
unit_price) so that the match and the sales table can compare them. Emails are
lower-cased but never trimmed. A row whose time, quantity, price or signup date
does not cast is quarantined rather than stopping the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.functions import casts
from salesrecon.operators.conform import ColumnSpec, accepted, conform, rejected
from salesrecon.session import lasting_dir
from salesrecon.sources.published import stored_table
from salesrecon.sources.tables import FEED_COLUMNS, read_feed, table_path

ORDER_SPECS = [
    ColumnSpec("order_id", "order_id"),
    ColumnSpec("customer_email", "customer_email", "lower"),
    ColumnSpec("order_ts", "order_timestamp", "timestamp"),
    ColumnSpec("sku", "item_sku"),
    ColumnSpec("quantity", "quantity", "int"),
    ColumnSpec("unit_price", "unit_price", "decimal"),
    ColumnSpec("fulfillment_type", "fulfillment_type"),
]

SCAN_SPECS = [
    ColumnSpec("txn_id", "txn_id"),
    ColumnSpec("customer_email", "cust_email", "lower"),
    ColumnSpec("txn_ts", "txn_datetime", "timestamp"),
    ColumnSpec("sku", "product_code"),
    ColumnSpec("quantity", "qty", "int"),
    ColumnSpec("unit_price", "price_each", "decimal"),
    ColumnSpec("store_id", "store_id"),
]

MEMBER_SPECS = [
    ColumnSpec("member_id", "member_id"),
    ColumnSpec("email", "email", "lower"),
    ColumnSpec("full_name", "full_name"),
    ColumnSpec("signup_date", "signup_date", "date"),
    ColumnSpec("loyalty_tier", "loyalty_tier"),
]

SPECS = {
    "online_orders": ORDER_SPECS,
    "pos_transactions": SCAN_SPECS,
    "loyalty_members": MEMBER_SPECS,
}

STAGED_NAMES = {
    "online_orders": "stg_online_orders",
    "pos_transactions": "stg_pos_transactions",
    "loyalty_members": "stg_loyalty_members",
}


def conform_feed(raw: DataFrame, feed: str) -> DataFrame:
    return conform(raw, SPECS[feed], FEED_COLUMNS[feed])


def stage(raw: DataFrame, feed: str, *more: str) -> DataFrame:
    """Typed rows of a raw feed that cast, one out per row in, repeats kept; ``more`` columns follow."""
    specs = [*SPECS[feed], *(ColumnSpec(c, c) for c in more)]
    return accepted(conform(raw, specs, FEED_COLUMNS[feed]), specs)


def quarantine(raw: DataFrame, feed: str) -> DataFrame:
    """Rows of a raw feed that staging sets aside, with the first failing column."""
    return rejected(conform_feed(raw, feed), feed)


def stage_orders(raw: DataFrame) -> DataFrame:
    return stage(raw, "online_orders")


def stage_scans(raw: DataFrame) -> DataFrame:
    return stage(raw, "pos_transactions")


def stage_members(raw: DataFrame) -> DataFrame:
    return stage(raw, "loyalty_members")


# Part of the stored layer's folder name. Raise it when a staging rule changes, so that
# tables typed by the old rule are left aside.
RULES_VERSION = 2


def _stored(spark: SparkSession, data_dir: str, feed: str, name: str) -> DataFrame:
    """The typed rows of a feed or its ``quarantine``, stored together on first use.

    They are kept until the feed's files change.
    """
    staged = STAGED_NAMES[feed]
    target = lasting_dir(spark, f"{staged}-{RULES_VERSION}", data_dir, table_path(data_dir, feed))
    raw = read_feed(spark, data_dir, feed)
    return stored_table(spark, target, name, **{staged: lambda: stage(raw, feed),
                                                "quarantine": lambda: quarantine(raw, feed)})


def staged_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The typed rows of a feed.

    Every mart and report starts from these stored rows, so the feed's text is typed once,
    not once per branch of every plan. The session also finds the table as a view under its
    staging name.
    """
    table = _stored(spark, data_dir, feed, STAGED_NAMES[feed])
    table.createOrReplaceTempView(STAGED_NAMES[feed])
    return table


def stage_online_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed web orders: order_id, customer_email, order_ts, sku, quantity, unit_price, fulfillment_type."""
    return staged_feed(spark, data_dir, "online_orders")


def stage_pos_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed till scans: txn_id, customer_email, txn_ts, sku, quantity, unit_price, store_id."""
    return staged_feed(spark, data_dir, "pos_transactions")


def stage_loyalty_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed members: member_id, email, full_name, signup_date, loyalty_tier."""
    return staged_feed(spark, data_dir, "loyalty_members")


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that staging set aside, from the tables stored beside the staged ones."""
    parts = [_stored(spark, data_dir, feed, "quarantine") for feed in SPECS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows and distinct bad values per feed and column, with their share of the feed."""
    rejects = (staging_quarantine(spark, data_dir)
               .groupBy("feed", "failed_column")
               .agg(F.count(F.lit(1)).alias("rejected_rows"),
                    F.count_distinct("raw_value").alias("distinct_values")))
    sizes = None
    for feed in SPECS:
        part = read_feed(spark, data_dir, feed).agg(F.count(F.lit(1)).alias("feed_rows"))
        part = part.select(F.lit(feed).alias("feed"), "feed_rows")
        sizes = part if sizes is None else sizes.unionByName(part)
    return (rejects.join(F.broadcast(sizes), "feed")
            .select("feed", "failed_column", "rejected_rows", "distinct_values",
                    (F.col("rejected_rows") / F.col("feed_rows")).cast("double").alias("share")))


def _duck_parse(kind: str, column: str) -> str:
    """DuckDB expression with the same cast rule as the Spark staging column."""
    if kind == "timestamp":
        pat = casts.TIMESTAMP_PATTERN
        return (f"CASE WHEN regexp_extract({column}, '{pat}', 1) <> '' THEN "
                f"try_cast(regexp_extract({column}, '{pat}', 1) || ' ' || "
                f"regexp_extract({column}, '{pat}', 2) AS TIMESTAMP) END")
    if kind == "int":
        pat = casts.INTEGER_PATTERN
        return (f"CASE WHEN regexp_extract({column}, '{pat}', 1) <> '' THEN "
                f"try_cast(regexp_extract({column}, '{pat}', 1) AS INTEGER) END")
    if kind == "decimal":
        pat = casts.DECIMAL_PATTERN
        return (f"CASE WHEN regexp_extract({column}, '{pat}', 1) <> '' AND NOT "
                f"regexp_matches(regexp_extract({column}, '{pat}', 1), '{casts.EXTRA_DIGITS_PATTERN}') "
                f"THEN try_cast(regexp_extract({column}, '{pat}', 1) AS DECIMAL(18,2)) END")
    if kind == "date":
        pat = casts.DATE_PATTERN
        return (f"CASE WHEN regexp_extract({column}, '{pat}', 1) <> '' THEN "
                f"try_cast(regexp_extract({column}, '{pat}', 1) AS DATE) END")
    if kind == "lower":
        return f"lower({column})"
    return column


def _duck_typed_sql(feed: str) -> str:
    cols = [f"{_duck_parse(s.kind, s.source)} AS {s.name}" for s in SPECS[feed]]
    fails = [s for s in SPECS[feed] if s.kind in _DUCK_CASTS]
    fails.sort(key=lambda s: FEED_COLUMNS[feed].index(s.source))
    when = " ".join(f"WHEN {s.source} IS NOT NULL AND ({_duck_parse(s.kind, s.source)}) IS NULL "
                    f"THEN '{s.source}'" for s in fails)
    raw_when = " ".join(f"WHEN {s.source} IS NOT NULL AND ({_duck_parse(s.kind, s.source)}) IS NULL "
                        f"THEN {s.source}" for s in fails)
    return (f"SELECT {', '.join(cols)}, CASE {when} END AS failed_column, "
            f"CASE {raw_when} END AS raw_value, {FEED_COLUMNS[feed][0]} AS record_id FROM {feed}")


_DUCK_CASTS = {"timestamp", "int", "decimal", "date"}


def _duck_staged_sql(feed: str) -> str:
    names = ", ".join(s.name for s in SPECS[feed])
    return f"SELECT {names} FROM ({_duck_typed_sql(feed)}) WHERE failed_column IS NULL"


# DuckDB reference SQL for the three staged tables and the quarantine, over
# views named after the raw feeds. The staged queries are also the CTEs the
# mart reference queries start from.
STAGE_ONLINE_ORDERS_SQL = _duck_staged_sql("online_orders")
STAGE_POS_TRANSACTIONS_SQL = _duck_staged_sql("pos_transactions")
STAGE_LOYALTY_MEMBERS_SQL = _duck_staged_sql("loyalty_members")
STAGING_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, record_id, failed_column, raw_value "
    f"FROM ({_duck_typed_sql(feed)}) WHERE failed_column IS NOT NULL" for feed in SPECS)
STAGED_CTES = (f"stg_online_orders AS ({STAGE_ONLINE_ORDERS_SQL}), "
               f"stg_pos_transactions AS ({STAGE_POS_TRANSACTIONS_SQL}), "
               f"stg_loyalty_members AS ({STAGE_LOYALTY_MEMBERS_SQL})")
QUARANTINE_SUMMARY_SQL = f"""
WITH q AS ({STAGING_QUARANTINE_SQL}),
sizes AS (
  SELECT 'online_orders' AS feed, count(*) AS n FROM online_orders
  UNION ALL SELECT 'pos_transactions', count(*) FROM pos_transactions
  UNION ALL SELECT 'loyalty_members', count(*) FROM loyalty_members)
SELECT q.feed, failed_column, count(*) AS rejected_rows,
       count(DISTINCT raw_value) AS distinct_values,
       CAST(count(*) AS DOUBLE) / any_value(sizes.n) AS share
FROM q JOIN sizes ON q.feed = sizes.feed
GROUP BY q.feed, failed_column
"""
