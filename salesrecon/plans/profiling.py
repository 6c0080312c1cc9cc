"""Profiles of the raw and staged feeds: sizes, odd codes, repeated IDs, spellings.

These reports explain why the exact-match rules behave as they do on dirty
data: an address in two spellings is two customers, a SKU at two prices
cannot match, an email held by two members multiplies dimension rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.plans import staging
from salesrecon.plans.staging import STAGED_CTES
from salesrecon.sources.tables import FEED_COLUMNS, FEEDS, read_feed


def _count_all(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count")


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each raw feed, repeats and all-NULL rows included; always three rows."""
    parts = [_count_all(read_feed(spark, data_dir, f), f) for f in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


FEED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS table_name, count(*) AS row_count FROM {f}" for f in FEEDS)


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the three feed sizes, pickup orders and their share of all orders."""
    orders = read_feed(spark, data_dir, "online_orders").agg(
        F.count(F.lit(1)).alias("online_orders"),
        F.count_if(F.col("fulfillment_type") == "pickup").alias("pickup_orders"))
    scans = read_feed(spark, data_dir, "pos_transactions").agg(
        F.count(F.lit(1)).alias("pos_transactions"))
    members = read_feed(spark, data_dir, "loyalty_members").agg(
        F.count(F.lit(1)).alias("loyalty_members"))
    return (orders.crossJoin(scans).crossJoin(members)
            .select("online_orders", "pos_transactions", "loyalty_members", "pickup_orders",
                    F.try_divide(F.col("pickup_orders").cast("double"),
                                 F.col("online_orders").cast("double")).alias("pickup_rate_actual")))


FEED_SUMMARY_SQL = """
WITH c AS (
  SELECT (SELECT count(*) FROM online_orders) AS online_orders,
         (SELECT count(*) FROM pos_transactions) AS pos_transactions,
         (SELECT count(*) FROM loyalty_members) AS loyalty_members,
         (SELECT count(*) FROM online_orders WHERE fulfillment_type = 'pickup') AS pickup_orders)
SELECT *, CASE WHEN online_orders = 0 THEN NULL
               ELSE CAST(pickup_orders AS DOUBLE) / online_orders END AS pickup_rate_actual FROM c"""

# Documented code sets of the raw feeds: (table, column, allowed values).
ALLOWED_CODES = [
    ("online_orders", "channel", ["online"]),
    ("online_orders", "fulfillment_type", ["pickup", "shipped"]),
    ("loyalty_members", "loyalty_tier", ["bronze", "silver", "gold"]),
]


def unexpected_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code values outside the documented sets, and NULL counts, per table and column."""
    result = None
    for table, column, allowed in ALLOWED_CODES:
        col = F.col(column)
        part = (read_feed(spark, data_dir, table).select(col.alias("value"))
                .where(col.isNull() | ~col.isin(allowed))
                .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "value", "occurrences"))
        result = part if result is None else result.unionByName(part)
    return result


UNEXPECTED_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for t, c, vals in ALLOWED_CODES)


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs on several raw rows of a feed: rows carrying each and distinct versions among them."""
    result = None
    for feed in FEEDS:
        cols = FEED_COLUMNS[feed]
        part = (read_feed(spark, data_dir, feed).where(F.col(cols[0]).isNotNull())
                .groupBy(F.col(cols[0]).alias("record_id"))
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_distinct(F.struct(*cols)).alias("versions"))
                .where(F.col("row_count") > 1)
                .select(F.lit(feed).alias("feed"), "record_id", "row_count", "versions"))
        result = part if result is None else result.unionByName(part)
    return result


REPEATED_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, {FEED_COLUMNS[f][0]} AS record_id, count(*) AS row_count, "
    f"count(DISTINCT struct_pack({', '.join(FEED_COLUMNS[f])})) AS versions FROM {f} "
    f"WHERE {FEED_COLUMNS[f][0]} IS NOT NULL GROUP BY {FEED_COLUMNS[f][0]} HAVING count(*) > 1"
    for f in FEEDS)

# Raw email columns of the three feeds.
EMAIL_COLUMNS = [("online_orders", "customer_email"), ("pos_transactions", "cust_email"),
                 ("loyalty_members", "email")]
EDGE_SPACE = r"^\s+|\s+$"


def email_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses seen in several spellings that differ only in case or edge spaces."""
    values = None
    for table, column in EMAIL_COLUMNS:
        part = read_feed(spark, data_dir, table).select(F.col(column).alias("raw"))
        values = part if values is None else values.unionByName(part)
    normalized = F.lower(F.regexp_replace(F.col("raw"), EDGE_SPACE, ""))
    return (values.where(F.col("raw").isNotNull()).withColumn("normalized_email", normalized)
            .where(F.col("normalized_email") != "")
            .groupBy("normalized_email")
            .agg(F.count_distinct("raw").alias("spellings"), F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("spellings") > 1))


EMAIL_VARIANT_REPORT_SQL = f"""
WITH v AS ({' UNION ALL '.join(f'SELECT {c} AS raw FROM {t}' for t, c in EMAIL_COLUMNS)}),
n AS (SELECT raw, lower(regexp_replace(raw, '{EDGE_SPACE}', '', 'g')) AS normalized_email
      FROM v WHERE raw IS NOT NULL)
SELECT normalized_email, count(DISTINCT raw) AS spellings, count(*) AS occurrences
FROM n WHERE normalized_email <> '' GROUP BY normalized_email HAVING count(DISTINCT raw) > 1"""


def sku_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs sold at more than one unit price across the online and store feeds."""
    cols = ["sku", "unit_price"]
    rows = (staging.stage_online_orders(spark, data_dir).select(*cols)
            .unionByName(staging.stage_pos_transactions(spark, data_dir).select(*cols))
            .where(F.col("sku").isNotNull() & F.col("unit_price").isNotNull()))
    return (rows.groupBy("sku")
            .agg(F.count_distinct("unit_price").alias("prices"), F.min("unit_price").alias("min_price"),
                 F.max("unit_price").alias("max_price"), F.count(F.lit(1)).alias("row_count"))
            .where(F.col("prices") > 1))


SKU_PRICE_CONFLICTS_SQL = f"""
WITH {STAGED_CTES},
r AS (SELECT sku, unit_price FROM stg_online_orders UNION ALL SELECT sku, unit_price FROM stg_pos_transactions)
SELECT sku, count(DISTINCT unit_price) AS prices, min(unit_price) AS min_price, max(unit_price) AS max_price,
       count(*) AS row_count
FROM r WHERE sku IS NOT NULL AND unit_price IS NOT NULL GROUP BY sku HAVING count(DISTINCT unit_price) > 1"""


def loyalty_email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged member emails held by more than one member ID."""
    members = staging.stage_loyalty_members(spark, data_dir)
    return (members.where(F.col("email").isNotNull() & F.col("member_id").isNotNull())
            .groupBy("email")
            .agg(F.count_distinct("member_id").alias("members"),
                 F.min("member_id").alias("min_member_id"), F.max("member_id").alias("max_member_id"))
            .where(F.col("members") > 1))


LOYALTY_EMAIL_COLLISIONS_SQL = f"""
WITH {STAGED_CTES}
SELECT email, count(DISTINCT member_id) AS members, min(member_id) AS min_member_id,
       max(member_id) AS max_member_id
FROM stg_loyalty_members WHERE email IS NOT NULL AND member_id IS NOT NULL
GROUP BY email HAVING count(DISTINCT member_id) > 1"""
