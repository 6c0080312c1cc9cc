"""Business reports over the deduplicated sales table and the customer dimension.

Every report is a grouped aggregation that Spark combines map-side before the
shuffle, so a very hot group (the shared guest checkout address, a best-selling
SKU) collapses to one partial row per task instead of landing on one reducer.
Where a report needs a per-customer attribute, sales are first reduced to one
row per email and only then joined.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrecon.plans import marts, staging
from salesrecon.plans.marts import MART_CTES
from salesrecon.session import lasting_dir
from salesrecon.sources.published import publish, run_folder


def _revenue(col: str = "sale_amount") -> F.Column:
    return F.sum(col).cast("decimal(38,2)")


def sale_date(ts: str = "sale_ts") -> F.Column:
    return F.to_date(F.col(ts))


def daily_sales_of(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(sale_date().alias("sale_date"), "source_channel")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("bigint").alias("units"),
                 _revenue().alias("revenue")))


def daily_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and revenue per sale date and source channel."""
    return daily_sales_of(marts.fct_sales(spark, data_dir))


DAILY_SALES_BY_CHANNEL_SQL = f"""
WITH {MART_CTES}
SELECT CAST(sale_ts AS DATE) AS sale_date, source_channel, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sale_amount) AS DECIMAL(38,2)) AS revenue
FROM fct_sales GROUP BY 1, 2"""


def revenue_by_sku_of(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("sku")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("bigint").alias("units"),
                 _revenue().alias("revenue"), F.count_distinct("customer_email").alias("buyers")))


def revenue_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units, revenue and distinct buyers per SKU text."""
    return revenue_by_sku_of(marts.fct_sales(spark, data_dir))


REVENUE_BY_SKU_SQL = f"""
WITH {MART_CTES}
SELECT sku, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(sale_amount) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer_email) AS buyers
FROM fct_sales GROUP BY sku"""


def flag_ids(df: DataFrame, ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Add a boolean column: whether the row's ID is among ``ids`` (distinct IDs).

    Rows with a NULL ID skip the join: they can never be flagged, and sending
    them all to one shuffle partition would make it hot.
    """
    marked = ids.select(id_col).withColumn(flag, F.lit(True))
    keyed = (df.where(F.col(id_col).isNotNull()).join(marked, id_col, "left")
             .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
    return keyed.select(*df.columns, flag).unionByName(
        df.where(F.col(id_col).isNull()).withColumn(flag, F.lit(False)))


def store_pickup_report_of(scans: DataFrame, matched_ids: DataFrame) -> DataFrame:
    flagged = flag_ids(scans, matched_ids, "txn_id", "is_matched")
    product = F.col("quantity") * F.col("unit_price")
    return (flagged.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("scans"),
                 F.count_if(F.col("is_matched")).alias("matched_scans"),
                 F.sum(F.when(~F.col("is_matched"), product)).cast("decimal(38,2)")
                 .alias("walk_in_revenue")))


def store_pickup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: scans, scans removed as pickup copies, revenue of the remaining walk-ins."""
    orders = staging.stage_online_orders(spark, data_dir)
    scans = staging.stage_pos_transactions(spark, data_dir)
    return store_pickup_report_of(scans, marts.matched_ids_of(orders, scans))


STORE_PICKUP_REPORT_SQL = f"""
WITH {MART_CTES}
SELECT store_id, count(*) AS scans,
       count(*) FILTER (WHERE txn_id IN (SELECT txn_id FROM int_pos_matched)) AS matched_scans,
       CAST(sum(CASE WHEN txn_id IS NULL OR txn_id NOT IN (SELECT txn_id FROM int_pos_matched)
                     THEN CAST(quantity AS DECIMAL(29,2)) * unit_price END) AS DECIMAL(38,2)) AS walk_in_revenue
FROM stg_pos_transactions GROUP BY store_id"""


def customer_value_of(sales: DataFrame) -> DataFrame:
    channel = F.col("source_channel")
    return (sales.groupBy("customer_email")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count_if(channel == "online").alias("online_sales"),
                 F.count_if(channel == "pos").alias("pos_sales"),
                 _revenue().alias("revenue"),
                 F.min("sale_ts").alias("first_sale_ts"), F.max("sale_ts").alias("last_sale_ts")))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer email: sales by channel, revenue, first and last purchase time."""
    return customer_value_of(marts.fct_sales(spark, data_dir))


CUSTOMER_VALUE_SQL = f"""
WITH {MART_CTES}
SELECT customer_email, count(*) AS sales,
       count(*) FILTER (WHERE source_channel = 'online') AS online_sales,
       count(*) FILTER (WHERE source_channel = 'pos') AS pos_sales,
       CAST(sum(sale_amount) AS DECIMAL(38,2)) AS revenue,
       min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts
FROM fct_sales GROUP BY customer_email"""


def _sales_per_email(sales: DataFrame) -> DataFrame:
    """One row per email: its sale rows and their revenue. Reduces a hot email map-side."""
    return sales.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("sale_amount").alias("amount"))


def tier_revenue_of(sales: DataFrame, members: DataFrame) -> DataFrame:
    tier_of = (members.where(F.col("email").isNotNull())
               .groupBy("email")
               .agg(F.max(F.struct("member_id", "loyalty_tier")).alias("best"))
               .select(F.col("email").alias("customer_email"),
                       F.col("best.loyalty_tier").alias("loyalty_tier")))
    per_email = _sales_per_email(sales).join(tier_of, "customer_email", "left")
    return (per_email.groupBy("loyalty_tier")
            .agg(F.count("customer_email").alias("buyers"),
                 F.sum("n_sales").cast("bigint").alias("sales"),
                 F.sum("amount").cast("decimal(38,2)").alias("revenue")))


def tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, sales and revenue per loyalty tier text; non-members form the NULL tier."""
    return tier_revenue_of(marts.fct_sales(spark, data_dir),
                           staging.stage_loyalty_members(spark, data_dir))


TIER_REVENUE_SQL = f"""
WITH {MART_CTES},
tier_of AS (
  SELECT email, arg_max(loyalty_tier, struct_pack(m := member_id, t := loyalty_tier)) AS loyalty_tier
  FROM (SELECT email, member_id, loyalty_tier FROM stg_loyalty_members WHERE email IS NOT NULL)
  GROUP BY email)
SELECT t.loyalty_tier, count(DISTINCT f.customer_email) AS buyers, count(*) AS sales,
       CAST(sum(f.sale_amount) AS DECIMAL(38,2)) AS revenue
FROM fct_sales f LEFT JOIN tier_of t ON f.customer_email = t.email
GROUP BY t.loyalty_tier"""


def top_customers_of(sales: DataFrame, n: int = 100) -> DataFrame:
    per_email = (sales.where(F.col("customer_email").isNotNull())
                 .groupBy("customer_email")
                 .agg(F.coalesce(F.sum("sale_amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                      F.count(F.lit(1)).alias("sales")))
    top = per_email.orderBy(F.desc("revenue"), F.asc("customer_email")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("customer_email")))
    return top.select(rank.alias("rank_no"), "customer_email", "revenue", "sales")


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customer emails with the highest revenue, ranked."""
    return top_customers_of(marts.fct_sales(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
WITH {MART_CTES},
per_email AS (
  SELECT customer_email, CAST(coalesce(sum(sale_amount), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS sales
  FROM fct_sales WHERE customer_email IS NOT NULL GROUP BY customer_email)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_email) AS INTEGER) AS rank_no,
       customer_email, revenue, sales
FROM per_email ORDER BY revenue DESC, customer_email LIMIT 100"""


def distinct_pickups(orders: DataFrame) -> DataFrame:
    return marts.pickup_orders(orders).distinct()


def duplicate_rate_by_day_of(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    pickups = distinct_pickups(orders).where(F.col("order_ts").isNotNull())
    flagged = flag_ids(pickups, pairs.select("order_id").distinct(), "order_id", "is_matched")
    return (flagged.groupBy(F.to_date("order_ts").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("pickup_orders"),
                 F.count_if("is_matched").alias("matched_orders"))
            .withColumn("match_rate",
                        (F.col("matched_orders") / F.col("pickup_orders")).cast("double")))


def duplicate_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day, the share of distinct pickup orders whose scan was removed."""
    orders = staging.stage_online_orders(spark, data_dir)
    scans = staging.stage_pos_transactions(spark, data_dir)
    return duplicate_rate_by_day_of(orders, marts.matched_pairs_of(orders, scans))


DUPLICATE_RATE_BY_DAY_SQL = f"""
WITH {MART_CTES},
p AS (SELECT DISTINCT * FROM stg_online_orders WHERE fulfillment_type = 'pickup' AND order_ts IS NOT NULL)
SELECT CAST(order_ts AS DATE) AS order_date, count(*) AS pickup_orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM matched_pairs)) AS matched_orders,
       CAST(count(*) FILTER (WHERE order_id IN (SELECT order_id FROM matched_pairs)) AS DOUBLE) / count(*) AS match_rate
FROM p GROUP BY 1"""


def lower_median_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact lower median (the value at position ceil(n/2)) of ``value`` per ``group``.

    Values are first counted per (group, value), map-side, so a busy group
    becomes a histogram of its distinct values; a running count over that
    histogram finds the median without holding a group's rows in one task.
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(value)
    total = Window.partitionBy(group)
    ranked = (hist.withColumn("_upto", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_total", F.sum("_n").over(total)))
    target = F.ceil(F.col("_total") / 2)
    hit = ranked.where((F.col("_upto") >= target) & (F.col("_upto") - F.col("_n") < target))
    return hit.select(group, F.col(value).alias("median"))


def pickup_lag_by_store_of(pairs: DataFrame, scans: DataFrame) -> DataFrame:
    store_of = (scans.where(F.col("txn_id").isNotNull()).groupBy("txn_id")
                .agg(F.min("store_id").alias("store_id")))
    with_store = pairs.join(store_of, "txn_id", "left").select("store_id", "lag_seconds")
    stats = with_store.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("pickups"), F.max("lag_seconds").alias("max_lag_seconds"))
    median = lower_median_by(with_store, "store_id", "lag_seconds")
    return (stats.join(median, stats["store_id"].eqNullSafe(median["store_id"]))
            .select(stats["store_id"], "pickups", F.col("median").alias("median_lag_seconds"),
                    "max_lag_seconds"))


def pickup_lag_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: matched pickups and the lower median and largest order-to-scan lag."""
    orders = staging.stage_online_orders(spark, data_dir)
    scans = staging.stage_pos_transactions(spark, data_dir)
    return pickup_lag_by_store_of(marts.matched_pairs_of(orders, scans), scans)


PICKUP_LAG_BY_STORE_SQL = f"""
WITH {MART_CTES},
store_of AS (SELECT txn_id, min(store_id) AS store_id FROM stg_pos_transactions
             WHERE txn_id IS NOT NULL GROUP BY txn_id),
x AS (SELECT s.store_id, p.lag_seconds FROM matched_pairs p LEFT JOIN store_of s ON p.txn_id = s.txn_id),
r AS (SELECT store_id, lag_seconds,
             row_number() OVER (PARTITION BY store_id ORDER BY lag_seconds) AS rn,
             count(*) OVER (PARTITION BY store_id) AS n FROM x)
SELECT store_id, count(*) AS pickups,
       max(lag_seconds) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_lag_seconds,
       max(lag_seconds) AS max_lag_seconds
FROM r GROUP BY store_id"""


def members_without_sales_of(members: DataFrame, sales: DataFrame) -> DataFrame:
    buyers = sales.select(F.col("customer_email").alias("email")).where(
        F.col("email").isNotNull()).distinct()
    keyed = members.where(F.col("email").isNotNull()).join(buyers, "email", "left_anti")
    return keyed.select(*members.columns).unionByName(members.where(F.col("email").isNull()))


def members_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged members whose email never appears as a buyer."""
    return members_without_sales_of(staging.stage_loyalty_members(spark, data_dir),
                                    marts.fct_sales(spark, data_dir))


MEMBERS_WITHOUT_SALES_SQL = f"""
WITH {MART_CTES}
SELECT * FROM stg_loyalty_members m
WHERE m.email IS NULL OR NOT EXISTS (SELECT 1 FROM fct_sales f WHERE f.customer_email = m.email)"""


def cross_channel_customers_of(sales: DataFrame) -> DataFrame:
    channel = F.col("source_channel")
    per = (sales.where(F.col("customer_email").isNotNull()).groupBy("customer_email")
           .agg(F.count_if(channel == "online").alias("online_sales"),
                F.count_if(channel == "pos").alias("pos_sales"),
                F.sum(F.when(channel == "online", F.col("sale_amount"))).cast("decimal(38,2)")
                .alias("online_revenue"),
                F.sum(F.when(channel == "pos", F.col("sale_amount"))).cast("decimal(38,2)")
                .alias("pos_revenue")))
    return per.where((F.col("online_sales") > 0) & (F.col("pos_sales") > 0))


def cross_channel_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who buy both online and in store after deduplication."""
    return cross_channel_customers_of(marts.fct_sales(spark, data_dir))


CROSS_CHANNEL_CUSTOMERS_SQL = f"""
WITH {MART_CTES}
SELECT customer_email,
       count(*) FILTER (WHERE source_channel = 'online') AS online_sales,
       count(*) FILTER (WHERE source_channel = 'pos') AS pos_sales,
       CAST(sum(sale_amount) FILTER (WHERE source_channel = 'online') AS DECIMAL(38,2)) AS online_revenue,
       CAST(sum(sale_amount) FILTER (WHERE source_channel = 'pos') AS DECIMAL(38,2)) AS pos_revenue
FROM fct_sales WHERE customer_email IS NOT NULL GROUP BY customer_email
HAVING count(*) FILTER (WHERE source_channel = 'online') > 0
   AND count(*) FILTER (WHERE source_channel = 'pos') > 0"""


def removed_revenue_of(union: DataFrame, sales: DataFrame) -> DataFrame:
    u = union.agg(F.count(F.lit(1)).alias("union_rows"), _revenue().alias("union_revenue"))
    s = sales.agg(F.count(F.lit(1)).alias("sales_rows"), _revenue().alias("sales_revenue"))
    return u.crossJoin(s).select(
        "union_rows", "union_revenue", "sales_rows", "sales_revenue",
        (F.col("union_rows") - F.col("sales_rows")).alias("removed_rows"),
        (F.col("union_revenue") - F.col("sales_revenue")).cast("decimal(38,2)").alias("removed_revenue"))


def removed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue the deduplication removes from the plain union of both feeds."""
    orders = staging.stage_online_orders(spark, data_dir)
    scans = staging.stage_pos_transactions(spark, data_dir)
    return removed_revenue_of(marts.union_sales_of(orders, scans), marts.sales_of(orders, scans))


REMOVED_REVENUE_SQL = f"""
WITH {MART_CTES},
u AS (SELECT count(*) AS union_rows, CAST(sum(sale_amount) AS DECIMAL(38,2)) AS union_revenue FROM union_sales),
s AS (SELECT count(*) AS sales_rows, CAST(sum(sale_amount) AS DECIMAL(38,2)) AS sales_revenue FROM fct_sales)
SELECT union_rows, union_revenue, sales_rows, sales_revenue, union_rows - sales_rows AS removed_rows,
       CAST(union_revenue - sales_revenue AS DECIMAL(38,2)) AS removed_revenue FROM u, s"""


def signup_cohort_revenue_of(customers: DataFrame, sales: DataFrame) -> DataFrame:
    cohorts = (customers.where(F.col("member_id").isNotNull())
               .select(F.trunc("signup_date", "month").alias("signup_month"), "loyalty_tier",
                       "customer_email").distinct())
    per_email = _sales_per_email(sales).where(F.col("customer_email").isNotNull())
    joined = cohorts.join(per_email, "customer_email", "left")
    return (joined.groupBy("signup_month", "loyalty_tier")
            .agg(F.count_distinct("customer_email").alias("buyers"),
                 F.coalesce(F.sum("n_sales"), F.lit(0)).cast("bigint").alias("sales"),
                 F.sum("amount").cast("decimal(38,2)").alias("revenue")))


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by signup month and tier: how many bought and what they spent."""
    orders = staging.stage_online_orders(spark, data_dir)
    scans = staging.stage_pos_transactions(spark, data_dir)
    sales = marts.sales_of(orders, scans)
    customers = marts.customers_of(sales, staging.stage_loyalty_members(spark, data_dir))
    return signup_cohort_revenue_of(customers, sales)


SIGNUP_COHORT_REVENUE_SQL = f"""
WITH {MART_CTES},
cohorts AS (SELECT DISTINCT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, loyalty_tier,
                   customer_email FROM dim_customers WHERE member_id IS NOT NULL)
SELECT c.signup_month, c.loyalty_tier, count(DISTINCT c.customer_email) AS buyers,
       count(f.customer_email) AS sales, CAST(sum(f.sale_amount) AS DECIMAL(38,2)) AS revenue
FROM cohorts c LEFT JOIN fct_sales f ON f.customer_email = c.customer_email
GROUP BY 1, 2"""


EARLIEST_COLUMNS = ["sale_id", "customer_email", "sku", "quantity", "unit_price", "sale_amount",
                    "source_channel"]


def earliest_sales_of(sales: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("sale_ts").asc_nulls_last(), F.col("sale_id").asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in EARLIEST_COLUMNS[1:]]]
    return sales.orderBy(*order).limit(n).select(*EARLIEST_COLUMNS)


def earliest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five sales by sale time, NULL times last."""
    return earliest_sales_of(marts.fct_sales(spark, data_dir))


EARLIEST_SALES_SQL = f"""
WITH {MART_CTES}
SELECT {', '.join(EARLIEST_COLUMNS)} FROM fct_sales
ORDER BY sale_ts NULLS LAST, sale_id NULLS LAST, {', '.join(c + ' NULLS LAST' for c in EARLIEST_COLUMNS[1:])}
LIMIT 5"""


def publish_sales_by_date_of(sales: DataFrame, target: str) -> DataFrame:
    """Write the sales table partitioned by sale date to a new folder and report each partition.

    ``target`` must not exist yet: every publication goes to a fresh folder, so
    no earlier partition survives into it, and the report is read back from
    what was written rather than from the plan that wrote it. The rebalance
    hint clusters rows by date for few files per partition, while adaptive
    execution splits a date that holds a large share of all sales.
    """
    (sales.withColumn("sale_date", F.to_date("sale_ts"))
     .hint("rebalance", "sale_date")
     .write.mode("errorifexists").partitionBy("sale_date").parquet(target))
    written = sales.sparkSession.read.parquet(target)
    return (written.groupBy("sale_date")
            .agg(F.count(F.lit(1)).alias("row_count"), _revenue().alias("revenue")))


def publish_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales table partitioned by sale date; rows and revenue per partition."""
    target, run_id = lasting_dir(spark, "sales_by_date", data_dir), uuid.uuid4().hex
    report = publish_sales_by_date_of(marts.fct_sales(spark, data_dir),
                                      os.path.join(run_folder(target, run_id), "fct_sales"))
    publish(spark, target, run_id)
    return report


PUBLISH_SALES_BY_DATE_SQL = f"""
WITH {MART_CTES}
SELECT CAST(sale_ts AS DATE) AS sale_date, count(*) AS row_count,
       CAST(sum(sale_amount) AS DECIMAL(38,2)) AS revenue
FROM fct_sales GROUP BY 1"""
