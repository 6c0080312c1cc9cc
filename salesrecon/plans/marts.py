"""The sales mart: pickup match, deduplicated sales table and customer dimension.

An order placed online and collected in a store is recorded twice: once by the
web shop and once by the store till under another ID, 0 to 48 hours later. The
match pairs each pickup order with its scan by a one-to-one mutual nearest
rule, and the sales table keeps the online record of a matched pair.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.functions.casts import sale_amount, seconds_between
from salesrecon.operators import matching
from salesrecon.operators.matching import Side
from salesrecon.plans import staging
from salesrecon.plans.staging import STAGED_CTES

MATCH_KEYS = ["customer_email", "sku", "quantity", "unit_price"]
ORDER_SIDE = Side("order_id", "order_ts")
SCAN_SIDE = Side("txn_id", "txn_ts")
PICKUP_WINDOW = timedelta(hours=48)
SALES_COLUMNS = ["sale_id", "customer_email", "sku", "quantity", "unit_price",
                 "sale_amount", "sale_ts", "source_channel"]


def pickup_orders(orders: DataFrame) -> DataFrame:
    """Orders that may be collected in store: fulfillment type exactly 'pickup'."""
    return orders.where(F.col("fulfillment_type") == "pickup")


def match_candidates_of(orders: DataFrame, scans: DataFrame,
                        window: timedelta = PICKUP_WINDOW) -> DataFrame:
    """Candidate (pickup order, scan) pairs with the match keys, distinct."""
    return matching.candidate_pairs(pickup_orders(orders), scans, MATCH_KEYS,
                                    ORDER_SIDE, SCAN_SIDE, timedelta(0), window)


def candidate_ranks_of(orders: DataFrame, scans: DataFrame,
                       window: timedelta = PICKUP_WINDOW) -> DataFrame:
    ranked = matching.rank_candidates(match_candidates_of(orders, scans, window),
                                      ORDER_SIDE, SCAN_SIDE, MATCH_KEYS)
    return (ranked.withColumnRenamed("rn_per_left", "rn_per_order")
            .withColumnRenamed("rn_per_right", "rn_per_txn"))


def matched_pairs_of(orders: DataFrame, scans: DataFrame,
                     window: timedelta = PICKUP_WINDOW) -> DataFrame:
    """Mutually nearest (order, scan) pairs with both times and the lag in seconds."""
    pairs = matching.mutual_nearest_match(pickup_orders(orders), scans, MATCH_KEYS, ORDER_SIDE, SCAN_SIDE,
                                          timedelta(0), window)
    return pairs.select("order_id", "order_ts", "txn_id", "txn_ts",
                        seconds_between(F.col("order_ts"), F.col("txn_ts")).alias("lag_seconds"))


def matched_ids_of(orders: DataFrame, scans: DataFrame,
                   window: timedelta = PICKUP_WINDOW) -> DataFrame:
    """Distinct IDs of scans that repeat a pickup order."""
    return matched_pairs_of(orders, scans, window).select("txn_id").distinct()


def online_sales(orders: DataFrame, *more: str) -> DataFrame:
    """Every staged order as a sale: shipped, pickup or other, repeats kept; ``more`` columns follow."""
    return orders.select(F.col("order_id").alias("sale_id"), "customer_email", "sku", "quantity",
                         "unit_price", sale_amount(F.col("quantity"), F.col("unit_price")).alias("sale_amount"),
                         F.col("order_ts").alias("sale_ts"), F.lit("online").alias("source_channel"), *more)


def all_pos_sales(scans: DataFrame, *more: str) -> DataFrame:
    """Every staged scan as a sale, before match removal; ``more`` columns follow."""
    return scans.select(F.col("txn_id").alias("sale_id"), "customer_email", "sku", "quantity",
                       "unit_price", sale_amount(F.col("quantity"), F.col("unit_price")).alias("sale_amount"),
                       F.col("txn_ts").alias("sale_ts"), F.lit("pos").alias("source_channel"), *more)


def pos_sales(scans: DataFrame, matched_ids: DataFrame) -> DataFrame:
    """Staged scans that do not repeat a pickup order, as sales."""
    return all_pos_sales(matching.drop_matched(scans, matched_ids, "txn_id"))


def sales_of(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """The deduplicated sales table from staged orders and scans: a bag union."""
    return online_sales(orders).unionByName(pos_sales(scans, matched_ids_of(orders, scans)))


def union_sales_of(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Both feeds projected as sales with no match removal."""
    return online_sales(orders).unionByName(all_pos_sales(scans))


def customers_of(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Every buyer of ``sales`` with loyalty details of members holding that exact email."""
    buyers = sales.select("customer_email").distinct()
    joined = buyers.join(members, buyers["customer_email"] == members["email"], "left")
    return joined.select(buyers["customer_email"], "member_id", "full_name", "signup_date",
                         "loyalty_tier")


def _staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (staging.stage_online_orders(spark, data_dir),
            staging.stage_pos_transactions(spark, data_dir))


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate (pickup order, scan) pair: equal keys, scanned 0 to 48 hours after."""
    return match_candidates_of(*_staged(spark, data_dir)).select(
        "order_id", "order_ts", "txn_id", "txn_ts")


def candidate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate pair with its rank among its order's scans and its scan's orders."""
    return candidate_ranks_of(*_staged(spark, data_dir)).select(
        "order_id", "order_ts", "txn_id", "txn_ts", "rn_per_order", "rn_per_txn")


def pos_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched (order, scan) pairs with both times and the lag."""
    return matched_pairs_of(*_staged(spark, data_dir))


def pos_matched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs of scans that record a pickup order a second time."""
    return matched_ids_of(*_staged(spark, data_dir))


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """All online orders plus the scans that do not repeat a pickup order."""
    return sales_of(*_staged(spark, data_dir))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer in the sales table, with loyalty details when a member."""
    return customers_of(fct_sales(spark, data_dir), staging.stage_loyalty_members(spark, data_dir))


def _not_null(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


def match_ctes_sql(window_hours: int = 48) -> str:
    """DuckDB CTEs: eligible orders and scans, candidate pairs and their ranks."""
    order_cols = ["order_id", "order_ts", *MATCH_KEYS]
    scan_cols = ["txn_id", "txn_ts", *MATCH_KEYS]
    keys_eq = " AND ".join(f"o.{k} = s.{k}" for k in MATCH_KEYS)
    keys = ", ".join(MATCH_KEYS)
    return f"""
m_orders AS (SELECT DISTINCT {', '.join(order_cols)} FROM stg_online_orders
             WHERE fulfillment_type = 'pickup' AND {_not_null(order_cols)}),
m_scans AS (SELECT DISTINCT {', '.join(scan_cols)} FROM stg_pos_transactions
            WHERE {_not_null(scan_cols)}),
candidates AS (
  SELECT o.order_id, o.order_ts, s.txn_id, s.txn_ts, o.customer_email, o.sku, o.quantity, o.unit_price
  FROM m_orders o JOIN m_scans s ON {keys_eq}
   AND s.txn_ts BETWEEN o.order_ts AND o.order_ts + INTERVAL {window_hours} HOUR),
ranked AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY order_id ORDER BY txn_ts, txn_id, order_ts, {keys}) AS INTEGER) AS rn_per_order,
    CAST(row_number() OVER (PARTITION BY txn_id ORDER BY order_ts DESC, order_id, txn_ts, {keys}) AS INTEGER) AS rn_per_txn
  FROM candidates),
matched_pairs AS (
  SELECT order_id, order_ts, txn_id, txn_ts,
         CAST(floor(epoch_us(txn_ts - order_ts) / 1000000) AS BIGINT) AS lag_seconds
  FROM ranked WHERE rn_per_order = 1 AND rn_per_txn = 1),
int_pos_matched AS (SELECT DISTINCT txn_id FROM matched_pairs)"""


_SALES_SELECT = """
online_part AS (
  SELECT order_id AS sale_id, customer_email, sku, quantity, unit_price,
         CAST(CAST(quantity AS DECIMAL(29,2)) * unit_price AS DECIMAL(29,2)) AS sale_amount,
         order_ts AS sale_ts, 'online' AS source_channel FROM stg_online_orders),
pos_all AS (
  SELECT txn_id AS sale_id, customer_email, sku, quantity, unit_price,
         CAST(CAST(quantity AS DECIMAL(29,2)) * unit_price AS DECIMAL(29,2)) AS sale_amount,
         txn_ts AS sale_ts, 'pos' AS source_channel FROM stg_pos_transactions),
fct_sales AS (
  SELECT * FROM online_part
  UNION ALL
  SELECT * FROM pos_all p WHERE NOT EXISTS (SELECT 1 FROM int_pos_matched m WHERE m.txn_id = p.sale_id)),
union_sales AS (SELECT * FROM online_part UNION ALL SELECT * FROM pos_all),
dim_customers AS (
  SELECT b.customer_email, l.member_id, l.full_name, l.signup_date, l.loyalty_tier
  FROM (SELECT DISTINCT customer_email FROM fct_sales) b
  LEFT JOIN stg_loyalty_members l ON b.customer_email = l.email)"""

# DuckDB CTE chain from the raw feed views to every mart: staged tables,
# candidates, ranks, matched pairs and IDs, sales, plain union and customers.
MART_CTES = f"{STAGED_CTES}, {match_ctes_sql()}, {_SALES_SELECT}"

MATCH_CANDIDATES_SQL = f"WITH {MART_CTES} SELECT order_id, order_ts, txn_id, txn_ts FROM candidates"
CANDIDATE_RANKS_SQL = (f"WITH {MART_CTES} SELECT order_id, order_ts, txn_id, txn_ts, "
                       f"rn_per_order, rn_per_txn FROM ranked")
POS_MATCHED_PAIRS_SQL = f"WITH {MART_CTES} SELECT * FROM matched_pairs"
POS_MATCHED_IDS_SQL = f"WITH {MART_CTES} SELECT * FROM int_pos_matched"
FCT_SALES_SQL = f"WITH {MART_CTES} SELECT * FROM fct_sales"
DIM_CUSTOMERS_SQL = f"WITH {MART_CTES} SELECT * FROM dim_customers"
