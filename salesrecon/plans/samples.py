"""Seeded samples and synthetic copies drawn from the feeds, for audits and test feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.operators.sampling import inject_copies, sample_exact
from salesrecon.plans import staging
from salesrecon.plans.staging import STAGED_CTES
from salesrecon.sources.tables import FEED_COLUMNS, read_feed

SAMPLE_SEED = 42
SAMPLE_SIZE = 1000
COPY_SEED = 42
COPY_RATE = 0.08
COPY_MAX_LAG_HOURS = 47
COPY_ID_PREFIX = "POS-COPY-"


def sample_members_of(members: DataFrame, k: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    candidates = members.where(F.col("member_id").isNotNull()).distinct()
    return sample_exact(candidates, "member_id", k, seed)


def sample_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of exactly 1000 distinct raw member rows (seed 42)."""
    return sample_members_of(read_feed(spark, data_dir, "loyalty_members"))


_MEMBER_COLS = FEED_COLUMNS["loyalty_members"]
SAMPLE_MEMBERS_SQL = f"""
SELECT {', '.join(_MEMBER_COLS)} FROM (SELECT DISTINCT * FROM loyalty_members WHERE member_id IS NOT NULL)
ORDER BY md5('{SAMPLE_SEED}:' || member_id), member_id,
         {', '.join(f'{c} NULLS FIRST' for c in _MEMBER_COLS[1:])}
LIMIT {SAMPLE_SIZE}"""


def inject_order_copies_of(orders: DataFrame, seed: int = COPY_SEED, rate: float = COPY_RATE) -> DataFrame:
    source = orders.where(F.col("order_id").isNotNull() & F.col("order_ts").isNotNull()).distinct()
    copies = inject_copies(source, "order_id", "order_ts", COPY_ID_PREFIX, seed, rate,
                           COPY_MAX_LAG_HOURS)
    return copies.select(F.col("copy_id").alias("txn_id"), F.col("origin_id").alias("origin_order_id"),
                         "customer_email", F.col("copy_ts").alias("txn_ts"), "sku", "quantity",
                         "unit_price")


def inject_order_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """POS-style copies of about 8% of orders, 1 to 47 hours later, with their origin order."""
    return inject_order_copies_of(staging.stage_online_orders(spark, data_dir))


INJECT_ORDER_COPIES_SQL = f"""
WITH {STAGED_CTES},
src AS (SELECT DISTINCT * FROM stg_online_orders WHERE order_id IS NOT NULL AND order_ts IS NOT NULL),
h AS (SELECT *, md5('{COPY_SEED}:' || order_id) AS h FROM src)
SELECT NULL AS txn_id, order_id AS origin_order_id, customer_email,
       order_ts + to_hours(1 + CAST(('0x' || substr(h, 9, 8))::UBIGINT % {COPY_MAX_LAG_HOURS} AS BIGINT)) AS txn_ts,
       sku, quantity, unit_price
FROM h WHERE CAST(('0x' || substr(h, 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 < {COPY_RATE}"""
