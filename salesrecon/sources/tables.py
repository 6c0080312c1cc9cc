"""Raw feed tables: declared columns and readers.

The feeds are kept as nullable text exactly as landed; typing is the staging
layer's job. Column lists are fixed, never inferred, and the same lists are
the header contract for delivered CSV files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared columns of each raw feed, in file order.
FEED_COLUMNS: dict[str, list[str]] = {
    "online_orders": ["order_id", "customer_email", "order_timestamp", "item_sku",
                      "quantity", "unit_price", "channel", "fulfillment_type"],
    "pos_transactions": ["txn_id", "cust_email", "txn_datetime", "product_code",
                         "qty", "price_each", "store_id"],
    "loyalty_members": ["member_id", "email", "full_name", "signup_date", "loyalty_tier"],
}

FEEDS = list(FEED_COLUMNS)


def text_schema(feed: str) -> T.StructType:
    """All-text schema of a raw feed."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS[feed]])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Full scan of a named Parquet table under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a raw feed with its declared text columns, in declared order."""
    return read_table(spark, data_dir, feed).select(*FEED_COLUMNS[feed])
