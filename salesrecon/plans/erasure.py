"""Requests to be forgotten: people's addresses and names leave every layer, their sales stay.

The address is a match key, so without it a pickup order and its scan could not be paired
again. The pairs are therefore found before the erasure, and only the IDs of the repeated
scans are kept with the erased tables. No pseudonym, digest or list of the addresses is
stored, so nothing leads back to them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.functions.casts import email_address
from salesrecon.operators.matching import drop_matched
from salesrecon.operators.sampling import hex_int, seeded_hash
from salesrecon.plans import marts, staging
from salesrecon.plans.marts import MART_CTES
from salesrecon.session import lasting_dir, materialize
from salesrecon.sources.published import publish, run_folder
from salesrecon.sources.tables import FEEDS, read_feed

EMAIL_COLUMN = {"online_orders": "customer_email", "pos_transactions": "cust_email", "loyalty_members": "email"}
REQUEST_SEED = 42
REQUEST_SHARE = 0.05


def erase_addresses(raw: DataFrame, feed: str, addresses: DataFrame) -> DataFrame:
    """A raw feed without the given addresses in any spelling; ``erased`` marks the rows that had one.

    Members lose their name with their address.
    """
    email = EMAIL_COLUMN[feed]
    gone = addresses.select(F.col("address").alias("_address"), F.lit(True).alias("_gone"))
    marked = (raw.join(gone, email_address(F.col(email)) == F.col("_address"), "left")
              .withColumn("erased", F.coalesce("_gone", F.lit(False))))
    personal = {email, "full_name"}
    return marked.select(*[F.when(~F.col("erased"), F.col(c)).alias(c) if c in personal else c for c in raw.columns],
                         "erased")


def erase_people(raw: dict[str, DataFrame], requested: Column, target: str) -> DataFrame:
    """Erase the members for whom ``requested`` holds; write every layer anew under ``target``.

    ``requested`` is a condition on the raw member rows. Returns the sales table, with
    ``erased`` for the rows whose address was removed.
    """
    members = raw["loyalty_members"]
    addresses = (members.where(requested).select(email_address(F.col("email")).alias("address"))
                 .where("address is not null").distinct())
    repeated = materialize(marts.matched_ids_of(staging.stage_orders(raw["online_orders"]),
                                                staging.stage_scans(raw["pos_transactions"])),
                           os.path.join(target, "pos_matched_ids"))
    # A member who asked may have no address at all; the name goes all the same.
    named = members.withColumn("full_name", F.when(~F.coalesce(requested, F.lit(False)), F.col("full_name")))
    staged = {}
    for feed in FEEDS:
        source = named if feed == "loyalty_members" else raw[feed]
        erased = materialize(erase_addresses(source, feed, addresses), os.path.join(target, "raw", feed))
        staged[feed] = materialize(staging.stage(erased, feed, "erased"),
                                   os.path.join(target, staging.STAGED_NAMES[feed]))
        materialize(staging.quarantine(erased, feed), os.path.join(target, "quarantine", feed))
    scans = drop_matched(staged["pos_transactions"], repeated, "txn_id")
    sales = materialize(marts.online_sales(staged["online_orders"], "erased")
                        .unionByName(marts.all_pos_sales(scans, "erased")), os.path.join(target, "fct_sales"))
    materialize(marts.customers_of(sales, staged["loyalty_members"]), os.path.join(target, "dim_customers"))
    return sales


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after a seeded twentieth of the members asked to be forgotten.

    All erased layers are published in one step, in place of the last erasure's.
    """
    target, run_id = lasting_dir(spark, "erased_customers", data_dir), uuid.uuid4().hex
    requested = hex_int(seeded_hash(REQUEST_SEED, F.col("member_id")), 1, 8) / 2**32 < REQUEST_SHARE
    sales = erase_people({f: read_feed(spark, data_dir, f) for f in FEEDS}, requested, run_folder(target, run_id))
    publish(spark, target, run_id)
    return sales


ERASE_CUSTOMERS_SQL = f"""
WITH {MART_CTES},
gone AS (SELECT DISTINCT lower(trim(email)) AS address FROM loyalty_members
         WHERE CAST(('0x' || substr(md5('{REQUEST_SEED}:' || member_id), 1, 8)) AS UBIGINT) / 4294967296.0 < {REQUEST_SHARE}
           AND trim(email) <> ''),
marked AS (SELECT *, coalesce(lower(trim(customer_email)) IN (SELECT address FROM gone), false) AS erased FROM fct_sales)
SELECT sale_id, CASE WHEN NOT erased THEN customer_email END AS customer_email, sku, quantity, unit_price,
       sale_amount, sale_ts, source_channel, erased
FROM marked"""
