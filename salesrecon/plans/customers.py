"""Who the customers are: one row per person, and the loyalty tier held at each purchase."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.functions.casts import email_address
from salesrecon.operators.components import connected_components
from salesrecon.plans import ingest
from salesrecon.session import lasting_dir, materialize
from salesrecon.sources import deliveries
from salesrecon.sources.published import publish, run_folder
from salesrecon.sources.tables import read_feed


def tier_at_purchase_of(sales: DataFrame, members: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each sale with its buyer's tier at that moment and today.

    The buyer is the member with that exact address, of several the one with the greatest ID.
    A member's few intervals travel as one value, so a sale meets one row, not one per interval.
    """
    history = intervals.groupBy("member_id").agg(
        F.collect_list(F.struct("loyalty_tier", "valid_from", "valid_to")).alias("tiers"))
    buyers = (members.where("member_id is not null and email is not null").groupBy("email")
              .agg(F.max(F.struct("member_id", F.col("loyalty_tier").alias("tier_now"))).alias("member"))
              .select(F.col("email").alias("customer_email"), "member.*").join(history, "member_id", "left"))
    held = F.filter("tiers", lambda t: (t.valid_from.isNull() | (t.valid_from <= F.col("sale_ts")))
                    & (t.valid_to.isNull() | (t.valid_to > F.col("sale_ts"))))
    then = F.when(F.col("sale_ts").isNotNull(), F.get(held, F.lit(0)).loyalty_tier)
    return sales.join(buyers, "customer_email", "left").select(
        "sale_id", "customer_email", "sale_ts", "sale_amount", "member_id", then.alias("tier_then"), "tier_now")


def sales_tier_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged sales with the tier each buyer held then, so that upgrades leave past revenue alone."""
    return tier_at_purchase_of(ingest.incremental_sales_merge(spark, data_dir),
                               ingest.loyalty_member_upsert(spark, data_dir),
                               ingest.loyalty_tier_history(spark, data_dir))


def people_of(buyers: DataFrame, member_records: DataFrame) -> DataFrame:
    """Which person each address and member ID belongs to: ``kind, value, person_id``.

    A member record links its address with its ID, and whatever is linked is one person,
    named by the smallest address. ``buyers`` adds addresses that no member has. IDs that
    never came with an address belong to nobody and are left out.
    """
    records = member_records.select(email_address(F.col("email")).alias("address"), "member_id")
    # The first letter tells addresses from IDs and sorts addresses first.
    links = (records.where("address is not null and member_id <> ''")
             .select(F.concat(F.lit("a"), "address").alias("a"), F.concat(F.lit("m"), "member_id").alias("b")))
    linked = connected_components(links).select(
        F.when(F.col("node").startswith("a"), "address").otherwise("member_id").alias("kind"),
        F.expr("substr(node, 2)").alias("value"), F.expr("substr(component, 2)").alias("person_id"))
    addresses = (buyers.select(email_address(F.col("customer_email")).alias("value"))
                 .union(records.select("address")).where("value is not null").distinct())
    alone = addresses.join(linked.where("kind = 'address'"), "value", "left_anti")
    return linked.unionByName(alone.select(F.lit("address").alias("kind"), "value", F.col("value").alias("person_id")))


def purchases_of_people(people: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per person with how many addresses, IDs and sales they have, and their revenue."""
    # A shared address is summed before the join, so its sales don't meet in one task.
    bought = (sales.groupBy(email_address(F.col("customer_email")).alias("value"))
              .agg(F.count("*").alias("sales"), F.sum("sale_amount").alias("revenue"))
              .withColumn("kind", F.lit("address")))
    return (people.join(bought, ["kind", "value"], "left").groupBy("person_id")
            .agg(F.count_if(F.col("kind") == "address").alias("addresses"),
                 F.count_if(F.col("kind") == "member_id").alias("member_ids"),
                 F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"),
                 F.sum("revenue").cast("decimal(38,2)").alias("revenue")))


def unified_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person, over spelling variants, changed addresses and double sign-ups.

    Published with ``people``, the table of who each address and member ID belongs to.
    """
    target, run_id = lasting_dir(spark, "unified_customers", data_dir), uuid.uuid4().hex
    run = run_folder(target, run_id)
    sales = ingest.incremental_sales_merge(spark, data_dir)
    records = (read_feed(spark, data_dir, "loyalty_members").select("email", "member_id")
               .unionByName(deliveries.parse_member_files(spark, data_dir).select("email", "member_id")))
    people = materialize(people_of(sales, records), os.path.join(run, "people"))
    customers = materialize(purchases_of_people(people, sales), os.path.join(run, "customers"))
    publish(spark, target, run_id)
    return customers
