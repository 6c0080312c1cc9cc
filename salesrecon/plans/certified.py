"""Certified sales: a sales table on which every declared constraint holds.

The plain sales table keeps rows with missing buyers and repeated IDs, because the
feeds have them. Users who join on those columns need a table without: here the
offending feed rows are set aside with the constraint they break, the marts are built
from the rest, checked, and published under fixed names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.plans import checks, staging
from salesrecon.plans.ingest import REPEATED_IDS
from salesrecon.session import lasting_dir, materialize
from salesrecon.sources.published import publish, run_folder

# Published tables are global views with this prefix, for all sessions of the application.
VIEW_PREFIX = "certified_"


def _repeated(rows: DataFrame, column: str, by: Column, name: str) -> DataFrame:
    """``rows`` with a flag: does the value of ``column`` stand on more than one ``by``?"""
    several = (rows.where(F.col(column).isNotNull()).groupBy(column).agg(by.alias("_n"))
               .where("_n > 1").select(column, F.lit(True).alias(name)))
    return rows.join(several, column, "left")


def _first_broken(*rules: tuple[Column, str]) -> Column:
    return F.coalesce(*[F.when(broken, F.lit(name)) for broken, name in rules]).alias("breaks")


def judge_sales(rows: DataFrame, others: DataFrame, id_col: str, other_id: str) -> DataFrame:
    """Distinct rows of one sales feed with the constraint each breaks, if any."""
    columns = rows.columns
    shared = others.select(F.col(other_id).alias(id_col), F.lit(True).alias("_shared")).distinct()
    marked = _repeated(rows.distinct(), id_col, F.count("*"), "_again").join(shared, id_col, "left")
    return marked.select(*columns, _first_broken(
        (F.col(id_col).isNull(), f"{id_col} not_null"),
        (F.col("customer_email").isNull(), "customer_email not_null"),
        (F.col("_again"), f"{id_col} unique"), (F.col("_shared"), "sale_id unique")))


def ids_seen_again(orders: DataFrame, scans: DataFrame, folder: str) -> DataFrame:
    """IDs on several rows of the two feeds, with how many each has; stored in ``folder``. Only IDs are shuffled."""
    ids = orders.select(F.col("order_id").alias("id"), F.lit(1).alias("order"), F.lit(0).alias("scan")).unionByName(
        scans.select(F.col("txn_id").alias("id"), F.lit(0).alias("order"), F.lit(1).alias("scan")))
    return materialize(ids.where("id is not null").groupBy("id")
                       .agg(F.sum("order").alias("orders"), F.sum("scan").alias("scans"))
                       .where("orders + scans > 1"), folder)


def rows_seen_once(rows: DataFrame, id_col: str, again: DataFrame) -> DataFrame:
    """Rows with an ID that is not in ``again``. No other row can repeat or contradict them."""
    return rows.where(F.col(id_col).isNotNull()).join(again, id_col, "left_anti")


def judge_feed(rows: DataFrame, others: DataFrame, id_col: str, other_id: str, again: DataFrame) -> DataFrame:
    """``judge_sales``, with only the rows whose ID is in ``again`` brought together; few are.

    ``again`` holds every ID of ``rows`` that stands on another row of either feed.
    """
    if again.count() <= REPEATED_IDS:
        again = F.broadcast(again)
    again, theirs = again.select(F.col("id").alias(id_col)), again.select(F.col("id").alias(other_id))
    nameless = rows.where(F.col(id_col).isNull()).distinct()
    alone = rows_seen_once(rows, id_col, again).unionByName(nameless).select(*rows.columns, _first_broken(
        (F.col(id_col).isNull(), f"{id_col} not_null"),
        (F.col("customer_email").isNull(), "customer_email not_null")))
    return alone.unionByName(judge_sales(rows.join(again, id_col, "left_semi"), others.join(theirs, other_id, "left_semi"),
                                         id_col, other_id))


def judge_members(rows: DataFrame) -> DataFrame:
    """Distinct member rows with the constraint each breaks, if any."""
    marked = _repeated(rows.distinct(), "member_id", F.count("*"), "_again")
    marked = _repeated(marked, "email", F.count_distinct("member_id"), "_held")
    return marked.select(*rows.columns, _first_broken(
        (F.col("member_id").isNull(), "member_id not_null"), (F.col("email").isNull(), "email not_null"),
        (F.col("_again"), "member_id unique"), (F.col("_held"), "email unique")))


def certify(orders: DataFrame, scans: DataFrame, members: DataFrame, target: str) -> DataFrame:
    """Set aside, build, check and publish under ``target``; the certified sales table.

    ``runs/<run_id>/judged/<table>`` holds every staged row with what it breaks. A failed
    constraint raises ``ChecksFailed`` and leaves the earlier publication.
    """
    spark, run_id = orders.sparkSession, uuid.uuid4().hex
    run = run_folder(target, run_id)
    again = ids_seen_again(orders, scans, os.path.join(run, "ids_seen_again"))
    judged = {"stg_online_orders": judge_feed(orders, scans, "order_id", "txn_id", again.where("orders > 0")),
              "stg_pos_transactions": judge_feed(scans, orders, "txn_id", "order_id", again.where("scans > 0")),
              "stg_loyalty_members": judge_members(members)}
    tables = {}
    for name, rows in judged.items():
        stored = materialize(rows, os.path.join(run, "judged", name))
        tables[name] = materialize(stored.where("breaks is null").drop("breaks"), os.path.join(run, name))
    tables = checks.add_marts(tables, run)
    checks.require_passed(materialize(checks.run_checks(tables), os.path.join(run, "checks")))
    publish(spark, target, run_id)
    for name, table in tables.items():
        table.createOrReplaceGlobalTempView(VIEW_PREFIX + name)
    return tables["fct_sales"]


def certified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table that passes all sixteen constraints, published by name."""
    return certify(staging.stage_online_orders(spark, data_dir), staging.stage_pos_transactions(spark, data_dir),
                   staging.stage_loyalty_members(spark, data_dir),
                   lasting_dir(spark, "certified_sales", data_dir))
