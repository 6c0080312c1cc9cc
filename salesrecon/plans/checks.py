"""The declared constraints of the staging and mart tables, and the count check.

Sixteen constraints guard the layers: eight not-null, seven uniqueness and one
relationship check. ``run_checks`` evaluates all of them with one aggregation
per table (all of a table's not-null counts in a single pass) and returns one
row per constraint. The count reconciliation compares the sales table with the
number the business expects from the staged feeds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.operators import quality
from salesrecon.plans import marts, staging
from salesrecon.plans.marts import MART_CTES
from salesrecon.session import materialize, run_dir

# The sixteen constraints: (table, column, check); the relationship's parent
# is the customer dimension's customer_email.
CONSTRAINTS = [
    ("stg_online_orders", "order_id", "not_null"),
    ("stg_online_orders", "customer_email", "not_null"),
    ("stg_online_orders", "order_id", "unique"),
    ("stg_pos_transactions", "txn_id", "not_null"),
    ("stg_pos_transactions", "customer_email", "not_null"),
    ("stg_pos_transactions", "txn_id", "unique"),
    ("stg_loyalty_members", "member_id", "not_null"),
    ("stg_loyalty_members", "email", "not_null"),
    ("stg_loyalty_members", "member_id", "unique"),
    ("stg_loyalty_members", "email", "unique"),
    ("int_pos_matched", "txn_id", "unique"),
    ("fct_sales", "sale_id", "not_null"),
    ("fct_sales", "sale_id", "unique"),
    ("fct_sales", "customer_email", "relationships"),
    ("dim_customers", "customer_email", "not_null"),
    ("dim_customers", "customer_email", "unique"),
]
RELATIONSHIP_PARENT = ("dim_customers", "customer_email")


def _row(table: str, column: str, check: str, failures: F.Column) -> list[F.Column]:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"), failures.cast("bigint").alias("failures")]


def run_checks(tables: dict[str, DataFrame], constraints: list[tuple[str, str, str]] = CONSTRAINTS) -> DataFrame:
    """One row per constraint: table_name, column_name, check_name, failures, passed."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in constraints):
        df = tables[table]
        nn = [c for t, c, k in constraints if t == table and k == "not_null"]
        if nn:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
            for c in nn:
                parts.append(counts.select(*_row(table, c, "not_null", F.col(c))))
        for t, c, k in constraints:
            if t != table:
                continue
            if k == "unique":
                dupes = quality.check_unique(df, c).agg(F.count(F.lit(1)).alias("n"))
                parts.append(dupes.select(*_row(table, c, k, F.col("n"))))
            elif k == "relationships":
                ptable, pfield = RELATIONSHIP_PARENT
                orphans = quality.check_relationship(df, c, tables[ptable], pfield)
                parts.append(orphans.agg(F.count(F.lit(1)).alias("n"))
                             .select(*_row(table, c, k, F.col("n"))))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.withColumn("passed", F.col("failures") == 0)


def add_marts(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Add the three marts to the staged ``tables``, each written under ``folder``."""
    orders, scans = tables["stg_online_orders"], tables["stg_pos_transactions"]
    tables["int_pos_matched"] = materialize(marts.matched_ids_of(orders, scans),
                                            os.path.join(folder, "int_pos_matched"))
    tables["fct_sales"] = materialize(
        marts.online_sales(orders).unionByName(marts.pos_sales(scans, tables["int_pos_matched"])),
        os.path.join(folder, "fct_sales"))
    tables["dim_customers"] = materialize(
        marts.customers_of(tables["fct_sales"], tables["stg_loyalty_members"]),
        os.path.join(folder, "dim_customers"))
    return tables


def layer_tables(spark: SparkSession, data_dir: str, folder: str) -> dict[str, DataFrame]:
    """The six checked tables of ``data_dir``: the stored staged feeds, and the marts stored in ``folder``."""
    staged = {name: staging.staged_feed(spark, data_dir, feed) for feed, name in staging.STAGED_NAMES.items()}
    return add_marts(staged, folder)


def data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of each of the sixteen declared constraints."""
    return run_checks(layer_tables(spark, data_dir, run_dir(spark, "data_checks")))


def _check_sql(table: str, column: str, check: str) -> str:
    head = f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name"
    if check == "not_null":
        return f"{head}, count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {table}"
    if check == "unique":
        return (f"{head}, (SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
                f"GROUP BY {column} HAVING count(*) > 1)) AS failures")
    ptable, pfield = RELATIONSHIP_PARENT
    return (f"{head}, count(*) AS failures FROM {table} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {ptable} p WHERE p.{pfield} = c.{column})")


DATA_CHECKS_SQL = (f"WITH {MART_CTES}, checks AS ("
                   + " UNION ALL ".join(_check_sql(*c) for c in CONSTRAINTS)
                   + ") SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, "
                     "failures = 0 AS passed FROM checks")


class ChecksFailed(RuntimeError):
    """A declared constraint or the count reconciliation does not hold."""

    report: DataFrame | None = None  # what a failed run has to say, if it wrote a report
    tables: dict[str, DataFrame] | None = None  # what it built but did not publish


def require_passed(*results: DataFrame) -> None:
    """Raise ``ChecksFailed`` naming every row of ``results`` that did not pass."""
    failed = [str(row.asDict()) for result in results for row in result.where(~F.col("passed")).collect()]
    if failed:
        raise ChecksFailed("; ".join(failed))


def reconcile_counts(sales: DataFrame, orders: DataFrame, scans: DataFrame,
                     expected: int | None = None) -> DataFrame:
    """actual = sales rows; expected = orders + scans - pickup orders; passed when equal.

    A known true count can be given as ``expected`` instead.
    """
    if expected is not None:
        return sales.agg(F.count(F.lit(1)).alias("actual")).select(
            "actual", F.lit(expected).cast("bigint").alias("expected"),
            (F.col("actual") == expected).alias("passed"))
    actual = sales.agg(F.count(F.lit(1)).alias("actual"))
    o = orders.agg(F.count(F.lit(1)).alias("n_orders"),
                   F.count_if(F.col("fulfillment_type") == "pickup").alias("n_pickups"))
    s = scans.agg(F.count(F.lit(1)).alias("n_scans"))
    return (actual.crossJoin(o).crossJoin(s)
            .select("actual", (F.col("n_orders") + F.col("n_scans") - F.col("n_pickups")).alias("expected"))
            .withColumn("passed", F.col("actual") == F.col("expected")))


def check_known_copies(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Deduplicate staged feeds whose copies are known, and compare the count with the true one.

    ``scans`` has a column ``is_copy``: true where the scan records one of ``orders`` again.
    The true count is that of the orders and the other scans. One row: what went in,
    ``expected`` and ``actual`` sales, copies that stayed, other scans that went, and
    ``passed``; ``require_passed`` turns a mismatch into an error.
    """
    folder = run_dir(orders.sparkSession, "known_copies")
    orders, scans = materialize(orders, f"{folder}/orders"), materialize(scans, f"{folder}/scans")
    matched = materialize(marts.matched_ids_of(orders, scans), f"{folder}/matched")
    copy, gone = F.col("is_copy"), F.col("_matched").isNotNull()
    found = scans.join(matched.select(F.col("txn_id").alias("_matched")), F.col("txn_id") == F.col("_matched"), "left")
    counts = found.agg(F.count_if(copy).alias("copies"), F.count_if(~copy).alias("walk_ins"),
                       F.count_if(copy & ~gone).alias("copies_kept"),
                       F.count_if(~copy & gone).alias("walk_ins_removed"))
    sales = marts.online_sales(orders).unionByName(marts.pos_sales(scans, matched))
    expected = F.col("orders") + F.col("walk_ins")
    return (counts.crossJoin(orders.agg(F.count("*").alias("orders")))
            .crossJoin(sales.agg(F.count("*").alias("actual")))
            .select("orders", "copies", "walk_ins", expected.alias("expected"), "actual", "copies_kept",
                    "walk_ins_removed", (F.col("actual") == expected).alias("passed")))


def reconcile_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows against orders plus scans minus pickup orders."""
    orders = staging.stage_online_orders(spark, data_dir)
    scans = staging.stage_pos_transactions(spark, data_dir)
    return reconcile_counts(marts.sales_of(orders, scans), orders, scans)


RECONCILE_SALES_COUNT_SQL = f"""
WITH {MART_CTES},
c AS (SELECT (SELECT count(*) FROM fct_sales) AS actual,
             (SELECT count(*) FROM stg_online_orders) + (SELECT count(*) FROM stg_pos_transactions)
               - (SELECT count(*) FROM stg_online_orders WHERE fulfillment_type = 'pickup') AS expected)
SELECT actual, expected, actual = expected AS passed FROM c"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-dimension rows with a NULL member_id: buyers who are not members."""
    return quality.check_not_null(marts.dim_customers(spark, data_dir), "member_id")


CHECK_NOT_NULL_SQL = f"WITH {MART_CTES} SELECT * FROM dim_customers WHERE member_id IS NULL"


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale IDs carried by more than one sales row."""
    return quality.check_unique(marts.fct_sales(spark, data_dir), "sale_id")


CHECK_UNIQUE_SQL = (f"WITH {MART_CTES} SELECT sale_id AS value, count(*) AS n FROM fct_sales "
                    f"WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1")


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose customer email belongs to no staged loyalty member."""
    return quality.check_relationship(marts.fct_sales(spark, data_dir), "customer_email",
                                      staging.stage_loyalty_members(spark, data_dir), "email")


CHECK_RELATIONSHIP_SQL = f"""
WITH {MART_CTES}
SELECT * FROM fct_sales f WHERE f.customer_email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_loyalty_members m WHERE m.email = f.customer_email)"""


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag difference of the sales table against the plain union of both feeds."""
    run = run_dir(spark, "diff_rows")
    orders = materialize(staging.stage_online_orders(spark, data_dir), os.path.join(run, "orders"))
    scans = materialize(staging.stage_pos_transactions(spark, data_dir), os.path.join(run, "scans"))
    sales = materialize(marts.sales_of(orders, scans), os.path.join(run, "sales"))
    return quality.diff_rows(sales, marts.union_sales_of(orders, scans))


DIFF_ROWS_SQL = f"""
WITH {MART_CTES}
SELECT 'missing' AS side, * FROM (SELECT * FROM union_sales EXCEPT ALL SELECT * FROM fct_sales)
UNION ALL
SELECT 'extra' AS side, * FROM (SELECT * FROM fct_sales EXCEPT ALL SELECT * FROM union_sales)"""


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-free content digest of the sales table."""
    return quality.fingerprint(marts.fct_sales(spark, data_dir))
