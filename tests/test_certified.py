"""Certified sales: offending rows are set aside, the rest is matched, checked and published."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesrecon.plans import certified, staging
from salesrecon.sources.tables import text_schema

AT = "2026-07-01T10:00:00"
ORDERS = [
    ("W1", "a@example.com", AT, "SKU-1", "1", "5.00", "web", "pickup"),
    ("W1", "a@example.com", AT, "SKU-1", "1", "5.00", "web", "pickup"),  # exact repeat: one row
    ("W2", None, AT, "SKU-1", "1", "5.00", "web", "ship"),
    (None, "a@example.com", AT, "SKU-1", "1", "5.00", "web", "ship"),
    ("W3", "a@example.com", AT, "SKU-1", "1", "5.00", "web", "ship"),
    ("W3", "a@example.com", AT, "SKU-1", "2", "5.00", "web", "ship"),
    ("X1", "a@example.com", AT, "SKU-1", "1", "5.00", "web", "ship"),
    ("W4", "", AT, "SKU-1", "1", "5.00", "web", "ship"),
]
SCANS = [
    ("P1", "a@example.com", "2026-07-02T10:00:00", "SKU-1", "1", "5.00", "S1"),
    ("P2", "b@example.com", "2026-07-02T10:00:00", "SKU-1", "1", "5.00", None),
    ("X1", "b@example.com", "2026-07-02T10:00:00", "SKU-1", "1", "5.00", "S1"),
]
MEMBERS = [("L1", "a@example.com", "Ann", "2025-01-01", "gold"), ("L2", "b@example.com", "Bo", "2025-01-01", "gold"),
           ("L3", "b@example.com", "Bo", "2025-01-01", "gold")]


def test_offending_rows_are_set_aside(spark, tmp_path):
    staged = [staging.stage(spark.createDataFrame(rows, text_schema(feed)), feed) for feed, rows in
              (("online_orders", ORDERS), ("pos_transactions", SCANS), ("loyalty_members", MEMBERS))]
    sales = certified.certify(*staged, str(tmp_path))
    assert sorted(r.sale_id for r in sales.collect()) == ["P2", "W1", "W4"]
    judged = {r.order_id: r.breaks for r in spark.read.parquet(
        f"{tmp_path}/runs/*/judged/stg_online_orders").collect()}
    assert judged == {"W1": None, "W2": "customer_email not_null", None: "order_id not_null",
                      "W3": "order_id unique", "X1": "sale_id unique", "W4": None}
    view = spark.newSession().table("global_temp.certified_dim_customers")
    assert {(r.customer_email, r.member_id) for r in view.collect()} == {
        ("a@example.com", "L1"), ("b@example.com", None), ("", None)}


def test_rows_with_an_id_of_their_own_are_judged_where_they_lie(spark, tmp_path):
    orders = staging.stage(spark.createDataFrame(ORDERS, text_schema("online_orders")), "online_orders")
    scans = staging.stage(spark.createDataFrame(SCANS, text_schema("pos_transactions")), "pos_transactions")
    again = certified.ids_seen_again(orders, scans, str(tmp_path / "again"))
    assert {tuple(r) for r in again.collect()} == {("W1", 2, 0), ("W3", 2, 0), ("X1", 1, 1)}
    ids = F.broadcast(again.select(F.col("id").alias("order_id")))
    alone = certified.rows_seen_once(orders, "order_id", ids)
    assert sorted(r.order_id for r in alone.collect()) == ["W2", "W4"]
    assert "Exchange hashpartitioning" not in alone._jdf.queryExecution().toString()
