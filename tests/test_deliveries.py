"""Delivered CSV files: acceptance, audit, parsing and the load summary."""

from __future__ import annotations

from datetime import datetime

from salesrecon.sources import deliveries

ORDER_HEADER = "order_id,customer_email,order_timestamp,item_sku,quantity,unit_price,channel,fulfillment_type"
MEMBER_HEADER = "member_id,email,full_name,signup_date,loyalty_tier"
SCAN_HEADER = "txn_id,cust_email,txn_datetime,product_code,qty,price_each,store_id"
FILES_SCHEMA = "file_name string, feed string, delivered_at timestamp_ntz, content string"

GOOD_ORDERS = (ORDER_HEADER + "\r\n"
               "W1,a@example.com,2026-07-01T10:00:00,SKU-1,1,5.00,web,pickup\r\n"
               'W2,"",2026-07-01T11:00:00,SKU-2,,"7,50",app,ship')
# Member names with a quoted comma, doubled quote and line break, made up for the test.
MEMBERS = (MEMBER_HEADER + "\n"
           'L1,x@example.com,"Doe, ""Jay""\nSmith",2025-01-01,gold\n'
           "L2,y@example.com, Zoë ,2025-02-01,\n")


def files(spark):
    rows = [
        ("orders_1.csv", "online_orders", datetime(2026, 7, 2, 3), GOOD_ORDERS),
        ("orders_1_again.csv", "online_orders", datetime(2026, 7, 3, 3), GOOD_ORDERS),
        ("orders_bad_header.csv", "online_orders", datetime(2026, 7, 3, 4),
         GOOD_ORDERS.replace("order_id", "Order_ID", 1)),
        ("orders_short_row.csv", "online_orders", datetime(2026, 7, 3, 5),
         ORDER_HEADER + "\nW3,a@example.com\n"),
        ("scans_empty.csv", "pos_transactions", datetime(2026, 7, 2, 3), SCAN_HEADER + "\n"),
        ("members_1.csv", "loyalty_members", datetime(2026, 7, 6, 3), MEMBERS),
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_audit(spark):
    f = files(spark)
    audit = {r.file_name: r for r in deliveries.file_audit_of(f, deliveries.parse_deliveries(f)).collect()}
    assert len(audit) == 6
    assert audit["orders_1.csv"].accepted and audit["orders_1.csv"].data_records == 2
    assert audit["orders_1.csv"].duplicate_of is None
    assert audit["orders_1_again.csv"].duplicate_of == "orders_1.csv"
    assert audit["orders_bad_header.csv"].reason == "header"
    assert audit["orders_bad_header.csv"].data_records == 2
    assert audit["orders_short_row.csv"].reason == "field_count"
    assert audit["scans_empty.csv"].accepted and audit["scans_empty.csv"].data_records == 0
    assert audit["members_1.csv"].data_records == 2


def test_parsed_records(spark):
    parsed = deliveries.parse_deliveries(files(spark))
    orders = deliveries.feed_records(parsed, "online_orders").orderBy("file_name", "record_no").collect()
    assert [(r.file_name, r.record_no) for r in orders] == [
        ("orders_1.csv", 1), ("orders_1.csv", 2), ("orders_1_again.csv", 1), ("orders_1_again.csv", 2)]
    second = orders[1]
    assert second.customer_email == "" and second.quantity is None and second.unit_price == "7,50"
    members = deliveries.feed_records(parsed, "loyalty_members").orderBy("record_no").collect()
    assert members[0].full_name == 'Doe, "Jay"\nSmith'
    assert members[1].full_name == " Zoë " and members[1].loyalty_tier is None


def test_load_summary_and_reload(spark, tmp_path):
    f = files(spark)
    first = {r.feed: r for r in deliveries.load_deliveries(f, str(tmp_path / "load1")).collect()}
    assert (first["online_orders"].files_accepted, first["online_orders"].files_rejected,
            first["online_orders"].rows_loaded) == (2, 2, 4)
    assert (first["pos_transactions"].files_accepted, first["pos_transactions"].rows_loaded) == (1, 0)
    assert first["loyalty_members"].rows_loaded == 2
    deliveries.load_deliveries(f, str(tmp_path / "load2"))
    for feed in ("online_orders", "loyalty_members"):
        a = spark.read.parquet(str(tmp_path / "load1" / "raw" / feed))
        b = spark.read.parquet(str(tmp_path / "load2" / "raw" / feed))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    quarantined = spark.read.parquet(str(tmp_path / "load1" / "quarantine"))
    assert {r.file_name: r.reason for r in quarantined.collect()} == {
        "orders_bad_header.csv": "header", "orders_short_row.csv": "field_count"}
