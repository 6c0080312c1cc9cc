"""Delivery merges: the day-by-day resumable merge equals one full rebuild."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from helpers import assert_same_bag
from pyspark.sql import functions as F

from salesrecon.plans import ingest, marts, staging
from salesrecon.sources.published import published_table
from salesrecon.sources.tables import text_schema

ORDER_HEADER = "order_id,customer_email,order_timestamp,item_sku,quantity,unit_price,channel,fulfillment_type"
SCAN_HEADER = "txn_id,cust_email,txn_datetime,product_code,qty,price_each,store_id"
MEMBER_HEADER = "member_id,email,full_name,signup_date,loyalty_tier"
FILES_SCHEMA = "file_name string, feed string, delivered_at timestamp_ntz, content string"

RAW_ORDERS = [
    ("W1", "a@example.com", "2026-07-01T10:00:00", "SKU-1", "1", "5.00", "web", "pickup"),
    ("W1", "a@example.com", "2026-07-01T09:00:00", "SKU-1", "1", "5.00", "web", "pickup"),
    ("W2", "b@example.com", "2026-07-01T11:00:00", "SKU-2", "2", "7.50", "app", "ship"),
    (None, "c@example.com", "2026-07-01T12:00:00", "SKU-3", "1", "1.00", "web", "ship"),
]
RAW_SCANS = [
    ("P1", "a@example.com", "2026-07-02T10:00:00", "SKU-1", "1", "5.00", "S1"),
]


def _files(spark):
    day1 = ORDER_HEADER + "\nW3,d@example.com,2026-07-02T08:00:00,SKU-1,1,5.00,web,pickup\n"
    day2 = SCAN_HEADER + "\nP2,d@example.com,2026-07-03T08:00:00,SKU-1,1,5.00,S2\n"
    day3 = (ORDER_HEADER + "\nW2,b@example.com,2026-07-01T11:00:00,SKU-2,3,7.50,app,ship\n"
            "W3,d@example.com,2026-07-02T09:00:00,SKU-1,1,5.00,web,pickup\n")
    rows = [("o1.csv", "online_orders", datetime(2026, 7, 2, 20), day1),
            ("p1.csv", "pos_transactions", datetime(2026, 7, 3, 20), day2),
            ("o2.csv", "online_orders", datetime(2026, 7, 4, 20), day3),
            ("o1_again.csv", "online_orders", datetime(2026, 7, 4, 21), day1),
            ("o_bad.csv", "online_orders", datetime(2026, 7, 4, 22), "wrong,header\n1,2\n")]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def _raw(spark):
    return {"online_orders": spark.createDataFrame(RAW_ORDERS, text_schema("online_orders")),
            "pos_transactions": spark.createDataFrame(RAW_SCANS, text_schema("pos_transactions"))}


def _one_pass(spark, files):
    raw = _raw(spark)
    orders = staging.stage_orders(ingest.merged_feed_of(raw["online_orders"], files, "online_orders"))
    scans = staging.stage_scans(ingest.merged_feed_of(raw["pos_transactions"], files, "pos_transactions"))
    return marts.sales_of(orders, scans)


def test_latest_delivery_wins(spark):
    files = _files(spark)
    merged = {(r.order_id, r.order_timestamp, r.quantity) for r in
              ingest.merged_feed_of(_raw(spark)["online_orders"], files, "online_orders").collect()}
    # W1: the greatest raw row; W2: the later file's version; W3: the re-delivered
    # file is the latest delivery, so its 08:00 version wins; the NULL ID survives.
    assert merged == {("W1", "2026-07-01T10:00:00", "1"), ("W2", "2026-07-01T11:00:00", "3"),
                      ("W3", "2026-07-02T08:00:00", "1"), (None, "2026-07-01T12:00:00", "1")}


@pytest.mark.parametrize("days_per_batch", [1, 7])
def test_batched_merge_equals_rebuild_and_resumes(spark, tmp_path, days_per_batch):
    files = _files(spark)
    target = str(tmp_path / "merge")
    expected = _one_pass(spark, files).collect()
    # A run that stops after the first delivery day, then a rerun over everything.
    ingest.merge_sales_deliveries(_raw(spark), files.where(F.col("file_name") == "o1.csv"), target)
    resumed = ingest.merge_sales_deliveries(_raw(spark), files, target, days_per_batch).collect()
    assert_same_bag(resumed, expected)
    again = ingest.merge_sales_deliveries(_raw(spark), files, target).collect()
    assert_same_bag(again, expected)
    ledger = spark.read.parquet(target + "/ledger").where(F.col("file_name").isNotNull())
    names = [r.file_name for r in ledger.collect()]
    assert sorted(names) == sorted(["o1.csv", "p1.csv", "o2.csv", "o1_again.csv", "o_bad.csv"])
    sales = {r.sale_id for r in expected}
    assert "P2" not in sales and "W3" in sales and "P1" not in sales


def test_tier_history(spark):
    raw = spark.createDataFrame([("L1", "x@example.com", "X", "2025-01-01", "bronze"),
                                 ("L2", "y@example.com", "Y", "2025-01-01", None)],
                                text_schema("loyalty_members"))
    week1 = MEMBER_HEADER + "\nL1,x@example.com,X,2025-01-01,silver\nL2,y@example.com,Y,2025-01-01,\n"
    week2 = MEMBER_HEADER + "\nL1,x@example.com,X,2025-01-01,silver\nL1,x@example.com,X,2025-01-01,gold\n"
    t1, t2 = datetime(2026, 7, 6), datetime(2026, 7, 13)
    files = spark.createDataFrame([("m1.csv", "loyalty_members", t1, week1),
                                   ("m2.csv", "loyalty_members", t2, week2)], FILES_SCHEMA)
    from salesrecon.sources import deliveries
    records = deliveries.feed_records(deliveries.parse_deliveries(files), "loyalty_members")
    rows = ingest.loyalty_tier_history_of(raw, records).collect()
    assert_same_bag(rows, [("L1", "bronze", None, t1, False), ("L1", "silver", t1, t2, False),
                           ("L1", "gold", t2, None, True), ("L2", None, None, None, True)])


def test_member_files_apply_once_and_equal_a_rebuild(spark, tmp_path):
    raw = spark.createDataFrame([("L1", "x@example.com", "X", "2025-01-01", "bronze"),
                                 ("L1", "x@example.com", "X", "2025-01-01", "gold"),
                                 (None, "n@example.com", "N", "2025-01-01", "gold")],
                                text_schema("loyalty_members"))
    row = "L1,x@example.com,X,2025-01-01,{}\n"
    files = spark.createDataFrame(
        [("m2.csv", "loyalty_members", datetime(2026, 7, 13), f"{MEMBER_HEADER}\n{row.format('silver')}"),
         ("m1.csv", "loyalty_members", datetime(2026, 7, 6), f"{MEMBER_HEADER}\n{row.format('bronze')}"
          ",none@example.com,,,\n")], FILES_SCHEMA)
    target = str(tmp_path / "members")
    ingest.apply_member_files(raw, files.where("file_name = 'm2.csv'"), target)
    versions = ingest.apply_member_files(raw, files, target)
    again = ingest.apply_member_files(raw, files, target)
    assert_same_bag(again.collect(), versions.collect())
    assert_same_bag(ingest.current_members(again).collect(),
                    ingest.merged_feed_of(raw, files, "loyalty_members").collect())
    tiers = [(r.loyalty_tier, r.is_current) for r in ingest.tier_intervals(again).orderBy("valid_from").collect()]
    assert tiers == [("gold", False), ("bronze", False), ("silver", True)]


def test_customers_are_published_with_their_checks(spark, tmp_path):
    sales = spark.createDataFrame([("a@example.com",), (None,), ("a@example.com",)], "customer_email string")
    members = staging.stage_members(spark.createDataFrame(
        [("L1", "A@example.com", "Ann", "2025-01-01", "gold")], text_schema("loyalty_members")))
    target = str(tmp_path / "customers")
    ingest.refresh_customers(sales.limit(0), members, target)
    ingest.refresh_customers(sales, members, target)
    assert {(r.customer_email, r.member_id) for r in published_table(spark, target, "dim_customers").collect()} \
        == {("a@example.com", "L1"), (None, None)}
    failures = {r.check_name: r.failures for r in published_table(spark, target, "checks").collect()}
    assert failures == {"not_null": 1, "unique": 0}


def test_day_scoped_batches_equal_rebuild(spark, tmp_path):
    raw = {"online_orders": spark.createDataFrame([
        ("W5", "e@example.com", "2026-07-10T10:00:00", "SKU-5", "1", "2.00", "web", "pickup"),
        ("W6", "f@example.com", "2026-07-30T23:00:00", "SKU-6", "1", "3.00", "web", "pickup"),
        ("W7", "g@example.com", "2026-07-01T09:00:00", "SKU-7", "1", "4.00", "web", "ship"),
        ("W8", "h@example.com", "not a time", "SKU-8", "1", "4.00", "web", "ship"),
    ], text_schema("online_orders")),
        "pos_transactions": spark.createDataFrame([
            ("P5", "e@example.com", "2026-07-11T09:00:00", "SKU-5", "1", "2.00", "S1"),
            ("P6", "f@example.com", "2026-08-01T23:00:00", "SKU-6", "1", "3.00", "S1"),
        ], text_schema("pos_transactions"))}
    # W5 moves ten days on, so P5 loses its order and P9 gains it; W10 competes
    # for P6 across the 48-hour edge; W8 gets a readable time; P6 is re-scanned.
    moves = ORDER_HEADER + ("\nW5,e@example.com,2026-07-20T10:00:00,SKU-5,1,2.00,web,pickup"
                            "\nW10,f@example.com,2026-07-31T22:00:00,SKU-6,1,3.00,web,pickup"
                            "\nW8,h@example.com,2026-07-15T08:00:00,SKU-8,1,4.00,web,ship\n")
    scans = SCAN_HEADER + ("\nP9,e@example.com,2026-07-21T08:00:00,SKU-5,1,2.00,S2"
                           "\nP10,f@example.com,2026-08-01T01:00:00,SKU-6,1,3.00,S2\n")
    rescan = SCAN_HEADER + "\nP6,f@example.com,2026-08-02T00:00:00,SKU-6,1,3.00,S1\n"
    files = spark.createDataFrame([
        ("moves.csv", "online_orders", datetime(2026, 8, 3, 8), moves),
        ("scans.csv", "pos_transactions", datetime(2026, 8, 4, 8), scans),
        ("rescan.csv", "pos_transactions", datetime(2026, 8, 5, 8), rescan)], FILES_SCHEMA)
    orders = staging.stage_orders(ingest.merged_feed_of(raw["online_orders"], files, "online_orders"))
    scans_df = staging.stage_scans(ingest.merged_feed_of(raw["pos_transactions"], files, "pos_transactions"))
    expected = marts.sales_of(orders, scans_df).collect()
    target = str(tmp_path / "merge")
    ingest.merge_sales_deliveries(raw, files.where(F.col("file_name") == "moves.csv"), target)
    merged = ingest.merge_sales_deliveries(raw, files, target).collect()
    assert_same_bag(merged, expected)
    assert {r.sale_id for r in expected} >= {"P5", "W5", "W7", "W8"}
    # Days no delivery touched still come from the first batch's partitions.
    ledger = spark.read.parquet(target + "/ledger")
    first = ledger.where(F.col("batch_no") == 0).first()["attempt"]
    last = ledger.orderBy(F.desc("batch_no")).first()["attempt"]
    manifest = {(r.table_name, r.day): r.path for r in spark.read.parquet(f"{target}/manifest/{last}").collect()}
    assert first in manifest[("online_orders", "2026-07-01")]
    assert first in manifest[("fct_sales", "2026-07-01")]
    assert ("online_orders", "2026-07-10") not in manifest


def test_late_file_does_not_replace_a_newer_version(spark, tmp_path):
    order = "W2,b@example.com,2026-07-01T11:00:00,SKU-2,{},7.50,app,ship\n"
    files = spark.createDataFrame(
        [("new.csv", "online_orders", datetime(2026, 7, 5), f"{ORDER_HEADER}\n{order.format(3)}"),
         ("late.csv", "online_orders", datetime(2026, 7, 3), f"{ORDER_HEADER}\n{order.format(2)}")],
        FILES_SCHEMA)
    target = str(tmp_path / "merge")
    ingest.merge_sales_deliveries(_raw(spark), files.where("file_name = 'new.csv'"), target)
    merged = ingest.merge_sales_deliveries(_raw(spark), files, target)
    assert [r.quantity for r in merged.where("sale_id = 'W2'").collect()] == [3]
    assert_same_bag(merged.collect(), _one_pass(spark, files).select(*merged.columns).collect())


def test_retracted_day_stays_out_of_every_later_merge(spark, tmp_path):
    files, target, day = _files(spark), str(tmp_path / "merge"), date(2026, 7, 4)
    expected = _one_pass(spark, files.where(F.to_date("delivered_at") != F.lit(day))).collect()
    ingest.merge_sales_deliveries(_raw(spark), files, target)
    assert_same_bag(ingest.retract_days(_raw(spark), files, target, day).collect(), expected)
    # A file of that day that turns up afterwards stays out too; one of another day is merged.
    order = "W2,b@example.com,2026-07-01T11:00:00,SKU-2,{},7.50,app,ship\n"
    more = files.union(spark.createDataFrame(
        [("stray.csv", "online_orders", datetime(2026, 7, 4, 23), f"{ORDER_HEADER}\n{order.format(8)}"),
         ("next.csv", "pos_transactions", datetime(2026, 7, 5), SCAN_HEADER
          + "\nP3,a@example.com,2026-07-01T10:30:00,SKU-1,1,5.00,S1\n")], FILES_SCHEMA))
    again = ingest.merge_sales_deliveries(_raw(spark), more, target).collect()
    assert_same_bag(again, _one_pass(spark, more.where(F.to_date("delivered_at") != F.lit(day))).collect())
    assert {r.quantity for r in again if r.sale_id == "W2"} == {2}
    ledger = spark.read.parquet(f"{target}/ledger").count()
    assert_same_bag(ingest.retract_days(_raw(spark), more, target, day).collect(), again)
    assert spark.read.parquet(f"{target}/ledger").count() == ledger


def test_retraction_on_a_branch_leaves_the_merge_and_its_partitions(spark, tmp_path):
    far = f"{ORDER_HEADER}\nW9,z@example.com,2026-08-20T10:00:00,SKU-1,1,5.00,web,ship\n"
    files = _files(spark).union(spark.createDataFrame(
        [("far.csv", "online_orders", datetime(2026, 8, 21), far),
         ("untimed.csv", "online_orders", None, far.replace("W9", "W8"))], FILES_SCHEMA))
    source, branch = str(tmp_path / "merge"), str(tmp_path / "branch")
    before = ingest.merge_sales_deliveries(_raw(spark), files, source).collect()
    ingest.branch_merge(spark, source, branch)
    after = ingest.retract_days(_raw(spark), files, branch, date(2026, 8, 21)).collect()
    assert [r.sale_id for r in before if r not in after] == ["W9"] and len(after) == len(before) - 1
    assert_same_bag(ingest.merge_sales_deliveries(_raw(spark), files, source).collect(), before)
    # Other days were not written again: the branch reads the merge's own partitions.
    last = spark.read.parquet(f"{branch}/ledger").orderBy(F.desc("batch_no")).first()["attempt"]
    stored = spark.read.parquet(f"{branch}/manifest/{last}").where("table_name = 'online_orders'").collect()
    assert {r.day for r in stored if not r.path.startswith(source)} == {"2026-08-20"} and len(stored) > 1
    changes = ingest.merge_changes(spark, source, branch)
    assert [(r.change, r.sale_id) for r in changes.collect()] == [("removed", "W9")]
    # Only days within a pickup window of the lost row are compared.
    assert {f.rsplit("/", 2)[1] for f in changes.inputFiles()} == {"_part=2026-08-20"}
    assert ingest.merge_changes(spark, source, source).count() == 0


def test_a_version_travels_once(spark):
    """The row is part of the key that orders the versions, so no second copy goes along."""
    raw = spark.createDataFrame([("W1", *"abcdefg"), ("W1", *"bbcdefg")], text_schema("online_orders"))
    latest = ingest.latest_versions(raw, None, "online_orders")
    assert [tuple(r) for r in latest.collect()] == [("W1", *"bbcdefg")]
    assert "max_by" not in latest._jdf.queryExecution().optimizedPlan().toString()


def test_stored_versions_are_typed_once(spark, tmp_path):
    raw = _raw(spark)
    # Made up: W2's last version has no valid quantity, yet it replaces the one before.
    bad = ORDER_HEADER + "\nW2,b@example.com,2026-07-01T11:00:00,SKU-2,many,7.50,app,ship\n"
    files = spark.createDataFrame([("o.csv", "online_orders", datetime(2026, 7, 2, 20), bad)], FILES_SCHEMA)
    sales = ingest.merge_sales_deliveries(raw, files, str(tmp_path))
    assert_same_bag(sales.select("sale_id", "quantity").collect(), [("W1", 1), (None, 1)])
    state = spark.createDataFrame([], ingest._state_schema("online_orders"))
    again = ingest._sales_of_state(state, spark.createDataFrame([], ingest._state_schema("pos_transactions")))
    assert "regexp" not in again._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("limit", [0, 10])
def test_repeated_raw_ids_keep_their_greatest_row(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(ingest, "REPEATED_IDS", limit)
    raw = _raw(spark)["online_orders"]
    latest = ingest._latest_raw(raw, "online_orders", str(tmp_path / "repeated"))
    assert_same_bag(latest.select("order_id", "order_timestamp").collect(), [
        ("W1", "2026-07-01T10:00:00"), ("W2", "2026-07-01T11:00:00"), (None, "2026-07-01T12:00:00")])
    assert latest.select("_version.src").distinct().collect() == [(0,)]
