"""People, tiers at purchase, erasure and recovered files. All names, addresses and files are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from helpers import assert_same_bag
from pyspark.sql import functions as F
from test_merge import MEMBER_HEADER, ORDER_HEADER, SCAN_HEADER

from salesrecon.plans import customers, erasure, ingest, marts, recovery, staging
from salesrecon.sources import deliveries
from salesrecon.sources.tables import FEEDS, read_feed, text_schema

SALE = "sale_id string, customer_email string, sale_ts timestamp_ntz, sale_amount decimal(29,2)"
FILE = "file_name string, feed string, delivered_at timestamp_ntz, content string"


def test_people_are_joined_through_addresses_and_ids(spark):
    sales = spark.createDataFrame([
        ("1", "ann@x.org", None, Decimal(5)), ("2", " ANN@x.org\t", None, None), ("3", "new@x.org", None, Decimal(2)),
        ("4", "solo@x.org", None, None), ("5", None, None, Decimal(9)), ("6", " ", None, Decimal(9))], SALE)
    members = spark.createDataFrame([
        ("Ann@x.org", "L1"), ("Ann@x.org", "L1"), ("new@x.org", "L1"), ("NEW@x.org", "L2"), ("b@x.org", "L2"),
        ("idle@x.org", None), ("idle@x.org", ""), (None, "L9"), (None, None)], "email string, member_id string")
    people = customers.people_of(sales, members)
    assert {tuple(r) for r in people.where("kind = 'member_id'").collect()} == {
        ("member_id", "L1", "ann@x.org"), ("member_id", "L2", "ann@x.org")}
    assert_same_bag(customers.purchases_of_people(people, sales).collect(), [
        ("ann@x.org", 3, 2, 3, Decimal(7)), ("solo@x.org", 1, 0, 1, None), ("idle@x.org", 1, 0, 0, None)])


def test_later_tier_changes_leave_earlier_sales(spark):
    first, second = datetime(2026, 7, 5), datetime(2026, 7, 12)
    sales = spark.createDataFrame([
        ("before", "a@x.org", datetime(2026, 7, 4), None), ("at", "a@x.org", first, None), ("after", "a@x.org", second, None),
        ("untimed", "a@x.org", None, None), ("early", "b@x.org", datetime(2026, 7, 4), None),
        ("guest", "c@x.org", first, None), ("none", None, first, None)], SALE)
    members = spark.createDataFrame([("L1", "a@x.org", "old"), ("L2", "a@x.org", "gold"), ("L3", "b@x.org", None),
                                     (None, "c@x.org", "gold")], "member_id string, email string, loyalty_tier string")
    intervals = spark.createDataFrame(
        [("L2", "bronze", None, first), ("L2", None, first, second), ("L2", "gold", second, None),
         ("L3", "silver", first, None)],
        "member_id string, loyalty_tier string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = customers.tier_at_purchase_of(sales, members, intervals)
    assert {(r.sale_id, r.member_id, r.tier_then, r.tier_now) for r in found.collect()} == {
        ("before", "L2", "bronze", "gold"), ("at", "L2", None, "gold"), ("after", "L2", "gold", "gold"),
        ("untimed", "L2", None, "gold"), ("early", "L3", None, None), ("guest", None, None, None), ("none", None, None, None)}


def test_erasure_leaves_no_address_and_every_sale(spark, small_dir, tmp_path):
    raw = {f: read_feed(spark, small_dir, f) for f in FEEDS}
    who = raw["online_orders"].where("fulfillment_type = 'pickup'").select("customer_email").join(
        raw["loyalty_members"], F.col("customer_email") == F.col("email")).first()
    address = who.email.strip().lower()
    sales = erasure.erase_people(raw, F.col("member_id") == who.member_id, str(tmp_path / "erased"))
    before = marts.fct_sales(spark, small_dir)
    gone = F.coalesce(F.lower(F.trim("customer_email")) == address, F.lit(False))
    assert_same_bag(sales.collect(), before.withColumn("erased", gone).withColumn(
        "customer_email", F.when(~gone, F.col("customer_email"))).collect())
    assert sales.where("erased").count() > 0
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(str(tmp_path / "erased"))
    folders = {r.path.rsplit("/", 1)[0] for r in files.where("path like '%.parquet'").select("path").collect()}
    assert len(folders) == 12
    for folder in folders:
        table = spark.read.parquet(folder)
        texts = [c for c, kind in table.dtypes if kind == "string"]
        assert table.where(F.lower(F.concat_ws("|", *texts)).contains(address)).isEmpty()
        if "full_name" in texts and "member_id" in texts:
            assert table.where((F.col("member_id") == who.member_id) & F.col("full_name").isNotNull()).isEmpty()


def _order(name, quantity=1):
    return f"{name},a@x.org,2026-07-01T10:00:00,SKU-1,{quantity},5.00,online,shipped\n"


def test_usable_records_of_rejected_files_come_back(spark, tmp_path):
    renamed = ORDER_HEADER.replace("quantity", "QTY")
    files = spark.createDataFrame([
        ("1.csv", "online_orders", datetime(2026, 7, 2), ORDER_HEADER + "\n" + _order("WEB-1", 2) + "WEB-2,short\n"),
        ("2.csv", "online_orders", datetime(2026, 7, 3), renamed + "\n" + _order("WEB-3") + _order("") + _order("WEB-4", 3)),
        ("3.csv", "online_orders", datetime(2026, 7, 4), renamed + "\n" + _order("WEB-5") + _order("a@x.org")),
        ("4.csv", "online_orders", datetime(2026, 7, 5), ORDER_HEADER + "\n" + _order("WEB-4", 4)),
        ("5.csv", "pos_transactions", datetime(2026, 7, 5), "x\n"),
        ("6.csv", "pos_transactions", datetime(2026, 7, 5), SCAN_HEADER + "\n"),
        ("7.csv", "loyalty_members", datetime(2026, 7, 5), MEMBER_HEADER + "\nshort\n")], FILE)
    raw = {"online_orders": spark.createDataFrame(
        [("WEB-1", "a@x.org", "2026-07-01T10:00:00", "SKU-1", "1", "5.00", "online", "shipped")], text_schema("online_orders")),
        "pos_transactions": spark.createDataFrame([], text_schema("pos_transactions"))}
    target = str(tmp_path / "recovered")
    after = recovery.recover_files(raw, files, target)
    assert_same_bag(after.select("sale_id", "quantity").collect(), [("WEB-1", 2), ("WEB-3", 1), (None, 1), ("WEB-4", 4)])
    unusable = spark.read.parquet(f"{target}/unusable").select("file_name", "record_no", "unusable")
    assert_same_bag(unusable.collect(), [("1.csv", 2, "field_count"), ("3.csv", 1, "columns"), ("3.csv", 2, "columns")])


def test_without_rejected_files_nothing_changes(spark, small_dir, tmp_path):
    files = deliveries.read_feed_files(spark, small_dir).limit(40)
    good = files.join(deliveries.parse_deliveries(files).where("record_no = 0 and reason is null"), "file_name", "left_semi")
    raw = {f: read_feed(spark, small_dir, f) for f in recovery.ID_PREFIX}
    orders, scans = (staging.stage(ingest.merged_feed_of(raw[f], good, f), f) for f in recovery.ID_PREFIX)
    after = recovery.recover_files(raw, good, str(tmp_path / "recovered"))
    assert ingest.changed_rows(marts.sales_of(orders, scans), after).isEmpty()


def test_recovered_records_rewrite_only_their_days(spark, tmp_path):
    rows = [(f"WEB-{n}", "a@x.org", f"2026-0{n}-01T10:00:00", "S", "1", "5.00", "web", "shipped") for n in (1, 7)]
    raw = {"online_orders": spark.createDataFrame(rows, text_schema("online_orders")),
           "pos_transactions": spark.createDataFrame([], text_schema("pos_transactions"))}
    # Made up: the second record is short, so the file is rejected.
    text = f"{ORDER_HEADER}\nWEB-7,a@x.org,2026-07-01T10:00:00,S,2,5.00,web,shipped\nWEB-8,a@x.org\n"
    files = spark.createDataFrame([("1.csv", "online_orders", datetime(2026, 7, 2), text)], FILE)
    merge, branch = str(tmp_path / "merge"), str(tmp_path / "branch")
    ingest.merge_sales_deliveries(raw, files, merge)
    ingest.branch_merge(spark, merge, branch)
    recovery.recover_files(raw, files, branch)
    assert_same_bag(ingest.merge_changes(spark, merge, branch).select("change", "sale_id", "quantity").collect(),
                    [("removed", "WEB-7", 1), ("added", "WEB-7", 2)])
    before, after = (ingest._last_batch(spark, t, ingest._read_ledger(spark, f"{t}/ledger"))[1].parts for t in (merge, branch))
    january = ingest.SALES_TABLE, "2026-01-01"
    assert before[january] == after[january]
