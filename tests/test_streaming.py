"""The delivery stream: files arriving over time, restarts, no double counting."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from helpers import assert_same_bag

from salesrecon.plans import marts, staging
from salesrecon.sources.tables import text_schema
from salesrecon.streaming import deliveries_stream

ORDER_HEADER = "order_id,customer_email,order_timestamp,item_sku,quantity,unit_price,channel,fulfillment_type"
SCAN_HEADER = "txn_id,cust_email,txn_datetime,product_code,qty,price_each,store_id"
FILES_SCHEMA = deliveries_stream.FEED_FILES_SCHEMA


def _land(spark, folder, rows):
    spark.createDataFrame(rows, FILES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_appends_each_file_once_across_restarts(spark, tmp_path):
    data = tmp_path / "data"
    spark.createDataFrame(
        [("W1", "a@example.com", "2026-07-01T10:00:00", "SKU-1", "1", "5.00", "web", "pickup")],
        text_schema("online_orders")).write.parquet(str(data / "online_orders.parquet"))
    spark.createDataFrame([], text_schema("pos_transactions")).write.parquet(
        str(data / "pos_transactions.parquet"))
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    scans = SCAN_HEADER + "\nP1,a@example.com,2026-07-02T09:00:00,SKU-1,1,5.00,S1\n"
    _land(spark, landing, [("s1.csv", "pos_transactions", datetime(2026, 7, 2), scans)])
    deliveries_stream.run_delivery_stream(spark, landing, out, ck, files_per_batch=1)
    pairs = deliveries_stream.streamed_pickup_matches(spark, str(data), out).collect()
    assert [(p.order_id, p.txn_id, p.lag_seconds) for p in pairs] == [("W1", "P1", 82800)]

    # Later deliveries: the same file again (records are appended again), a new
    # order, and a file with a wrong header that is quarantined.
    orders = ORDER_HEADER + "\nW2,b@example.com,2026-07-03T10:00:00,SKU-2,1,oops,web,ship\n"
    _land(spark, landing, [("s1_again.csv", "pos_transactions", datetime(2026, 7, 3), scans),
                           ("o1.csv", "online_orders", datetime(2026, 7, 3), orders),
                           ("bad.csv", "online_orders", datetime(2026, 7, 3), "x\n1\n")])
    deliveries_stream.run_delivery_stream(spark, landing, out, ck)
    deliveries_stream.run_delivery_stream(spark, landing, out, ck)
    records = spark.read.parquet(f"{out}/records/pos_transactions")
    assert records.count() == 2
    quarantined = spark.read.parquet(f"{out}/quarantine/files").collect()
    assert [(q.file_name, q.reason) for q in quarantined] == [("bad.csv", "header")]
    assert spark.read.parquet(f"{out}/quarantine/online_orders").count() == 1
    sales = deliveries_stream.streamed_sales(spark, str(data), out)
    raw_scans = spark.createDataFrame(
        [("P1", "a@example.com", "2026-07-02T09:00:00", "SKU-1", "1", "5.00", "S1")] * 2,
        text_schema("pos_transactions"))
    raw_orders = spark.read.parquet(str(data / "online_orders.parquet"))
    expected = marts.sales_of(staging.stage_orders(raw_orders), staging.stage_scans(raw_scans))
    assert_same_bag(sales.collect(), expected.collect())


def test_second_call_resumes_from_a_uri(spark, small_dir):
    first = deliveries_stream.streaming_sales_dedup(spark, f"file://{small_dir}")
    before, records = first.count(), first.inputFiles()
    again = deliveries_stream.streaming_sales_dedup(spark, f"file://{small_dir}")
    assert before > 0 and again.count() == before and sorted(again.inputFiles()) == sorted(records)


def test_changes_lead_from_the_raw_tables_to_the_streamed_ones(spark, small_dir):
    changes = Counter()
    for _, change, *sale in deliveries_stream.streaming_sales_changes(spark, small_dir).collect():
        changes[tuple(sale)] += 1 if change == "added" else -1
    before, after = (Counter(map(tuple, sales(spark, small_dir).collect()))
                     for sales in (marts.fct_sales, deliveries_stream.streaming_sales_dedup))
    before.update(changes)
    assert changes and not -before and +before == after
