"""Results that reference SQL can't state exactly: estimates, digests, rounds, seeded copies."""

from __future__ import annotations

import bisect
import csv
import io
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from helpers import assert_same_bag, duck
from pyspark.sql import functions as F
from test_matching import ORDER_SCHEMA, SCAN_SCHEMA, brute_force_pairs, random_feeds
from salesrecon.plans import diagnostics, estimates, ingest, marts, samples


@pytest.fixture(scope="module")
def sales(spark, small_dir):
    return marts.fct_sales(spark, small_dir).collect()


def test_buyer_estimates_are_close(spark, small_dir, sales):
    buyers = defaultdict(set)
    for row in sales:
        buyers[row.sale_ts and row.sale_ts.date()].add(row.customer_email)
    found = dict(map(tuple, estimates.approx_daily_buyers(spark, small_dir).collect()))
    assert found.keys() == buyers.keys()
    for day, emails in buyers.items():
        exact = len(emails - {None})
        assert abs(found[day] - exact) <= 0.05 * exact


def test_quantile_estimates_have_close_ranks(spark, small_dir, sales):
    amounts = defaultdict(list)
    for row in sales:
        if row.sale_amount is not None:
            amounts[row.source_channel].append(row.sale_amount)
    found = {r.source_channel: r for r in estimates.approx_amount_quantiles(spark, small_dir).collect()}
    assert found.keys() == amounts.keys()
    for channel, values in amounts.items():
        values.sort()
        assert found[channel].row_count == len(values)
        for share, value in ((0.5, found[channel].p50), (0.9, found[channel].p90), (0.99, found[channel].p99)):
            rank, slack = math.ceil(share * len(values)), 0.01 * len(values)
            first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert first <= last and first - slack <= rank <= last + slack


def test_rematch_rounds_equal_repeated_brute_force(spark):
    orders, scans = random_feeds(4)
    found = diagnostics.iterative_rematch_of(spark.createDataFrame(orders, ORDER_SCHEMA),
                                             spark.createDataFrame(scans, SCAN_SCHEMA)).collect()
    expected, number = [], 0
    while pairs := brute_force_pairs(orders, scans):
        number += 1
        expected += [(p[0], p[2], number) for p in pairs]
        orders = [o for o in orders if o[0] not in {p[0] for p in pairs}]
        scans = [s for s in scans if s[0] not in {p[2] for p in pairs}]
    assert number > 1
    assert_same_bag(found, expected)


def test_copies_equal_reference_sql_under_new_ids(spark, small_dir):
    found = samples.inject_order_copies(spark, small_dir).collect()
    expected = duck(small_dir).execute(samples.INJECT_ORDER_COPIES_SQL).fetchall()
    assert found and len({r.txn_id for r in found}) == len(found)
    assert_same_bag([tuple(r)[1:] for r in found], [r[1:] for r in expected])


def test_late_arrivals_of_literal_files(spark, tmp_path):
    delivered = datetime(2026, 7, 10, 6)
    texts = [(delivered - timedelta(days=d)).isoformat() for d in (0, 1, 1, 9)] + ["2026-07-12 00:00", "n/a", ""]
    body = io.StringIO()
    lines = csv.writer(body)
    lines.writerow(["txn_id", "cust_email", "txn_datetime", "product_code", "qty", "price_each", "store_id"])
    lines.writerows([f"P{i}", "a@example.com", text, "SKU-1", "1", "5.00", "S"] for i, text in enumerate(texts))
    files = [("s.csv", "pos_transactions", delivered, body.getvalue()), ("o.csv", "online_orders", delivered, "bad")]
    spark.createDataFrame(files, "file_name string, feed string, delivered_at timestamp_ntz, content string"
                          ).write.parquet(str(tmp_path / "feed_files.parquet"))
    found = {tuple(r) for r in ingest.late_arrivals(spark, str(tmp_path)).collect()}
    assert found == {("pos_transactions", days, n) for days, n in ((0, 1), (1, 2), (9, 1), (-2, 1))}


def test_change_log_leads_from_one_table_to_the_other(spark, small_dir, sales):
    before, after = Counter(map(tuple, sales)), Counter(map(tuple, ingest.merged_sales(spark, small_dir).collect()))
    log = ingest.sales_change_log(spark, small_dir).groupBy("change", *marts.SALES_COLUMNS).agg(F.count("*")).collect()
    found = {tuple(r)[:-1]: r[-1] for r in log}
    assert found == ({("added", *row): n for row, n in (after - before).items()}
                     | {("removed", *row): n for row, n in (before - after).items()})
