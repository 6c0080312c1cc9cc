"""The match rule case by case, from raw text to the sales table."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from salesrecon.plans import marts, staging
from salesrecon.sources.tables import text_schema

START = datetime(2026, 3, 1)
INSTANT = 1 / 3_600_000_000  # a microsecond, in hours

# Orders and scans as hours after START, with the raw texts that differ from the defaults;
# then the pairs by position, and the rows left in the sales table.
CASES = {
    "scanned at once": ([0], [0], {(0, 0)}, 1),
    "scanned at the last moment": ([0], [48], {(0, 0)}, 1),
    "scanned just too late": ([0], [48 + INSTANT], set(), 2),
    "scanned before the order": ([INSTANT], [0], set(), 2),
    "earliest scan wins": ([0], [1, 2], {(0, 0)}, 2),
    "latest order wins": ([0, 1], [2], {(1, 0)}, 2),
    "no second round": ([0, 1], [2, 3], {(1, 0)}, 3),
    "alternating": ([0, 2], [1, 3], {(0, 0), (1, 1)}, 2),
    "nearer order is shipped": ([0, (1, {"fulfillment_type": "shipped"})], [2], {(0, 0)}, 2),
    "tied scans": ([0], [1, 1], {(0, 0)}, 2),
    "both sides tied": ([0, 0], [1, 1], {(0, 0)}, 3),
    "no address": ([(0, {"customer_email": None})], [(1, {"cust_email": None})], set(), 2),
    "addresses differ in case": ([0], [(1, {"cust_email": "ADDRESSES DIFFER IN CASE"})], {(0, 0)}, 1),
    "address with a space": ([0], [(1, {"cust_email": "address with a space "})], set(), 2),
    "prices written differently": ([0], [(1, {"price_each": "25.0"})], {(0, 0)}, 1),
    "type in another case": ([(0, {"fulfillment_type": "Pickup"})], [1], set(), 2),
    "another SKU": ([0], [(1, {"product_code": "SKU-0002"})], set(), 2),
    "another quantity": ([0], [(1, {"qty": "2"})], set(), 2),
    "another price": ([0], [(1, {"price_each": "25.01"})], set(), 2),
    "no scans": ([0], [], set(), 1),
}


def _rows(case, entries, kind):
    for place, entry in enumerate(entries):
        hours, texts = entry if isinstance(entry, tuple) else (entry, {})
        at = (START + timedelta(microseconds=round(hours * 3_600_000_000))).isoformat()
        if kind == "order":
            row = {"order_id": f"{case}/o{place}", "customer_email": case, "order_timestamp": at,
                   "item_sku": "SKU-0001", "quantity": "1", "unit_price": "25.00", "channel": "online",
                   "fulfillment_type": "pickup"}
        else:
            row = {"txn_id": f"{case}/t{place}", "cust_email": case, "txn_datetime": at, "product_code": "SKU-0001",
                   "qty": "1", "price_each": "25.00", "store_id": "STORE-001"}
        yield tuple((row | texts).values())


@pytest.fixture(scope="module")
def found(spark):
    """Pairs and sales of all cases from one run; each case has an address of its own."""
    orders = [row for case, (entries, *_) in CASES.items() for row in _rows(case, entries, "order")]
    scans = [row for case, (_, entries, *_) in CASES.items() for row in _rows(case, entries, "scan")]
    orders = staging.stage_orders(spark.createDataFrame(orders, text_schema("online_orders")))
    scans = staging.stage_scans(spark.createDataFrame(scans, text_schema("pos_transactions")))
    return (marts.matched_pairs_of(orders, scans).select("order_id", "txn_id").collect(),
            [r.sale_id for r in marts.sales_of(orders, scans).select("sale_id").collect()])


@pytest.mark.parametrize("case", CASES)
def test_case(found, case):
    _, _, pairs, rows = CASES[case]
    own = [(r.order_id, r.txn_id) for r in found[0] if r.order_id.startswith(f"{case}/")]
    assert sorted(own) == sorted((f"{case}/o{o}", f"{case}/t{t}") for o, t in pairs)
    assert sum(sale.startswith(f"{case}/") for sale in found[1]) == rows
