"""The bucketed band join and mutual nearest match against a brute-force match.

Rows are built here with a tight key space, so keys are heavily contended:
one hot buyer, repeated IDs with other values, exact window edges, pairs that
straddle time-bucket boundaries, and NULLs in every match column.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from helpers import assert_same_bag

from salesrecon.operators import matching
from salesrecon.plans import marts

ORDER_SCHEMA = ("order_id string, order_ts timestamp_ntz, customer_email string, sku string, "
                "quantity int, unit_price decimal(18,2), fulfillment_type string")
SCAN_SCHEMA = ("txn_id string, txn_ts timestamp_ntz, customer_email string, sku string, "
               "quantity int, unit_price decimal(18,2)")
KEYS = ["customer_email", "sku", "quantity", "unit_price"]
WINDOW = timedelta(hours=48)
START = datetime(2026, 3, 1)


def brute_force_pairs(orders, scans, window=WINDOW):
    """Mutual nearest pairs by the rule, computed pair by pair in Python."""
    cands = set()
    for o in orders:
        if o[6] != "pickup" or any(v is None for v in o[:6]):
            continue
        for s in scans:
            if any(v is None for v in s):
                continue
            if o[2:6] == s[2:6] and timedelta(0) <= s[1] - o[1] <= window:
                cands.add((o[0], o[1], s[0], s[1], *o[2:6]))
    best_scan, best_order = {}, {}
    for c in sorted(cands, key=lambda c: (c[3], c[2], c[1], c[4:])):
        best_scan.setdefault(c[0], c)
    for c in sorted(cands, key=lambda c: (-c[1].timestamp(), c[0], c[3], c[4:])):
        best_order.setdefault(c[2], c)
    return [(c[0], c[1], c[2], c[3], int((c[3] - c[1]).total_seconds() // 1))
            for c in cands if best_scan[c[0]] == c and best_order[c[2]] == c]


def random_feeds(seed: int):
    rng = random.Random(seed)
    emails = ["guest@example.com", "guest@example.com", "a@example.com", "b@example.com", None]
    skus = ["SKU-1", "SKU-2"]
    prices = [Decimal("5.00"), Decimal("7.50")]

    def key():
        return (rng.choice(emails), rng.choice(skus), rng.choice([1, 2]), rng.choice(prices))

    orders, scans = [], []
    for i in range(160):
        oid = f"WEB-{rng.randrange(120)}"
        ts = START + timedelta(minutes=rng.randrange(60 * 24 * 8))
        kind = rng.choice(["pickup", "pickup", "pickup", "ship", None])
        orders.append((oid, ts, *key(), kind))
    for i in range(160):
        tid = f"POS-{rng.randrange(120)}"
        if rng.random() < 0.6:
            base = rng.choice(orders)
            lag = rng.choice([timedelta(0), WINDOW, WINDOW + timedelta(seconds=1),
                              timedelta(minutes=rng.randrange(60 * 60))])
            scans.append((tid, base[1] + lag if base[1] else None, *base[2:6]))
        else:
            scans.append((tid, START + timedelta(minutes=rng.randrange(60 * 24 * 8)), *key()))
    orders.append((None, START, "a@example.com", "SKU-1", 1, prices[0], "pickup"))
    scans.append(("POS-null-ts", None, "a@example.com", "SKU-1", 1, prices[0]))
    return orders, scans


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mutual_match_equals_brute_force(spark, seed):
    orders, scans = random_feeds(seed)
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    s = spark.createDataFrame(scans, SCAN_SCHEMA)
    actual = marts.matched_pairs_of(o, s).collect()
    expected = brute_force_pairs(orders, scans)
    assert expected, "the built rows should form some pairs"
    assert_same_bag(actual, expected)


def test_window_edges_and_one_to_one(spark):
    t = START
    k = ("x@example.com", "SKU-1", 1, Decimal("5.00"))
    orders = [("O1", t, *k, "pickup"), ("O2", t + timedelta(hours=1), *k, "pickup")]
    scans = [("S1", t + WINDOW, *k), ("S2", t + timedelta(hours=1), *k),
             ("S3", t + WINDOW + timedelta(hours=1, seconds=1), *k)]
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    s = spark.createDataFrame(scans, SCAN_SCHEMA)
    pairs = {(r.order_id, r.txn_id) for r in marts.matched_pairs_of(o, s).collect()}
    # S2 is nearest for O1 and O2's latest order is O2: only O2-S2 is mutual; O1's
    # nearest scan is taken, and a single pass does not pair O1 again.
    assert pairs == {("O2", "S2")}
    assert sorted(map(tuple, brute_force_pairs(orders, scans))) == sorted(
        map(tuple, marts.matched_pairs_of(o, s).collect()))


@pytest.mark.parametrize("seed", [4, 5])
def test_busy_key_with_equal_times_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = [("guest@example.com", "SKU-1", 1, Decimal("5.00")), ("guest@example.com", "SKU-1", 2, Decimal("5.00"))]

    def rows(name, *more):
        # Few distinct times, so that several orders and scans of a key share one.
        return [(f"{name}-{rng.randrange(200)}", START + timedelta(hours=12 * rng.randrange(30)),
                 *rng.choice(keys), *more) for _ in range(150)]

    orders, scans = rows("WEB", "pickup"), rows("POS")
    actual = marts.matched_pairs_of(spark.createDataFrame(orders * 2, ORDER_SCHEMA),
                                    spark.createDataFrame(scans * 2, SCAN_SCHEMA)).collect()
    expected = brute_force_pairs(orders, scans)
    assert expected
    assert_same_bag(actual, expected)


def test_sweep_keeps_few_of_many_pairs(spark):
    key = ("guest@example.com", "SKU-1", 1, Decimal("5.00"))
    orders = spark.createDataFrame([(f"O{i}", START + timedelta(minutes=i), *key, "pickup") for i in range(300)],
                                   ORDER_SCHEMA)
    scans = spark.createDataFrame([(f"S{i}", START + timedelta(minutes=300 + i), *key) for i in range(300)],
                                  SCAN_SCHEMA)
    args = orders, scans, KEYS, marts.ORDER_SIDE, marts.SCAN_SIDE, timedelta(0), WINDOW
    assert matching.candidate_pairs(*args).count() == 90_000
    assert matching.nearest_pairs(*args).count() == 599
    assert [(r[0], r[2]) for r in matching.mutual_nearest_match(*args).collect()] == [("O299", "S0")]
