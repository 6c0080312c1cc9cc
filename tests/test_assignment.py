"""Maximum window assignment against brute-force maximum bipartite matching."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from test_matching import ORDER_SCHEMA, SCAN_SCHEMA, WINDOW, brute_force_pairs, random_feeds

from salesrecon.operators import assignment
from salesrecon.plans import diagnostics, marts


def max_matching_size(orders, scans, window=WINDOW) -> int:
    """Size of a maximum matching by augmenting paths over distinct rows."""
    left = sorted({o for o in orders if o[6] == "pickup" and all(v is not None for v in o[:6])},
                  key=repr)
    right = sorted({s for s in scans if all(v is not None for v in s)}, key=repr)
    adj = {i: [j for j, s in enumerate(right)
               if o[2:6] == s[2:6] and timedelta(0) <= s[1] - o[1] <= window]
           for i, o in enumerate(left)}
    owner: dict[int, int] = {}

    def augment(i, seen):
        for j in adj[i]:
            if j in seen:
                continue
            seen.add(j)
            if j not in owner or augment(owner[j], seen):
                owner[j] = i
                return True
        return False

    return sum(augment(i, set()) for i in adj)


def _unique_ids(orders, scans):
    """Keep the first row of each ID so that rows and IDs are the same nodes."""
    def first(rows):
        seen, out = set(), []
        for r in rows:
            if r[0] not in seen:
                seen.add(r[0])
                out.append(r)
        return out
    return first(orders), first(scans)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_assignment_is_maximum(spark, seed):
    orders, scans = _unique_ids(*random_feeds(seed))
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    s = spark.createDataFrame(scans, SCAN_SCHEMA)
    pairs = diagnostics.max_pickup_assignment_of(o, s).collect()
    assert len({p.order_id for p in pairs}) == len(pairs) == len({p.txn_id for p in pairs})
    by_order = {r[0]: r for r in orders}
    by_scan = {r[0]: r for r in scans}
    for p in pairs:
        order, scan = by_order[p.order_id], by_scan[p.txn_id]
        assert order[6] == "pickup" and order[2:6] == scan[2:6]
        assert timedelta(0) <= scan[1] - order[1] <= WINDOW
        assert p.lag_seconds == int((scan[1] - order[1]).total_seconds())
    assert len(pairs) == max_matching_size(orders, scans)
    assert len(pairs) >= len(brute_force_pairs(orders, scans))


def test_a_key_busy_for_weeks_is_assigned_in_full(spark):
    pick, start = random.Random(5), datetime(2026, 3, 1)
    details = ("guest@example.com", "SKU-1", 1, Decimal("5.00"))
    hours = lambda n, first: [start + timedelta(hours=first + pick.randint(0, 30 * 24)) for _ in range(n)]
    # A flood of scans in the second month keeps the queue short; the first month leaves orders over.
    orders = [(f"W{i}", at, *details, "pickup") for i, at in enumerate(hours(300, 0) + hours(150, 720))]
    scans = [(f"P{i}", at, *details) for i, at in enumerate(hours(200, 0) + hours(250, 720))]
    pairs = diagnostics.max_pickup_assignment_of(spark.createDataFrame(orders, ORDER_SCHEMA),
                                                 spark.createDataFrame(scans, SCAN_SCHEMA)).collect()
    assert len({p.order_id for p in pairs}) == len(pairs) == len({p.txn_id for p in pairs})
    assert all(timedelta(0) <= p.txn_ts - p.order_ts <= WINDOW for p in pairs)
    assert len(pairs) == max_matching_size(orders, scans)


@pytest.mark.parametrize("seed", [1, 3])
def test_assignment_gain_is_set_difference(spark, seed):
    orders, scans = _unique_ids(*random_feeds(seed))
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    s = spark.createDataFrame(scans, SCAN_SCHEMA)
    assigned = {(p.order_id, p.txn_id) for p in diagnostics.max_pickup_assignment_of(o, s).collect()}
    mutual = brute_force_pairs(orders, scans)
    mutual_orders = {m[0] for m in mutual}
    mutual_scans = {m[2] for m in mutual}
    expected = {(oid, tid, tid in mutual_scans) for oid, tid in assigned if oid not in mutual_orders}
    got = diagnostics.assignment_gain_of(o, s).collect()
    assert len(got) == len(expected)
    assert {(g.order_id, g.txn_id, g.scan_in_mutual) for g in got} == expected


def test_rows_that_lose_a_repeated_id_are_paired_again(spark):
    at = datetime(2026, 3, 1)
    order = lambda oid, sku, hour: (oid, at + timedelta(hours=hour), "a@example.com", sku, 1,
                                    Decimal("5.00"), "pickup")
    scan = lambda tid, sku, hour: (tid, at + timedelta(hours=hour), "a@example.com", sku, 1, Decimal("5.00"))
    # P1 was recorded under two SKUs. It goes to the closer W2, and W1 is left with P2.
    rows = ([order("W1", "SKU-1", 0), order("W2", "SKU-2", 4)],
            [scan("P1", "SKU-1", 5), scan("P1", "SKU-2", 5), scan("P2", "SKU-1", 6)])
    pairs = diagnostics.max_pickup_assignment_of(
        *(spark.createDataFrame(side, schema) for side, schema in zip(rows, (ORDER_SCHEMA, SCAN_SCHEMA))))
    assert {(p.order_id, p.txn_id) for p in pairs.collect()} == {("W1", "P2"), ("W2", "P1")}


def test_only_rows_within_reach_of_the_other_kind_are_swept(spark):
    at = lambda day: datetime(2026, 3, day)
    orders = spark.createDataFrame([("W1", "a", at(2)), ("W1", "a", at(2)), ("W2", "b", at(2)), ("W3", "c", at(2))],
                                   "order_id string, k string, order_ts timestamp_ntz")
    scans = spark.createDataFrame([("P1", "a", at(4)), ("P2", "a", at(20)), ("P3", "c", at(9)), ("P4", "d", at(2))],
                                  "txn_id string, k string, txn_ts timestamp_ntz")
    events = assignment.pairable_events(orders, scans, ["k"], marts.ORDER_SIDE, marts.SCAN_SIDE, WINDOW)
    assert sorted(r["id"] for r in events.collect()) == ["P1", "W1"]
