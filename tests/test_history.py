"""Changes per delivery day against the sales table rebuilt after each of them."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from test_merge import FILES_SCHEMA, ORDER_HEADER, SCAN_HEADER

from salesrecon.plans import history, ingest, marts, staging
from salesrecon.sources import deliveries
from salesrecon.sources.tables import text_schema

DAYS = [date(2026, 7, 1 + i) for i in range(3)]
FEEDS = ("online_orders", "pos_transactions")


def _order(pick, number):
    at = datetime(2026, 6, 30) + timedelta(hours=pick.randrange(72))
    return (number and f"W{number}", pick.choice(["g@example.com", "G@example.com", ""]), at.isoformat(), "SKU-1",
            pick.choice(["1", "1", "2", "x"]), pick.choice(["5.00", "5.0"]), "online",
            pick.choice(["pickup", "pickup", "shipped"]))


def _scan(pick, number):
    at = datetime(2026, 6, 30) + timedelta(hours=pick.randrange(110))
    return (number and f"P{number}", "g@example.com", at.isoformat(), "SKU-1", pick.choice(["1", "1", "2"]), "5.00",
            "STORE-001")


@pytest.fixture(scope="module")
def feeds(spark):
    """Raw tables and files made up for the test: few IDs, sent again changed and unchanged."""
    pick = random.Random(3)
    make = dict(zip(FEEDS, (_order, _scan)))
    raw = {f: [make[f](pick, i) for i in [*range(15), *range(3)]] for f in FEEDS}
    files = []
    for day in DAYS:
        for feed, header in zip(FEEDS, (ORDER_HEADER, SCAN_HEADER)):
            rows = [make[feed](pick, pick.randrange(25)) for _ in range(8)] + raw[feed][-2:]
            body = "\n".join([header, *(",".join(v or "" for v in row) for row in rows)])
            files.append((f"{feed}-{day}", feed, datetime.combine(day, datetime.min.time()), body))
    files.append(("late", "online_orders", datetime(2026, 7, 3, 12), ORDER_HEADER))
    files.append(("bad", "online_orders", datetime(2026, 7, 9), "wrong"))
    return ({f: spark.createDataFrame(rows, text_schema(f)) for f, rows in raw.items()},
            spark.createDataFrame(files, FILES_SCHEMA).cache())


def _merged(raw, files, feed):
    return ingest.merged_feed_of(raw, files, feed)


def _appended(raw, files, feed):
    return raw.unionByName(deliveries.delivered_records(files, feed).select(*raw.columns))


@pytest.mark.parametrize("lives, rule", [(history.merged_lives, _merged), (history.appended_lives, _appended)])
def test_changes_equal_rebuilds(spark, feeds, lives, rule):
    raw, files = feeds
    changes = history.sales_changes(
        *(lives(raw[f], deliveries.delivered_records(files, f), f) for f in FEEDS)).cache()
    found = [row.asDict() for row in changes.collect()]
    restated = {(r.delivery_date, r.sale_date): tuple(r)[2:] for r in history.restated_days_of(changes).collect()}
    listed = Counter(tuple(r) for r in history.change_rows(changes).collect())
    before = None
    for day in [ingest.RAW_DAY, *DAYS]:
        sent = files.where(F.to_date("delivered_at") <= F.lit(day))
        orders, scans = (rule(raw[f], sent, f) for f in FEEDS)
        sales = Counter(map(tuple, marts.sales_of(staging.stage_orders(orders), staging.stage_scans(scans)).collect()))
        state = Counter()
        for row in found:
            if row["delivery_date"] <= day:
                state[tuple(row[c] for c in marts.SALES_COLUMNS)] += row["copies"]
        assert +state == sales and not -state
        if before is not None:
            for change, rows in (("added", sales - before), ("removed", before - sales)):
                assert {r[2:]: n for r, n in listed.items() if r[:2] == (day, change)} == rows
            for sale_day in {r[6].date() for r in before}:
                old, new = ([r for r in s.elements() if r[6].date() == sale_day] for s in (before, sales))
                expected = None if Counter(old) == Counter(new) else (
                    len(old), len(new), sum(r[5] for r in old), sum(r[5] for r in new) if new else None)
                assert restated.pop((day, sale_day), None) == expected
        before = sales
    assert not restated and any(change == "removed" for _, change, *_ in listed)


def test_report_counts_files_and_replaced_rows(spark, feeds):
    raw, files = feeds
    parsed = deliveries.parse_deliveries(files)
    lives = [history.merged_lives(raw[f], deliveries.feed_records(parsed, f), f) for f in FEEDS]
    report = {r.delivery_date: tuple(r)[1:] for r in
              history.batch_report_of(parsed, lives, history.sales_changes(*lives)).collect()}
    assert sorted(report) == DAYS  # the rejected file makes no day of its own
    held = [{}, {}]
    for day in [None, *DAYS]:
        sent = files.where(F.to_date("delivered_at") <= F.lit(day)) if day else files.limit(0)
        tables = [_merged(raw[f], sent, f) for f in FEEDS]
        now = [{r[0]: tuple(r) for r in t.collect() if r[0]} for t in tables]
        if day:
            replaced = sum(row != new[i] for old, new in zip(held, now) for i, row in old.items())
            rows = marts.sales_of(staging.stage_orders(tables[0]), staging.stage_scans(tables[1])).count()
            assert report[day] == (3 if day == DAYS[-1] else 2, replaced, rows)
        held = now
