"""Write-audit-publish: only a run whose checks all pass replaces the published marts."""

from __future__ import annotations

import pytest

from salesrecon.plans import checks, staging
from salesrecon.sources.tables import FEED_COLUMNS, text_schema

CLEAN = {
    "online_orders": [
        ("W1", "a@example.com", "2026-07-01T10:00:00", "SKU-1", "1", "5.00", "web", "pickup"),
        ("W2", "b@example.com", "2026-07-01T11:00:00", "SKU-2", "2", "7.50", "app", "ship")],
    "pos_transactions": [
        ("P1", "a@example.com", "2026-07-02T10:00:00", "SKU-1", "1", "5.00", "S1"),
        ("P2", "b@example.com", "2026-07-03T10:00:00", "SKU-3", "1", "2.00", "S1")],
    "loyalty_members": [
        ("L1", "a@example.com", "Ann", "2025-01-01", "gold"),
        ("L2", "b@example.com", "Bo", "2025-01-02", "bronze")],
}


def _write_feeds(spark, folder, feeds):
    for feed, rows in feeds.items():
        spark.createDataFrame(rows, text_schema(feed)).write.parquet(f"{folder}/{feed}.parquet")


def test_supplied_count_decides_reconciliation(spark):
    sales = spark.range(3)
    checks.require_passed(checks.reconcile_counts(sales, None, None, expected=3))
    with pytest.raises(checks.ChecksFailed):
        checks.require_passed(checks.reconcile_counts(sales, None, None, expected=4))


def _write_csv(path, feed, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\r\n".join(map(",".join, [FEED_COLUMNS[feed], *rows])), encoding="utf-8", newline="")


def test_rejected_rows_are_stored_beside_the_staged(spark, tmp_path):
    feeds = dict(CLEAN, online_orders=[*CLEAN["online_orders"], ("W3", None, "n/a", None, "1", "1", None, None)])
    _write_feeds(spark, str(tmp_path), feeds)
    assert staging.stage_online_orders(spark, str(tmp_path)).count() == 2
    rows = staging.staging_quarantine(spark, str(tmp_path))
    assert [(r.record_id, r.raw_value) for r in rows.collect()] == [("W3", "n/a")]
    assert all("/quarantine/" in f for f in rows.inputFiles())
