"""The copy-scan score: held-out quality, coverage and repeatability."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from conftest import data_root
from salesrecon.plans import classifier, staging


def test_features_equal_counted_pairs(spark):
    pick, start = random.Random(8), datetime(2026, 3, 1)
    moment = lambda: start + timedelta(hours=pick.randint(0, 800), minutes=pick.choice((0, 0, 30)))
    orders = [(pick.choice("ab"), moment(), pick.random() < 0.5) for _ in range(120)]
    scans = [(f"P{i}", pick.choice("abc"), moment()) for i in range(80)]
    scans += [("edge", "d", start), ("none", None, start)]
    orders += [("d", start - timedelta(hours=h), True) for h in (-72, 0, 48, 240, 241)]
    got = classifier._near(spark.createDataFrame(orders, "k string, order_ts timestamp_ntz, pickup boolean"),
                           spark.createDataFrame(scans, "txn_id string, k string, txn_ts timestamp_ntz"), ["k"], "x")
    found = {r["txn_id"]: r for r in got.collect()}
    for txn, key, ts in scans:
        lags = [((ts - at).total_seconds() / 3600, pickup) for k, at, pickup in orders if k == key]
        lags = [(lag, pickup) for lag, pickup in lags if -72 <= lag <= 240]
        inside = [pickup for lag, pickup in lags if 0 <= lag <= 48]
        want = (len(inside), sum(inside), len(lags), sum(p for _, p in lags) - sum(inside))
        row = found.get(txn)
        have = (row["x_orders_in_window"], row["x_pickups_in_window"], row["x_orders_near"],
                row["x_pickups_near"]) if row else (0, 0, 0, 0)
        assert have == want, txn
        nearest = row and row["x_nearest"]
        assert (nearest is None) == (not lags) and (not lags or abs(nearest) == min(abs(lag) for lag, _ in lags))


def test_orders_and_scans_are_shuffled_once_for_their_counts(spark):
    orders = spark.createDataFrame([("a", "b", datetime(2026, 3, 1), True)],
                                   "k string, m string, order_ts timestamp_ntz, pickup boolean")
    scans = spark.createDataFrame([("P1", "a", "b", datetime(2026, 3, 2)), ("P2", "a", None, datetime(2026, 3, 2))],
                                  "txn_id string, k string, m string, txn_ts timestamp_ntz")
    near = classifier._near(orders, scans, ["k"], "x", {"y": ["m"]})
    plan = near._jdf.queryExecution().executedPlan().toString()
    # One shuffle for both kinds of counts, one to add them up per scan ID.
    assert plan.count("Exchange hashpartitioning") == 2
    got = {r["txn_id"]: (r["x_orders_in_window"], r["y_orders_in_window"]) for r in near.collect()}
    assert got == {"P1": (1, 1), "P2": (1, None)}


def test_held_out_auc_and_coverage(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    scored, labelled = classifier.train_and_score(spark, data_dir)
    assert classifier.holdout_auc(labelled) >= 0.95
    ids = staging.stage_pos_transactions(spark, data_dir).where(F.col("txn_id").isNotNull()) \
        .select("txn_id").distinct()
    assert scored.count() == ids.count() == scored.select("txn_id").distinct().count()
    assert scored.join(ids, "txn_id", "left_anti").count() == 0
    bounds = scored.agg(F.min("copy_score"), F.max("copy_score")).first()
    assert 0.0 <= bounds[0] and bounds[1] <= 1.0
    again, _ = classifier.train_and_score(spark, data_dir)
    assert scored.exceptAll(again).count() == 0


def test_holdout_report_reads_stored_scores(spark):
    report = classifier.copy_classifier_holdout(spark, os.path.join(data_root(), "sf0.01"))
    assert report.inputFiles() and all("/held_out/" in file for file in report.inputFiles())
    row = report.first()
    assert row["area_under_roc"] >= 0.95 and 0 < row["held_out_copies"] < row["held_out_labels"]
