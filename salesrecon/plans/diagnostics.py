"""Diagnostics of the pickup match: what it pairs, what it leaves, how it scales.

They answer the questions a reviewer of the deduplication asks: which pickups
were never absorbed, which scans fell just outside the window, how sensitive
the result is to the 48-hour choice, which keys concentrate the matching work,
and how the rule scores against audited scans.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrecon.operators import assignment, matching
from salesrecon.plans import marts, staging
from salesrecon.plans.marts import MART_CTES, MATCH_KEYS, match_ctes_sql
from salesrecon.plans.reports import flag_ids
from salesrecon.plans.staging import STAGED_CTES
from salesrecon.session import checkpoint_dir
from salesrecon.sources.tables import read_table


def _staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (staging.stage_online_orders(spark, data_dir),
            staging.stage_pos_transactions(spark, data_dir))


def rescanned_pickups_of(ranked: DataFrame) -> DataFrame:
    pairs = ranked.where((F.col("rn_per_order") == 1) & (F.col("rn_per_txn") == 1))
    matched_ids = pairs.select("txn_id").distinct()
    others = (ranked.select("order_id", "txn_id").join(matched_ids, "txn_id", "left_anti")
              .groupBy("order_id").agg(F.count_distinct("txn_id").alias("extra_scans")))
    return (pairs.select("order_id", F.col("txn_id").alias("matched_txn_id"))
            .join(others, "order_id", "inner"))


def rescanned_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pickup orders with further candidate scans left in the sales table."""
    return rescanned_pickups_of(marts.candidate_ranks_of(*_staged(spark, data_dir)))


RESCANNED_PICKUPS_SQL = f"""
WITH {MART_CTES},
others AS (SELECT order_id, count(DISTINCT txn_id) AS extra_scans FROM ranked
           WHERE txn_id NOT IN (SELECT txn_id FROM int_pos_matched) GROUP BY order_id)
SELECT p.order_id, p.txn_id AS matched_txn_id, o.extra_scans
FROM matched_pairs p JOIN others o ON p.order_id = o.order_id"""

PICKUP_COLUMNS = ["order_id", "customer_email", "order_ts", "sku", "quantity", "unit_price"]


def unscanned_pickups_of(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    pickups = marts.pickup_orders(orders).select(*PICKUP_COLUMNS).distinct()
    matched_orders = pairs.select("order_id").distinct()
    keyed = pickups.where(F.col("order_id").isNotNull()).join(matched_orders, "order_id", "left_anti")
    return keyed.select(*PICKUP_COLUMNS).unionByName(pickups.where(F.col("order_id").isNull()))


def unscanned_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pickup orders that no scan absorbed."""
    orders, scans = _staged(spark, data_dir)
    return unscanned_pickups_of(orders, marts.matched_pairs_of(orders, scans))


UNSCANNED_PICKUPS_SQL = f"""
WITH {MART_CTES}
SELECT DISTINCT {', '.join(PICKUP_COLUMNS)} FROM stg_online_orders o
WHERE fulfillment_type = 'pickup'
  AND (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM matched_pairs))"""

NEAR_EARLY = timedelta(hours=3)
NEAR_LATE = timedelta(days=7)


def window_near_misses_of(orders: DataFrame, scans: DataFrame, pairs: DataFrame,
                          window: timedelta = marts.PICKUP_WINDOW) -> DataFrame:
    left = marts.pickup_orders(orders).join(pairs.select("order_id"), "order_id", "left_anti")
    right = scans.join(pairs.select("txn_id"), "txn_id", "left_anti")
    near = matching.candidate_pairs(left, right, MATCH_KEYS, marts.ORDER_SIDE, marts.SCAN_SIDE,
                                    -NEAR_EARLY, NEAR_LATE)
    lag_us = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("txn_ts"))
    window_us = int(window / timedelta(microseconds=1))
    return (near.where((lag_us < 0) | (lag_us > window_us))
            .select("order_id", "txn_id",
                    F.timestamp_diff("MINUTE", F.col("order_ts"), F.col("txn_ts")).alias("lag_minutes")))


def window_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched pickups and scans with equal details up to 3 hours early or 7 days late."""
    orders, scans = _staged(spark, data_dir)
    return window_near_misses_of(orders, scans, marts.matched_pairs_of(orders, scans))


WINDOW_NEAR_MISSES_SQL = f"""
WITH {MART_CTES},
o AS (SELECT * FROM m_orders WHERE order_id NOT IN (SELECT order_id FROM matched_pairs)),
s AS (SELECT * FROM m_scans WHERE txn_id NOT IN (SELECT txn_id FROM int_pos_matched)),
p AS (SELECT o.order_id, s.txn_id, epoch_us(s.txn_ts - o.order_ts) AS lag_us
      FROM o JOIN s ON {' AND '.join(f'o.{k} = s.{k}' for k in MATCH_KEYS)})
SELECT order_id, txn_id, CAST(trunc(lag_us / 60000000.0) AS BIGINT) AS lag_minutes FROM p
WHERE (lag_us >= -3 * 3600000000 AND lag_us < 0) OR (lag_us > 48 * 3600000000 AND lag_us <= 7 * 86400000000)"""

# Window lengths, in hours, over which the match is re-run.
SWEEP_HOURS = [0, 6, 12, 24, 36, 48, 72, 96, 168]


def tolerance_sweep_of(orders: DataFrame, scans: DataFrame, hours: list[int] = SWEEP_HOURS) -> DataFrame:
    """Matched scans for each window length, from one band join at the widest window.

    Each candidate pair is fanned out to every window that contains its lag,
    and the two rankings are partitioned by window and ID, so all windows are
    solved by one join and two shuffles instead of one full match each.
    """
    pairs = marts.match_candidates_of(orders, scans, timedelta(hours=max(hours)))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("txn_ts"))
    fits = [F.when(lag_us <= h * 3_600_000_000, F.lit(h)) for h in hours]
    fanned = pairs.withColumn("tolerance_hours", F.explode(F.array_compact(F.array(*fits))))
    extra = [F.col(c).asc() for c in MATCH_KEYS]
    per_order = Window.partitionBy("tolerance_hours", "order_id").orderBy(
        F.col("txn_ts").asc(), F.col("txn_id").asc(), F.col("order_ts").asc(), *extra)
    per_txn = Window.partitionBy("tolerance_hours", "txn_id").orderBy(
        F.col("order_ts").desc(), F.col("order_id").asc(), F.col("txn_ts").asc(), *extra)
    ranked = (fanned.withColumn("a", F.row_number().over(per_order))
              .withColumn("b", F.row_number().over(per_txn)))
    counts = (ranked.where((F.col("a") == 1) & (F.col("b") == 1))
              .groupBy("tolerance_hours").agg(F.count_distinct("txn_id").alias("matched_scans")))
    spark = orders.sparkSession
    grid = spark.createDataFrame([(h,) for h in hours], "tolerance_hours int")
    return (grid.join(counts, "tolerance_hours", "left")
            .select("tolerance_hours",
                    F.coalesce(F.col("matched_scans"), F.lit(0)).cast("bigint").alias("matched_scans")))


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans the match removes for window lengths from 0 hours to 7 days."""
    return tolerance_sweep_of(*_staged(spark, data_dir))


def _sweep_sql() -> str:
    parts = []
    for h in SWEEP_HOURS:
        parts.append(f"SELECT {h} AS tolerance_hours, (WITH {STAGED_CTES}, {match_ctes_sql(h)} "
                     f"SELECT count(*) FROM int_pos_matched) AS matched_scans")
    body = " UNION ALL ".join(parts)
    return f"SELECT CAST(tolerance_hours AS INTEGER) AS tolerance_hours, matched_scans FROM ({body})"


TOLERANCE_SWEEP_SQL = _sweep_sql()


def candidate_hot_keys_of(pairs: DataFrame, n: int = 20) -> DataFrame:
    per_key = pairs.groupBy(*MATCH_KEYS).agg(
        F.count(F.lit(1)).alias("candidate_pairs"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("txn_id").alias("scans"))
    return per_key.orderBy(F.desc("candidate_pairs"), *[F.asc(k) for k in MATCH_KEYS]).limit(n)


def candidate_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty match keys with the most candidate pairs."""
    return candidate_hot_keys_of(marts.match_candidates_of(*_staged(spark, data_dir)))


CANDIDATE_HOT_KEYS_SQL = f"""
WITH {MART_CTES}
SELECT {', '.join(MATCH_KEYS)}, count(*) AS candidate_pairs, count(DISTINCT order_id) AS orders,
       count(DISTINCT txn_id) AS scans
FROM candidates GROUP BY {', '.join(MATCH_KEYS)}
ORDER BY candidate_pairs DESC, {', '.join(MATCH_KEYS)} LIMIT 20"""


def iterative_rematch_of(orders: DataFrame, scans: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Repeat the mutual match on the candidates left after removing paired IDs.

    The candidate set is built once; each round drops pairs that touch an ID
    paired earlier, re-ranks and keeps pairs first on both sides. Each round's
    remainder is checkpointed to the shared folder so that lineage stays short.
    The loop ends after the first round that adds no pair (or ``max_rounds``).
    """
    spark = orders.sparkSession
    checkpoint_dir(spark)
    remaining = marts.match_candidates_of(orders, scans).checkpoint()
    found = None
    round_no = 0
    while max_rounds is None or round_no < max_rounds:
        round_no += 1
        ranked = matching.rank_candidates(remaining, marts.ORDER_SIDE, marts.SCAN_SIDE, MATCH_KEYS)
        new = (matching.mutual_first(ranked).select("order_id", "txn_id")
               .withColumn("round", F.lit(round_no)).checkpoint())
        if new.isEmpty():
            break
        found = new if found is None else found.unionByName(new)
        remaining = (remaining.join(new.select("order_id"), "order_id", "left_anti")
                     .join(new.select("txn_id"), "txn_id", "left_anti").checkpoint())
    if found is None:
        return spark.createDataFrame([], "order_id string, txn_id string, round int")
    return found


def iterative_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of repeated mutual-match rounds, with the round that formed each."""
    return iterative_rematch_of(*_staged(spark, data_dir))


def match_audit_metrics_of(scans: DataFrame, matched_ids: DataFrame, labels: DataFrame) -> DataFrame:
    known = scans.select("txn_id").where(F.col("txn_id").isNotNull()).distinct()
    labelled = labels.join(known, "txn_id", "left_semi")
    flagged = flag_ids(labelled, matched_ids, "txn_id", "predicted")
    copy = F.col("is_copy") == 1
    counts = flagged.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(copy & F.col("predicted")).alias("true_pos"),
        F.count_if(~copy & F.col("predicted")).alias("false_pos"),
        F.count_if(copy & ~F.col("predicted")).alias("false_neg"),
        F.count_if(~copy & ~F.col("predicted")).alias("true_neg"))
    tp, fp, fn = F.col("true_pos"), F.col("false_pos"), F.col("false_neg")
    return counts.select(
        "labelled", "true_pos", "false_pos", "false_neg", "true_neg",
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"))


def match_audit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the window match against audited scan labels."""
    orders, scans = _staged(spark, data_dir)
    return match_audit_metrics_of(scans, marts.matched_ids_of(orders, scans),
                                  read_table(spark, data_dir, "scan_labels"))


MATCH_AUDIT_METRICS_SQL = f"""
WITH {MART_CTES},
l AS (SELECT *, txn_id IN (SELECT txn_id FROM int_pos_matched) AS predicted FROM scan_labels
      WHERE txn_id IN (SELECT txn_id FROM stg_pos_transactions)),
c AS (SELECT count(*) AS labelled,
             count(*) FILTER (WHERE is_copy = 1 AND predicted) AS true_pos,
             count(*) FILTER (WHERE is_copy <> 1 AND predicted) AS false_pos,
             count(*) FILTER (WHERE is_copy = 1 AND NOT predicted) AS false_neg,
             count(*) FILTER (WHERE is_copy <> 1 AND NOT predicted) AS true_neg FROM l)
SELECT *, CASE WHEN true_pos + false_pos = 0 THEN NULL ELSE CAST(true_pos AS DOUBLE) / (true_pos + false_pos) END AS precision,
          CASE WHEN true_pos + false_neg = 0 THEN NULL ELSE CAST(true_pos AS DOUBLE) / (true_pos + false_neg) END AS recall
FROM c"""



def max_pickup_assignment_of(orders: DataFrame, scans: DataFrame,
                             window: timedelta = marts.PICKUP_WINDOW) -> DataFrame:
    """A maximum one-to-one assignment of pickup orders to scans within the window.

    Unlike the mutual nearest pass, an order whose nearest scan is taken falls
    back to its next scan, so as many pairs form as the window allows.
    """
    return assignment.max_window_assignment(marts.pickup_orders(orders), scans, marts.MATCH_KEYS,
                                            marts.ORDER_SIDE, marts.SCAN_SIDE, window)


def max_pickup_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup orders paired with scans by a maximum assignment within 48 hours."""
    return max_pickup_assignment_of(*_staged(spark, data_dir))


def assignment_gain_of(orders: DataFrame, scans: DataFrame,
                       window: timedelta = marts.PICKUP_WINDOW) -> DataFrame:
    """Pairs of the maximum assignment whose order the mutual nearest pass leaves unpaired.

    Each row is a pickup the stricter rule would keep as a duplicate sale, with
    the scan the assignment absorbs instead; ``scan_in_mutual`` tells whether
    the mutual pass already gave that scan to another order, i.e. whether the
    gain comes from re-pairing rather than from a scan nobody claimed. Both
    sides are keyed by ID, so the comparison is two shuffle joins on IDs.
    """
    mutual = marts.matched_pairs_of(orders, scans, window)
    gained = (max_pickup_assignment_of(orders, scans, window)
              .join(mutual.select("order_id").distinct(), "order_id", "left_anti"))
    taken = mutual.select("txn_id").distinct().withColumn("scan_in_mutual", F.lit(True))
    return (gained.join(taken, "txn_id", "left")
            .select("order_id", "order_ts", "txn_id", "txn_ts", "lag_seconds",
                    F.coalesce(F.col("scan_in_mutual"), F.lit(False)).alias("scan_in_mutual")))


def assignment_vs_mutual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup orders the maximum assignment pairs but the mutual nearest pass does not."""
    return assignment_gain_of(*_staged(spark, data_dir))
