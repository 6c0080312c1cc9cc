"""Scoring store scans by how likely they repeat an online pickup order.

The window rule removes a scan only when it is the mutual nearest match of a
pickup order with identical details 0 to 48 hours earlier. Audited scans show
copies the rule misses (scanned late or early, a stray space in the address,
a lost race against another scan) and lookalikes it should not remove. This
job learns a score from the audited labels.

Features per scan ID describe the staged orders around it, from 3 days before to
10 days after the order: once by the exact match key, once by a loose key
(address trimmed, SKU). Each gives the nearest signed lag and counts inside and
around the 48-hour window, read off running counts instead of order-scan pairs,
whose number explodes on a shared address; the mutual-match decision is
a feature too. A logistic regression from Spark ML is fitted on labels
audited before the cut-off date and scores every staged scan ID; the area
under the ROC curve on the later labels is reported separately. Features are
Spark expressions and joins, so training and scoring scale with the tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrecon.operators import matching
from salesrecon.plans import marts, staging
from salesrecon.session import checkpoint_dir, materialize, run_dir
from salesrecon.sources.tables import read_table

TRAIN_CUTOFF = date(2026, 8, 1)
NO_MATCH_HOURS = 24.0 * 30


# Order counts a scan needs, each the difference of two running counts: where to read
# the running count (hours from the scan), whether orders at that very time are in it,
# and the sign it has in the 48-hour window and in the whole span.
READINGS = [(-240, False, 0, -1), (-48, False, -1, 0), (0, True, 1, 0), (72, True, 0, 1)]
HOUR = 3_600_000_000
# Width of a time bucket: the whole span.
SPAN = (240 + 72) * HOUR


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(ts))


def _reading(hours: int, place: int, inside: int, near: int) -> Column:
    return F.struct(F.lit(hours * HOUR).cast("long").alias("shift"), F.lit(place).alias("place"),
                    F.lit(inside).alias("inside"), F.lit(near).alias("near"))


def _events(orders: DataFrame, scans: DataFrame, keys: list[str], more: list[str]) -> DataFrame:
    """Orders and readings of scans in time buckets of ``keys``, to be counted bucket by bucket.

    A scan lies in its own bucket and an order in the two that hold all scans it is near.
    Each row is shuffled once; the readings are added where the scan has arrived.
    """
    first = F.floor((_micros("order_ts") - F.lit(72 * HOUR)) / F.lit(SPAN))
    held = orders.select(*keys, *more, _micros("order_ts").alias("ordered"), F.col("pickup").cast("int").alias("pickup"),
                         F.explode(F.array(first, first + 1)).alias("bucket"))
    asked = scans.select("txn_id", *keys, *more, _micros("txn_ts").alias("scanned"),
                         F.floor(_micros("txn_ts") / F.lit(SPAN)).alias("bucket"))
    rows = matching.eligible(held.unionByName(asked, allowMissingColumns=True), keys)
    readings = F.array(*[_reading(hours, 2 if included else 0, inside, near)
                         for hours, included, inside, near in READINGS])
    return (rows.repartition(*keys, "bucket")
            .withColumn("r", F.explode(F.when(F.col("ordered").isNull(), readings)
                                       .otherwise(F.array(_reading(0, 1, 0, 0)))))
            .select("*", "r.*", (F.coalesce("ordered", "scanned") + F.col("r.shift")).alias("at")).drop("r"))


def _with_counts(events: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Each event with the orders and pickups of its keys up to it, and the signed lag to the nearest order."""
    up = (Window.partitionBy(*keys, "bucket").orderBy("at", "place")
          .rowsBetween(Window.unboundedPreceding, 0))
    by = ", ".join(f"`{k}`" for k in [*keys, "bucket"])
    following = F.expr(f"lead(ordered) IGNORE NULLS OVER (PARTITION BY {by} ORDER BY at, place)")
    counted = events.select("*", F.count("ordered").over(up).alias(f"{prefix}_orders"),
                            F.coalesce(F.sum("pickup").over(up), F.lit(0)).alias(f"{prefix}_pickups"),
                            F.max("ordered").over(up).alias("_before"), following.alias("_after"))
    back = (F.col("at") - F.col("_before")) / F.lit(HOUR)
    ahead = (F.col("at") - F.col("_after")) / F.lit(HOUR)
    lag = F.when((back <= 240) & (F.coalesce(ahead < -72, F.lit(True)) | (back <= -ahead)), back
                 ).when(ahead >= -72, ahead)
    return counted.withColumn(f"{prefix}_lag", F.when(F.col("shift") == 0, lag)).drop("_before", "_after")


def _near(orders: DataFrame, scans: DataFrame, keys: list[str], prefix: str,
          finer: dict[str, list[str]] | None = None) -> DataFrame:
    """Per scan ID: nearest signed lag in hours, and counts of orders in and around the window.

    ``finer`` names further prefixes with the keys they have besides ``keys``. Rows that agree on
    those lie together already, so all prefixes are counted after the same shuffle.
    """
    kinds = {prefix: []} | (finer or {})
    found = _events(orders, scans, keys, sorted({k for more in kinds.values() for k in more}))
    for name, more in kinds.items():
        found = _with_counts(found, [*keys, *more], name)
    inside, near, totals = F.col("inside"), F.col("near"), []
    for name, more in kinds.items():
        # A NULL key matches nothing.
        complete = F.lit(True)
        for key in more:
            complete = complete & F.col(key).isNotNull()
        lag, pickups, held = (F.when(complete, F.col(f"{name}_{n}")) for n in ("lag", "pickups", "orders"))
        totals += [F.min_by(lag, F.abs(lag)).alias(f"{name}_nearest"),
                   F.sum(inside * pickups).alias(f"{name}_pickups_in_window"),
                   F.sum(inside * held).alias(f"{name}_orders_in_window"),
                   F.sum((near - inside) * pickups).alias(f"{name}_pickups_near"),
                   F.sum(near * held).alias(f"{name}_orders_near")]
    return found.where("ordered is null").groupBy("txn_id").agg(*totals)


FEATURES = ["exact_found", "exact_nearest", "exact_in_window", "exact_pickups_in_window",
            "exact_orders_in_window", "exact_pickups_near", "exact_orders_near",
            "loose_found", "loose_nearest", "loose_in_window", "loose_pickups_in_window",
            "loose_orders_in_window", "loose_pickups_near", "loose_orders_near", "matched"]


def scan_features(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """One feature row per distinct non-NULL scan ID of the staged scans."""
    o = orders.where(F.col("order_id").isNotNull() & F.col("order_ts").isNotNull()).withColumn(
        "pickup", F.coalesce(F.col("fulfillment_type") == "pickup", F.lit(False)))
    s = scans.where(F.col("txn_id").isNotNull() & F.col("txn_ts").isNotNull())
    o, s = (rows.withColumn("loose_email", F.trim("customer_email")) for rows in (o, s))
    near = _near(o, s, ["loose_email", "sku"], "loose", {"exact": ["customer_email", "quantity", "unit_price"]})
    matched = marts.matched_ids_of(orders, scans).withColumn("matched", F.lit(1.0))
    ids = scans.where(F.col("txn_id").isNotNull()).select("txn_id").distinct()
    feats = ids.join(near, "txn_id", "left").join(matched, "txn_id", "left")
    cols = [F.col("txn_id")]
    for prefix in ("exact", "loose"):
        nearest = F.col(f"{prefix}_nearest")
        cols += [nearest.isNotNull().cast("double").alias(f"{prefix}_found"),
                 F.coalesce(F.abs(nearest), F.lit(NO_MATCH_HOURS)).alias(f"{prefix}_nearest"),
                 F.coalesce((nearest >= 0) & (nearest <= 48), F.lit(False)).cast("double")
                 .alias(f"{prefix}_in_window")]
        cols += [F.coalesce(F.col(f"{prefix}_{c}"), F.lit(0)).cast("double").alias(f"{prefix}_{c}")
                 for c in ("pickups_in_window", "orders_in_window", "pickups_near", "orders_near")]
    cols.append(F.coalesce(F.col("matched"), F.lit(0.0)).alias("matched"))
    return feats.select(*cols)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scan_labels").select(
        "txn_id", F.col("is_copy").cast("double").alias("label"), "audited_on")


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           elasticNetParam=0.0, tol=1e-6),
    ])


def train_and_score(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scores for every staged scan ID, and the labelled rows with scores for evaluation."""
    checkpoint_dir(spark)
    orders = staging.stage_online_orders(spark, data_dir)
    scans = staging.stage_pos_transactions(spark, data_dir)
    feats = scan_features(orders, scans).checkpoint()
    labels = _labels(spark, data_dir)
    train = feats.join(labels.where(F.col("audited_on") < F.lit(TRAIN_CUTOFF)), "txn_id")
    model = _pipeline().fit(train)
    scored = model.transform(feats).select(
        "txn_id", vector_to_array("probability")[1].alias("copy_score"))
    return scored, scored.join(labels, "txn_id")


def copy_scan_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """copy_score in [0, 1] for every distinct staged scan ID."""
    scored, _ = train_and_score(spark, data_dir)
    return scored


def holdout_auc(labelled: DataFrame) -> float:
    held_out = labelled.where(F.col("audited_on") >= F.lit(TRAIN_CUTOFF))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="copy_score", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(held_out)


def copy_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out area under the ROC curve of the copy score, with the label counts."""
    _, labelled = train_and_score(spark, data_dir)
    # Stored, so that scans are scored once for the curve and the counts.
    held_out = materialize(labelled.where(F.col("audited_on") >= F.lit(TRAIN_CUTOFF)),
                           f"{run_dir(spark, 'copy_classifier')}/held_out")
    auc = holdout_auc(held_out)
    return held_out.agg(F.count(F.lit(1)).alias("held_out_labels"),
                        F.count_if(F.col("label") == 1).alias("held_out_copies")).select(
        F.lit(auc).alias("area_under_roc"), "held_out_labels", "held_out_copies")
