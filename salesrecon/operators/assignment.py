"""Maximum one-to-one assignment of scans to orders within a time window.

For one match key, an order at time t can take any scan in [t, t + window].
Sweeping scans in time order and giving each the earliest still-open order
(orders closing first go first) pairs as many scans as any one-to-one
assignment can: with equal windows the earliest-opened order is always the
one that closes first, and the exchange argument for points in intervals
applies.

A key is swept in time buckets one window wide, each by itself, so a key that is busy
all the time is spread over many tasks. What a bucket must know of the past is one
number: how many orders of the bucket before are still open. Older ones have closed by
then, and because the earliest goes first, the open ones are always the latest. The
buckets start from a guess (all are open), and those whose guess proves wrong are swept
again until none is left. A guess matters only as long as the queue neither empties nor
lets orders close unused, so few buckets take more than two sweeps.
"""

from __future__ import annotations

from collections import deque
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesrecon.functions.casts import seconds_between
from salesrecon.operators.matching import Side, eligible
from salesrecon.session import materialize, run_dir

PAIR_SCHEMA = ("key string, bucket bigint, own boolean, left_id string, left_ts timestamp_ntz, "
               "right_id string, right_ts timestamp_ntz")


def _sweep(window: timedelta):
    """Sweep partitions sorted by key, bucket, time, kind and ID; one queue per bucket."""
    limit = pd.Timedelta(window)

    def sweep(batches):
        group, started = None, False
        open_orders: deque = deque()
        for rows in batches:
            out = []
            for key, bucket, incoming, own, kind, rid, ts in zip(*(rows[c] for c in SWEPT_COLUMNS)):
                if (key, bucket) != group:
                    group, started = (key, bucket), False
                    open_orders.clear()
                if own and not started:
                    started = True
                    while len(open_orders) > incoming:
                        open_orders.popleft()
                if kind == 0:
                    open_orders.append((own, rid, ts))
                    continue
                while open_orders and open_orders[0][2] + limit < ts:
                    open_orders.popleft()
                if open_orders:
                    out.append((key, bucket, *open_orders.popleft(), rid, ts))
            columns = ["key", "bucket", "own", "left_id", "left_ts", "right_id", "right_ts"]
            yield pd.DataFrame(out, columns=columns).astype(
                {"bucket": "int64", "own": "bool", "left_ts": "datetime64[ns]", "right_ts": "datetime64[ns]"})
    return sweep


SWEPT_COLUMNS = ["key", "bucket", "incoming", "own", "kind", "id", "ts"]


def _bucket(ts: str, window: timedelta) -> Column:
    """Number of the time bucket, one window wide, that holds ``ts``."""
    since = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(ts))
    return F.floor(since / F.lit(max(1, int(window / timedelta(microseconds=1)))))


def pairable_events(left: DataFrame, right: DataFrame, keys: list[str], lside: Side, rside: Side,
                    window: timedelta) -> DataFrame:
    """The distinct orders (kind 0) and scans (kind 1) that have one of the other kind within reach.

    That is one of the same key in the order's bucket or the next. Most rows have none and
    could never be paired, so they are shuffled this once and no sweep sees them.
    """
    sides = []
    for kind, (df, side) in enumerate(((left, lside), (right, rside))):
        bucket = _bucket(side.ts, window)
        reach = F.array(bucket, bucket + 1) if kind == 0 else F.array(bucket)
        sides.append(eligible(df, [side.id, side.ts, *keys]).select(
            *keys, F.lit(kind).alias("_kind"), F.col(side.id).alias("_id"), F.col(side.ts).alias("_ts"),
            F.explode(reach).alias("_bucket")))
    place = Window.partitionBy(*keys, "_bucket")
    return (sides[0].unionByName(sides[1])
            .withColumn("_first", F.min("_kind").over(place)).withColumn("_last", F.max("_kind").over(place))
            .where("_first < _last")
            .select(F.col("_kind").alias("kind"), F.col("_id").alias("id"), F.col("_ts").alias("ts"),
                    F.to_json(F.struct(*keys)).alias("key")).distinct())


def _swept_pairs(events: DataFrame, window: timedelta, folder: str) -> DataFrame:
    """The pairs of one sweep over every key; ``folder`` takes what the steps store."""
    rows = events.withColumn("bucket", _bucket("ts", window)).withColumn("own", F.lit(True))
    before = rows.where("kind = 0").withColumn("bucket", F.col("bucket") + 1).withColumn("own", F.lit(False))
    place = ["key", "bucket"]
    # Per bucket: its orders, those left open at its end, and the guess and step it was last swept with.
    state = materialize(rows.groupBy(*place).agg(F.count_if(F.col("kind") == 0).alias("orders"),
                                                 F.count_if(F.col("kind") == 1).alias("scans"))
                        .select("*", F.col("orders").alias("still_open"), F.lit(-1).cast("long").alias("guess"),
                                F.lit(0).alias("step")), f"{folder}/state-0")
    pairs, step = None, 0
    while True:
        left = state.select("key", (F.col("bucket") + 1).alias("bucket"), F.col("still_open").alias("incoming"))
        incoming = F.coalesce("incoming", F.lit(0))
        todo = (state.where("scans > 0").join(left, place, "left").where(incoming != F.col("guess"))
                .select(*place, incoming.alias("incoming")))
        if pairs is not None and todo.isEmpty():
            break
        step += 1
        todo = materialize(todo, f"{folder}/todo-{step}")
        found = materialize(rows.unionByName(before).join(todo, place).select(*SWEPT_COLUMNS)
                            .repartition(*place).sortWithinPartitions(*place, "ts", "kind", "id")
                            .mapInPandas(_sweep(window), PAIR_SCHEMA), f"{folder}/pairs-{step}")
        taken = found.where("own").groupBy(*place).agg(F.count("*").alias("taken"))
        swept = F.col("incoming").isNotNull()
        state = materialize(
            state.join(todo, place, "left").join(taken, place, "left").select(
                *place, "orders", "scans",
                F.when(swept, F.col("orders") - F.coalesce("taken", F.lit(0))).otherwise(F.col("still_open"))
                .alias("still_open"),
                F.coalesce("incoming", "guess").alias("guess"),
                F.when(swept, F.lit(step)).otherwise(F.col("step")).alias("step")), f"{folder}/state-{step}")
        found = found.withColumn("step", F.lit(step))
        pairs = found if pairs is None else pairs.unionByName(found)
    return (pairs.join(state.select(*place, "step"), [*place, "step"], "left_semi")
            .select("left_id", "left_ts", "right_id", "right_ts"))


def max_window_assignment(left: DataFrame, right: DataFrame, keys: list[str], lside: Side,
                          rside: Side, window: timedelta) -> DataFrame:
    """Pairs (left ID and time, right ID and time, lag) of a maximum window assignment.

    Rows with a NULL ID, time or key take no part. A row is one node, so an ID
    repeated with other values can be paired twice in a sweep. Of such an ID the
    pair with the shortest lag is kept; the rows on the other side of the lost pairs
    are free again, and the sweep repeats over all free rows until it loses none. No
    pair can then be added. With repeated IDs the number of pairs may still fall
    short of the maximum; without them, one sweep reaches it.
    """
    folder = run_dir(left.sparkSession, "assignment")
    events = pairable_events(left, right, keys, lside, rside, window)
    events = materialize(events, f"{folder}/events")
    accepted, step = None, 0
    while True:
        step += 1
        swept = materialize(_swept_pairs(events, window, f"{folder}/sweep-{step}"), f"{folder}/swept-{step}")
        single = materialize(_one_per_id(swept), f"{folder}/pairs-{step}")
        accepted = single if accepted is None else accepted.unionByName(single)
        if single.count() == swept.count():
            break
        used = (single.select(F.lit(0).alias("kind"), F.col("left_id").alias("id"))
                .unionByName(single.select(F.lit(1).alias("kind"), F.col("right_id").alias("id"))))
        events = materialize(events.join(used, ["kind", "id"], "left_anti"), f"{folder}/free-{step}")
    return accepted.select(F.col("left_id").alias(lside.id), F.col("left_ts").alias(lside.ts),
                           F.col("right_id").alias(rside.id), F.col("right_ts").alias(rside.ts),
                           "lag_seconds")


def _one_per_id(pairs: DataFrame) -> DataFrame:
    """Pairs that are the closest of both their IDs, with their lag."""
    lag = seconds_between(F.col("left_ts"), F.col("right_ts"))
    by_left = Window.partitionBy("left_id").orderBy(lag, "right_id", "right_ts")
    by_right = Window.partitionBy("right_id").orderBy(lag, "left_id", "left_ts")
    return (pairs.withColumn("_l", F.row_number().over(by_left))
            .withColumn("_r", F.row_number().over(by_right))
            .where((F.col("_l") == 1) & (F.col("_r") == 1))
            .select("left_id", "left_ts", "right_id", "right_ts", lag.alias("lag_seconds")))
