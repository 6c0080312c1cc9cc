"""Interval joins and the one-to-one mutual nearest match.

``band_join`` pairs left and right rows with equal keys whose times satisfy
``left_ts + lower <= right_ts <= left_ts + upper``. Spark has no range join, and
an equi-join on the keys alone would compare every left row of a hot key (a
shared guest address, say) with every right row of that key over the whole
history. So both sides are also keyed by a time bucket at least as wide as the
window: a right row can only pair with left rows of its own bucket or the one
before, each left row is sent to those two buckets, and the exact time test is
a residual filter. Work per key is then bounded by the rows of two buckets.

``mutual_nearest_match`` keeps the pairs that are first for both sides. There is a
single pass: a loser is not paired again. It needs only the best pair of each row,
and in time order that is the next right row or the last left row before it. So
``nearest_pairs`` sweeps over each key's rows instead of joining them: a busy key
with many rows inside one window costs a sort, not all their pairs. The few pairs
left are ranked by ID, which settles IDs that stand on several rows as one ID.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesrecon.functions.casts import hour_index


@dataclass(frozen=True)
class Side:
    """Names of one input of a match: its ID column and its time column."""

    id: str
    ts: str


def interval_literal(delta: timedelta) -> Column:
    micros = int(delta / timedelta(microseconds=1))
    sign = "-" if micros < 0 else ""
    seconds = Decimal(abs(micros)).scaleb(-6)
    return F.expr(f"INTERVAL '{sign}{seconds}' SECOND")


def within_window(ts: Column, start: Column, lower: timedelta, upper: timedelta) -> Column:
    """``start + lower <= ts <= start + upper``, both ends inclusive."""
    return ts.between(start + interval_literal(lower), start + interval_literal(upper))


def band_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
              lower: timedelta = timedelta(0), upper: timedelta = timedelta(days=2)) -> DataFrame:
    """Inner many-to-many join on equal keys and a time band.

    NULL keys never match (equality). Column names other than ``keys`` must
    differ between the two sides. The key columns appear once, from the left.
    """
    width_hours = max(1, -(-int((upper - lower).total_seconds()) // 3600))
    bucket = "_band_bucket"
    left_b = left.withColumn(
        bucket, F.explode(F.array(*(
            F.floor(hour_index(F.col(left_ts) + interval_literal(lower)) / width_hours) + step
            for step in (0, 1))))).alias("_l")
    right_b = right.withColumn(
        bucket, F.floor(hour_index(F.col(right_ts)) / width_hours)).alias("_r")
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in [*keys, bucket]]
    joined = left_b.join(right_b, cond, "inner").where(
        within_window(F.col(f"_r.{right_ts}"), F.col(f"_l.{left_ts}"), lower, upper))
    other_left = [c for c in left.columns if c not in keys]
    other_right = [c for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"_l.{k}").alias(k) for k in keys],
                         *[F.col(f"_l.{c}").alias(c) for c in other_left],
                         *[F.col(f"_r.{c}").alias(c) for c in other_right])


def preferences(left: Side, right: Side, tie_break: list[str]) -> tuple[list[Column], list[Column]]:
    """How a left ID and how a right ID order their pairs, best first.

    A left ID: right time ascending, then right ID, then left time. A right ID:
    left time descending, then left ID, then right time. ``tie_break`` columns
    settle pairs that agree on all four (an ID repeated with other values).
    """
    extra = [F.col(c).asc_nulls_first() for c in tie_break]
    return ([F.col(right.ts).asc(), F.col(right.id).asc(), F.col(left.ts).asc(), *extra],
            [F.col(left.ts).desc(), F.col(left.id).asc(), F.col(right.ts).asc(), *extra])


def rank_candidates(pairs: DataFrame, left: Side, right: Side, tie_break: list[str]) -> DataFrame:
    """Number each pair among its left ID's pairs and among its right ID's pairs."""
    of_left, of_right = preferences(left, right, tie_break)
    return (pairs.withColumn("rn_per_left", F.row_number().over(Window.partitionBy(left.id).orderBy(*of_left)))
            .withColumn("rn_per_right", F.row_number().over(Window.partitionBy(right.id).orderBy(*of_right))))


def mutual_first(ranked: DataFrame) -> DataFrame:
    """Pairs ranked first from both sides."""
    return ranked.where((F.col("rn_per_left") == 1) & (F.col("rn_per_right") == 1))


def eligible(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no NULL among ``columns``; such rows take no part in a match."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def candidate_pairs(left: DataFrame, right: DataFrame, keys: list[str], lside: Side,
                    rside: Side, lower: timedelta, upper: timedelta) -> DataFrame:
    """Distinct candidate pairs of eligible rows: the band join of the match.

    Inputs may hold repeated rows; pairs are made distinct after the join,
    which is far smaller than either input, instead of de-duplicating both
    inputs before it.
    """
    left_e = eligible(left.select(lside.id, lside.ts, *keys), [lside.id, lside.ts, *keys])
    right_e = eligible(right.select(rside.id, rside.ts, *keys), [rside.id, rside.ts, *keys])
    pairs = band_join(left_e, right_e, keys, lside.ts, rside.ts, lower, upper)
    return pairs.dropDuplicates([lside.id, lside.ts, rside.id, rside.ts, *keys])


def nearest_pairs(left: DataFrame, right: DataFrame, keys: list[str], lside: Side, rside: Side,
                  lower: timedelta, upper: timedelta) -> DataFrame:
    """The candidate pairs that are the best one of their left row or of their right row.

    Of all candidate pairs these alone can be ranked first, and there are at most as many as
    rows. Both sides lie in time buckets as in ``band_join``. Rows of a key and bucket are
    put in the order of preference: by time, at equal times left rows first, of those the
    smallest ID last, and of right rows the smallest ID first.
    """
    width_hours = max(1, -(-int((upper - lower).total_seconds()) // 3600))
    opens = F.col(lside.ts) + interval_literal(lower)
    as_left, as_right = (F.struct(F.col(s.id).alias("id"), F.col(s.ts).alias("ts")) for s in (lside, rside))
    bucket = F.floor(hour_index(opens) / width_hours)
    lefts = eligible(left, [lside.id, lside.ts, *keys]).select(
        *keys, opens.alias("_at"), as_left.alias("_left"), F.explode(F.array(bucket, bucket + 1)).alias("_bucket"))
    rights = eligible(right, [rside.id, rside.ts, *keys]).select(
        *keys, F.col(rside.ts).alias("_at"), as_right.alias("_right"),
        F.floor(hour_index(F.col(rside.ts)) / width_hours).alias("_bucket"))
    rows = lefts.unionByName(rights, allowMissingColumns=True)
    same = Window.partitionBy(*keys, "_bucket")
    is_right = F.col("_right").isNotNull()
    onward = same.orderBy("_at", is_right, F.desc("_left.id"), F.asc("_right.id"))
    back = same.orderBy(F.desc("_at"), is_right.desc(), F.asc("_left.id"), F.desc("_right.id"))
    pairs = rows.select(*keys, F.last("_left", ignorenulls=True).over(onward.rowsBetween(
        Window.unboundedPreceding, 0)).alias("_l"), F.last("_right", ignorenulls=True).over(back.rowsBetween(
            Window.unboundedPreceding, 0)).alias("_r"))
    return (pairs.where(within_window(F.col("_r.ts"), F.col("_l.ts"), lower, upper))
            .select(F.col("_l.id").alias(lside.id), F.col("_l.ts").alias(lside.ts),
                    F.col("_r.id").alias(rside.id), F.col("_r.ts").alias(rside.ts), *keys).distinct())


def mutual_nearest_match(left: DataFrame, right: DataFrame, keys: list[str], lside: Side,
                         rside: Side, lower: timedelta = timedelta(0),
                         upper: timedelta = timedelta(days=2)) -> DataFrame:
    """One-to-one two-sided nearest match; returns the matched pairs with both times."""
    pairs = nearest_pairs(left, right, keys, lside, rside, lower, upper)
    ranked = rank_candidates(pairs, lside, rside, keys)
    return mutual_first(ranked).select(lside.id, lside.ts, rside.id, rside.ts, *keys)


def drop_matched(df: DataFrame, matched: DataFrame, id_col: str) -> DataFrame:
    """Rows whose ID is not among the matched IDs; a NULL ID is always kept.

    Rows with a NULL ID bypass the anti join: they cannot match, and hashing
    them all to one shuffle partition would make that partition hot.
    """
    keyed = df.where(F.col(id_col).isNotNull()).join(matched.select(id_col), id_col, "left_anti")
    return keyed.select(*df.columns).unionByName(df.where(F.col(id_col).isNull()))
