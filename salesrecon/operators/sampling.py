"""Seeded, partition-independent sampling and synthetic duplicate injection.

``F.rand`` depends on how rows are split into partitions, so a rerun on a
re-partitioned table would pick other rows. Here every decision comes from an
MD5 hash of the seed and the row's key, which depends only on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a sample that one task sorts; larger samples are cut by hash instead.
TASK_ROWS = 100_000


def seeded_hash(seed: int, key: Column) -> Column:
    """Lower-case hex MD5 of the text '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def hex_int(hex_text: Column, start: int, length: int) -> Column:
    """Integer value of ``length`` hex digits starting at 1-based ``start``."""
    return F.conv(F.substring(hex_text, start, length), 16, 10).cast("long")


def sample_exact(df: DataFrame, key: str, k: int, seed: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Exactly ``min(k, rows)`` rows: the smallest seeded hashes of ``key``, NULL keys first.

    Ties are broken by the key and then every other column, NULL first, so the
    result depends only on the seed, ``k`` and the table's content.

    Up to ``task_rows`` rows are found as a top-k: each task keeps its own best rows and
    one task merges them. For a larger sample the hash at which it ends is found first,
    four hex digits at a time, from how many rows start with which digits. Rows below that
    hash are then filtered where they are, and only the last few pass through one task.
    Each step reads ``df`` again, so store it first if it is costly to work out. Rows that
    share one key have one hash and can't be told apart by it: if the sample ends among
    them, the ones it takes are sorted together.
    """
    rows = df.withColumn("_h", F.coalesce(seeded_hash(seed, F.col(key)), F.lit("-")))  # "-" sorts before digits
    end, left = "", k
    while left > task_rows and len(end) < 32 and end != "-":
        counts = (rows.where(F.col("_h").startswith(end))
                  .groupBy(F.substring("_h", 1, len(end) + 4).alias("start")).count().orderBy("start").collect())
        for start, count in counts:  # at most 16 ** 4 digit groups and the one of NULL keys
            if count >= left:
                end = start
                break
            left -= count
        else:
            return df
    others = [F.col(c).asc_nulls_first() for c in df.columns if c != key]
    last = rows.where(F.col("_h").startswith(end)).orderBy("_h", F.col(key).asc(), *others).limit(left)
    return (rows.where(F.col("_h") < end).unionByName(last) if end else last).drop("_h")


def inject_copies(df: DataFrame, id_col: str, ts_col: str, new_id_prefix: str, seed: int = 42,
                  rate: float = 0.08, max_lag_hours: int = 47) -> DataFrame:
    """Copies of a seeded share of rows under new IDs, 1 to ``max_lag_hours`` hours later.

    A row is copied when the first 8 hex digits of its seeded hash, read as a
    fraction of 2^32, fall below ``rate``; the next 8 digits pick the lag. The
    new ID is the prefix, the origin ID and the copy's position among rows with
    that origin ID, so it is unique even when an origin ID repeats.
    """
    h = seeded_hash(seed, F.col(id_col))
    picked = df.withColumn("_h", h).where(hex_int(F.col("_h"), 1, 8) / F.lit(2 ** 32) < rate)
    lag = F.lit(1) + hex_int(F.col("_h"), 9, 8) % max_lag_hours
    n = F.row_number().over(Window.partitionBy(id_col).orderBy(*[F.col(c).asc_nulls_first()
                                                                for c in df.columns]))
    return (picked.withColumn("_n", n)
            .withColumn("origin_id", F.col(id_col))
            .withColumn("copy_id", F.concat(F.lit(new_id_prefix), F.col(id_col), F.lit("-"),
                                            F.col("_n").cast("string")))
            .withColumn("copy_ts", F.col(ts_col) + F.make_dt_interval(hours=lag))
            .drop("_h", "_n"))
