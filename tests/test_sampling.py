"""Exact samples: the same rows whether one task sorts them or they are cut by hash."""

from __future__ import annotations

import hashlib

import pytest
from helpers import assert_same_bag

from salesrecon.operators.sampling import sample_exact

ROWS = ([(f"K{i}", i) for i in range(3000)] + [("K7", i) for i in range(400)]
        + [(None, 1), (None, None), (None, 1), ("", 5)])


def smallest(k: int, seed: int) -> list[tuple]:
    low = lambda value: (value is not None, value)
    digest = lambda key: "" if key is None else hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    return sorted(ROWS, key=lambda r: (digest(r[0]), r[0] or "", low(r[1]) if r[1] is not None else (False, 0)))[:k]


@pytest.mark.parametrize("seed", [42, 5])
@pytest.mark.parametrize("k, task_rows", [(0, 10), (2, 1), (50, 100), (1000, 10), (2500, 1), (3403, 10), (9999, 10)])
def test_smallest_hashes_are_taken(spark, k, task_rows, seed):
    df = spark.createDataFrame(ROWS, "key string, n int").repartition(7)
    assert_same_bag(sample_exact(df, "key", k, seed, task_rows).collect(), smallest(k, seed))


def test_a_sample_may_end_among_rows_of_one_key(spark):
    df = spark.createDataFrame(ROWS, "key string, n int").repartition(7)
    ranks = [i for i, row in enumerate(smallest(len(ROWS), 42)) if row[0] == "K7"]
    k = ranks[200]
    assert_same_bag(sample_exact(df, "key", k, 42, task_rows=20).collect(), smallest(k, 42))
