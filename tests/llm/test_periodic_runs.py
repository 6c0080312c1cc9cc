"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from salesrecon.llm import periodic_runs
from tests.llm import brute


def loops(pick: random.Random, letters: str) -> str:
    """Made-up texts with loops of all kinds, some changed in one place, some within others."""
    out = []
    for _ in range(pick.randint(0, 6)):
        unit = pick.choices(letters, k=pick.randint(1, 7))
        part = (unit * 9)[:pick.randint(1, 9 * len(unit))] * pick.choice((1, 1, 4))
        if pick.random() < 0.3:
            part[pick.randrange(len(part))] = "x"
        out += part + pick.choices(letters, k=pick.randint(0, 5))
    return " ".join(out)


@pytest.mark.parametrize("exponent, length", [(4, 6), (2, 2), (3, 10)])
def test_runs_equal_a_search_of_all_periods(exponent, length):
    pick = random.Random(exponent)
    texts = [loops(pick, letters) for letters in ("a", "ab", "abc", "abcdefgh") for _ in range(100)]
    words, offsets, _ = periodic_runs.cut_words(pa.array(texts), periodic_runs.BREAKS)
    found = periodic_runs.find_runs(words, offsets, exponent, length)
    want = [(i, *run) for i, t in enumerate(texts) for run in brute.runs(t.split(), exponent, length)]
    assert len(want) > 100 and [tuple(r) for r in found.tolist()] == want


def test_extensions_equal_plain_comparison():
    ids = np.random.default_rng(2).integers(1, 3, 60).tolist()
    right = periodic_runs.Extensions(ids)
    suffixes = [ids[i:] for i in range(61)]
    assert np.argsort(right.rank).tolist() == sorted(range(61), key=lambda i: suffixes[i])
    for a in range(61):
        for b in set(range(61)) - {a}:
            same = [x == y for x, y in zip(suffixes[a], suffixes[b])]
            assert right.common(np.array([a]), np.array([b]))[0] == [*same, False].index(False)


def test_runs_of_odd_rows(spark):
    docs = [(1, "b ha ha ha\tha ha\nha c"), (2, None), (3, ""), (4, " \n"), (None, "A a A a"), (1, "x " * 40_000),
            (1, "x " * 40_000), (5, "p q r " * 5 + "p p p p p p p")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id int, text string, runs int")
    rows = periodic_runs.repeated_runs(frame).select("doc_id", "runs", "collapsed", periodic_runs.strongest_run())
    found = sorted(((r[0] or 0, [tuple(x) for x in r[1]], r[2], r[3] and tuple(r[3])) for r in rows.collect()),
                   key=str)
    assert found == sorted([
        (1, [(1, 6, 1)], "b ha c", (1, 6, 1)), (2, [], "", None), (3, [], "", None), (4, [], "", None),
        (0, [], "A a A a", None), (1, [(0, 40_000, 1)], "x", (0, 40_000, 1)),
        (1, [(0, 40_000, 1)], "x", (0, 40_000, 1)),
        (5, [(0, 16, 3), (15, 7, 1)], "p q r", (15, 7, 1))], key=str)
    assert periodic_runs.repeated_runs(frame.limit(0)).count() == 0
