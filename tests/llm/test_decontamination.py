"""Test passages in a corpus, against a look-up of every window."""

from __future__ import annotations

import random

import pytest

from salesrecon.llm.decontamination import find_test_passages
from tests.llm import brute


def feeds(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Made-up texts of few words, so that windows repeat, with passages copied between them."""
    pick = random.Random(seed)
    words = ["a", "B", "c9", "é", "東京", "dd", "Éa"]

    def text(low, high):
        return "".join(pick.choice(words) + pick.choice((" ", ", ", "-", "\n", "\x7f"))
                       for _ in range(pick.randint(low, high)))

    items = [(i, text(0, 30)) for i in range(40)] + [(40, None), (41, " ?! "), (3, "b a")]
    docs = [(i, text(0, 60)) for i in range(60)] + [(60, None), (61, ""), (62, "x " * 5000), (5, "B, A!")] * 2
    docs += [(70 + i, text(0, 20) + " " + items[i][1].upper() + text(0, 300)) for i in range(40)]
    return docs, items


@pytest.mark.parametrize("window, block_chars", [(10, 1 << 20), (10, 300), (3, 300), (1, 1 << 20)])
def test_passages_equal_a_look_up_of_every_window(spark, window, block_chars):
    docs, items = feeds(window)
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, items int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = find_test_passages(frame, tests, window, block_chars=block_chars).collect()
    for row in found:
        assert all(a["stop"] < b["start"] for a, b in zip(row["spans"], row["spans"][1:]))
    rows = [(r["doc_id"], r["n_words"], tuple(k for s in r["spans"] for k in range(s["start"], s["stop"])),
             tuple(r["items"])) for r in found]
    assert sorted(rows) == sorted(brute.test_passages(docs, items, window))


def test_empty_tables_match_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, "a")], "doc_id long, text string")
    assert find_test_passages(docs.limit(0), docs, id_col="doc_id", item_col="doc_id").count() == 0
    found = find_test_passages(docs, docs.limit(0), item_col="doc_id").collect()
    assert [(r["doc_id"], r["n_words"], r["spans"], r["items"]) for r in found] == [(1, 3, [], []), (None, 1, [], [])]
