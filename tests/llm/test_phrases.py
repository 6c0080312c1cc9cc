"""Mined phrases against a count of every word sequence."""

from __future__ import annotations

import os
import random

import pytest

from salesrecon.llm import phrases, words
from tests.llm import brute


@pytest.mark.parametrize("bits", [27, 6])
def test_phrases_equal_a_count_of_all_sequences(spark, bits):
    pick = random.Random(bits)
    letters = ["a", "B", "c", "é", "東京", "d-d", "\x7f"]
    # Made-up texts of few words, so that most sequences repeat.
    docs = [(pick.choice(("en", "xx", None, "")),
             "".join(pick.choice(letters) + pick.choice((" ", " ", "\t ", "  ", " ", ", ", "\n", "!"))
                     for _ in range(pick.randint(0, 80)))) for _ in range(300)]
    docs += [("en", None), ("en", ""), (None, " . "), ("zz", "only once")] + [("en", "one two three four five")] * 40
    frame = spark.createDataFrame([(lang, t, 1) for lang, t in docs], "lang string, text string, a int").repartition(3)
    found = phrases.mine_phrases(frame, min_count=12, limit=25, filter_bits=bits).collect()
    want = brute.phrases(docs, 12, 80, 25)
    assert len(want) > 50 and sorted(map(tuple, found)) == sorted(want)


def test_phrases_of_given_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text")
    assert sorted(map(tuple, phrases.mine_phrases(docs).collect())) == sorted(
        brute.phrases([tuple(r) for r in docs.collect()], 30, 80, 2000))


def test_no_documents_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_word_cuts():
    import pyarrow as pa

    texts = pa.array(["x", "Ab c", None, "", "  X\ty ", "é. b,c D", " "])[1:]
    cut, offsets, piece = words.cut_words(texts, b" \t.,", lower=True, pieces=b".,")
    assert cut.to_pylist() == ["ab", "c", "x", "y", "é", "b", "c", "d"]
    assert offsets.tolist() == [0, 2, 2, 2, 4, 8, 8]
    assert [piece[k] == piece[k + 1] for k in range(7)] == [True, False, True, False, False, False, True]
