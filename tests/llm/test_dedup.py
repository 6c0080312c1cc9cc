"""The four deduplication operators against plain loops over small built corpora."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import numpy as np
import pytest

from salesrecon.llm import exact_dedup, line_dedup, near_dedup, substring_dedup

sys.path.insert(0, str(Path(__file__).parent))
import brute

SCHEMA = "doc_id long, text string, kept string, digest string, value int"


def build_corpus(seed: int) -> list[tuple]:
    """Random texts with exact copies, edited copies, shared lines and passages, and odd ones."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdé", k=pick.randint(1, 4)))
    texts = [" ".join(word() for _ in range(pick.randint(1, 90))) for _ in range(25)]
    passage, line = " ".join(word() for _ in range(45)), "A shared line of text"
    for base in texts[:8]:
        texts += [base, base.upper(), base.replace(" ", "\t", 2), base + " " + word()]
        words = base.split()
        words[pick.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [f"{word()} {passage} {word()}" for _ in range(6)]
    texts += [f"{word()}\n {line}\t\n{line.lower()}\n{word()}\n" for _ in range(6)]
    texts += ["same " * 80, "same " * 80, "x y " * 60, None, "", " \n\t", None, "one", "one two"]
    texts.append(" ".join(word() for _ in range(30_000)))
    pick.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.fixture(scope="module", params=[1, 2])
def corpus(request):
    return build_corpus(request.param)


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "a", "b", 1) for i, t in docs], SCHEMA).repartition(5)


def as_set(df, *columns) -> set[tuple]:
    return set(map(tuple, df.select(*columns).collect()))


def test_exact(spark, corpus):
    found = exact_dedup.exact_duplicates(frame(spark, corpus), bucket_rows=3)
    assert as_set(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == brute.exact(corpus)
    kept = exact_dedup.drop_exact_duplicates(frame(spark, corpus))
    assert kept.columns == frame(spark, corpus).columns
    assert as_set(kept, "doc_id") == {(r[0],) for r in brute.exact(corpus) if r[3]}


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "said twice"), (1, "said twice"), (None, "no ID"), (None, "no  ID"), (None, None), (2, "")]
    kept = exact_dedup.drop_exact_duplicates(frame(spark, rows)).select("doc_id", "text").collect()
    assert sorted(((r[0] or 0, (r[1] or "").replace(" ", "")) for r in kept)) == [
        (0, "noID"), (1, "saidtwice"), (2, "")]


SHARED_IDS = [(1, "a b c d e f g h i j k l"), (None, "a b c d e f g h i j k l"), (None, "only here, without an ID"),
              (3, "a b c d e f g h i j k l"), (3, "only here, under an ID of two texts")]


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates])
def test_unique_texts_stay_beside_copies_with_their_id(spark, drop):
    assert as_set(drop(frame(spark, SHARED_IDS)), "doc_id", "text") == {
        SHARED_IDS[0], SHARED_IDS[2], SHARED_IDS[4]}


def test_near_copies_with_one_id_or_none_leave_one(spark):
    text = " ".join(f"w{i}" for i in range(60))
    for key in (None, 4):
        rows = [(key, text), (key, text + " more"), (key, "something else")]
        kept = near_dedup.drop_near_duplicates(frame(spark, rows)).select("text").collect()
        assert len(kept) == 2 and ("something else",) in kept


def test_overfull_buckets_split(spark):
    cells = spark.range(2000).selectExpr("pmod(xxhash64(id), 4294967296) as slot")
    buckets = cells.join(exact_dedup.directory(cells, 100),
                         cells.slot.bitwiseAND(0xFFFF0000) / 65536 == exact_dedup.F.col("prefix"))
    sizes = [r["count"] for r in buckets.groupBy("bucket").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 100


@pytest.mark.parametrize("percent", [80, 85])
def test_near(spark, corpus, percent):
    found = near_dedup.near_duplicates(frame(spark, corpus), percent=percent)
    assert as_set(found, "doc_id", "n_shingles", "component_id", "kept") == brute.near(corpus, percent)


def test_links_within_a_group_equal_all_pairs():
    pick = np.random.default_rng(3)
    for percent in (50, 80, 85, 100):
        for _ in range(60):
            bases = [pick.choice(200, pick.integers(1, 40), replace=False) for _ in range(4)]
            sets = [np.unique(np.append(b[pick.random(len(b)) < 0.9], pick.integers(0, 200, pick.integers(1, 4))))
                    .astype(np.uint64) for b in bases for _ in range(pick.integers(1, 12))]
            ids = pick.permutation(len(sets)) + 10
            reach = list(ids)
            held = [set(s.tolist()) for s in sets]
            for _ in sets:  # the smallest ID travels one link further each time
                reach = [min(reach[j] for j, b in enumerate(held) if 100 * len(a & b) >= percent * len(a | b))
                         for a in held]
            assert near_dedup.link_sets(ids, sets, percent).tolist() == reach


def test_near_in_blocks(spark, corpus, monkeypatch):
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 100)
    found = near_dedup.near_duplicates(frame(spark, corpus))
    assert as_set(found, "doc_id", "n_shingles", "component_id", "kept") == brute.near(corpus, 80)


def test_passages(spark, corpus):
    found = substring_dedup.remove_repeated_passages(frame(spark, corpus), window=35)
    want = brute.substring(corpus, 35)
    assert as_set(found, "doc_id", "n_words", "n_removed", "kept_sha256") == want
    cut = substring_dedup.strip_repeated_passages(frame(spark, corpus))
    assert cut.columns == frame(spark, corpus).columns
    gone = {(i,) for i, words, removed, _ in want if words and words == removed}
    assert as_set(cut, "doc_id") == {(i,) for i, _ in corpus} - gone


@pytest.mark.parametrize("batches", [1, 7])
def test_lines(spark, corpus, batches):
    found = line_dedup.remove_repeated_lines(frame(spark, corpus), batches=batches)
    assert as_set(found, "doc_id", "n_lines", "n_dropped", "kept_sha256") == brute.lines(corpus)


def test_line_index_is_opened_again_for_later_documents(spark, tmp_path):
    corpus = sorted(build_corpus(3), key=lambda doc: doc[0])
    found, columns = set(), ("doc_id", "n_lines", "n_dropped", "kept_sha256")
    for start in range(0, len(corpus), 1 + len(corpus) // 3):
        part = frame(spark, corpus[start:start + 1 + len(corpus) // 3])
        found |= as_set(line_dedup.remove_repeated_lines(part, batches=2, index_folder=str(tmp_path)), *columns)
    assert found == brute.lines(corpus)
    # Given once more, documents keep the lines they held, and the index doesn't grow.
    again = line_dedup.remove_repeated_lines(part, index_folder=str(tmp_path))
    assert as_set(again, *columns) <= found
    lines = line_dedup.LineIndex(spark, str(tmp_path)).first_holders()
    assert lines.count() == lines.select("line").distinct().count()


@pytest.mark.parametrize("batches", [1, 3])
def test_rows_without_an_id_are_documents_of_their_own(spark, batches):
    rows = [(None, f"A shared line of text\nonly in row {i}") for i in range(20)]
    rows += [(i, f"line number {i}\nHeld by a named row") for i in (5, 1 << 62, -3)] + [(None, "held by a named row")] * 2
    found = line_dedup.remove_repeated_lines(frame(spark, rows), batches=batches, with_text=True).collect()
    kept = [r["kept_text"].split("\n") for r in found]
    assert len(found) == len(rows)
    assert sum("A shared line of text" in k for k in kept) == 1
    assert {f"only in row {i}" for i in range(20)} <= {line for k in kept for line in k}
    assert [r["doc_id"] for r in found if "held by" in r["kept_text"].lower()] == [-3]


OPERATORS = [exact_dedup.exact_duplicates, near_dedup.near_duplicates,
             substring_dedup.remove_repeated_passages, line_dedup.remove_repeated_lines]


@pytest.mark.parametrize("operator", OPERATORS)
def test_no_rows_and_odd_rows(spark, operator):
    assert operator(frame(spark, [])).count() == 0
    odd = [(None, "text without an ID"), (None, None), (1, "said twice " * 20), (1, "said twice " * 20)]
    assert operator(frame(spark, odd)).count() == len(odd)
