"""Classifiers, extraction, packing, encoding and search on small built inputs."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesrecon.llm import bpe, html_text, packing, quality, queries, topk, toxicity
from salesrecon.llm.training_pages import MARK, labelled_pages


def area_under_curve(rows) -> float:
    """Share of (positive, negative) pairs that the score puts in the right order."""
    good = [r["score"] for r in rows if r["label"] == 1]
    bad = [r["score"] for r in rows if r["label"] == 0]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize("query, label, least", [
    (queries.quality_scores, "quality", 0.98), (queries.toxicity_scores, "toxic", 0.95)])
def test_held_out_documents_are_ranked_well(spark, query, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = query(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 100 and area_under_curve(rows) >= least


def test_scores_of_odd_texts():
    texts = ["fine words here"] * 5 + ["awful words here"] * 5
    labels = np.array([0] * 5 + [1] * 5)
    for module in (quality, toxicity):
        for model in (module.train(texts, labels), module.train([], labels[:0])):
            scores = model.score(pa.array(["", None, " \n", "a", "word " * 50_000]))
            assert len(scores) == 5 and ((scores >= 0) & (scores <= 1)).all()


def test_main_text_of_unseen_layouts():
    field = html_text.train(labelled_pages())
    right = total = 0
    for page in labelled_pages(150, seed=5):
        wanted = [MARK in text for text, _ in html_text.leaf_blocks(page)]
        blocks = html_text.leaf_blocks(page.replace(MARK, ""))
        found = field.decode([features for _, features in blocks])
        right += sum(a == b for a, b in zip(wanted, found))
        total += len(wanted)
    assert right / total > 0.97


def test_main_text_of_odd_pages(spark):
    page = ("<html><head><title>T</title><script>var a = '</p>';</script></head><body><nav><a href=x>Menu"
            "</a></nav><article><h1>A &amp; B</h1><p>First\n  line<br>goes on.<p>Second&nbsp;one &lt;here&gt;."
            "<!-- not this --></article><footer>&copy; us")
    rows = spark.createDataFrame(
        [(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x")], "page_id int, html string, text string")
    found = {r["page_id"]: r for r in html_text.extract_text(rows).collect()}
    assert found[1]["text"] == "A & B\nFirst line goes on.\nSecond one <here>."
    assert found[1]["n_chars"] == len(found[1]["text"]) and found[2]["text"] == found[3]["text"] == ""
    assert len(found) == 4 and html_text.extract_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize("element", [
    "<svg-icon name=x></svg-icon>", "<button-group></button-group>", "<template-x></template-x>",
    "<svg viewBox='0 0 1 1'/>", "<svg title=\"a > b\" />", "<svg/>", "<svg><path d='M0'/></svg>",
    "<svg width=1><title>no text</title></svg>"])
def test_text_after_elements_without_text_is_kept(element):
    page = f"<article><p>Before.</p>{element}<p>After.</p></article><svg><path/></svg><p>Last.</p>"
    assert [text for text, _ in html_text.leaf_blocks(page)] == ["Before.", "After.", "Last."]


def test_longer_sequences_are_used_where_they_cost_less():
    def spent(sizes):
        bins, _, final = packing.pack(np.array(sizes))
        return sum(packing.cost(int(final[bins == b][0])) for b in np.unique(bins)), set(final.tolist())

    # Alone in 2,048 a text of 1,100 words costs 2.09 a word; three in 4,096 cost 1.55.
    assert spent([1100] * 300) == (100 * packing.cost(4096), {4096})
    # The few short pieces fill one bin; the others cannot count on them.
    assert spent([1100] * 300 + [948])[0] <= 100 * packing.cost(4096) + packing.cost(2048)
    assert spent([1100]) == (packing.cost(2048), {2048})
    assert spent([1000, 1048] * 50) == (50 * packing.cost(2048), {2048})


def test_packing_fills_and_keeps_every_word(spark):
    pick = random.Random(3)
    docs = [(i, "w " * pick.choice((0, 1, 5, 30, 64, 65, 400))) for i in range(300)] + [(7, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = packing.pack_documents(frame, lengths=(16, 32, 64), group_pieces=200).collect()
    assert sum(r["n_tokens"] for r in rows) == sum(len((t or "").split()) for _, t in docs)
    bins = {}
    for r in rows:
        bins.setdefault((r["pack_group"], r["bin"]), []).append(r)
    for held in bins.values():
        held.sort(key=lambda r: r["bin_start"])
        ends = np.cumsum([r["n_tokens"] for r in held])
        assert [r["bin_start"] for r in held] == [0, *ends[:-1]]
        length = held[0]["bin_length"]
        assert length in (16, 32, 64) and length == min(x for x in (16, 32, 64) if x >= ends[-1])
    assert packing.pack_documents(frame.limit(0)).count() == 0


def test_encoding_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = ["It's 2024, isn't it?", "  ÉCOLE école 東京　タワー \U0001f600!!", "<|endoftext|> a<|startoftext|>b",
             "é ́x", "", None, "\n\t", "long " * 20_000, "ΣΑΣ ΟΔΟΣ İ"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in bpe.encode_documents(frame, path).collect():
        ids = plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == plain.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("spread", [3, 1000, 10 ** 6])
def test_search_equals_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(topk, "CANDIDATES", 40)
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (200, 6)) / 256
    vectors[50:90] = vectors[3]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None] * 3), (1002, [float("nan")] * 6), (None, [1.0] * 6), (1003, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {tuple(r) for r in topk.top_k(frame, F.col("vec_id") % 10 == 0, k=4).collect()}
    whole, want = np.floor(vectors * 256).astype(np.int64), set()
    for q in range(0, 200, 10):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(200) if i != q)[:4]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert found == want
    assert topk.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_search_with_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 16)
    rng = np.random.default_rng(8)
    rows = [(i, rng.integers(-50, 50, 4) / 256) for i in range(60)]
    # IDs 0 and 7 stand on equal rows, 10 and 11 on different ones too.
    rows += [rows[0]] * 9 + [rows[7]] * 9 + [(i, rng.integers(-50, 50, 4) / 256) for i in (10, 10, 11)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in topk.top_k(frame, F.col("vec_id") % 10 == 0).collect())
    want = []
    for q in range(0, 60, 10):
        best = {}
        for a in (v for i, v in rows if i == q):
            for i, b in rows:
                if i != q:
                    best[i] = max(best.get(i, -10 ** 9), int((a * 256) @ (b * 256)))
        order = sorted((-score, i) for i, score in best.items())[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)]
    assert found == want


def test_given_pages_keep_their_whole_article():
    import pyarrow.parquet as pq

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet")
    field = html_text.train(labelled_pages())
    articles = 0
    for page in pq.read_table(path, columns=["html"])["html"].to_pylist():
        blocks = html_text.leaf_blocks(page or "")
        wanted = ["in article" in features and "in advert" not in features for _, features in blocks]
        assert field.decode([features for _, features in blocks]) == wanted
        articles += any(wanted)
    assert articles > 1000


def test_last_paragraph_may_end_without_a_mark():
    field = html_text.train(labelled_pages())
    for length in (1, 4, 12, 40, 300):
        page = f"<nav><a>Menu</a></nav><article><p>First one.</p><p>{'word ' * length}</p></article><footer>End</footer>"
        assert html_text.main_text(page, field) == "First one.\n" + " ".join(["word"] * length)


@pytest.mark.parametrize("comment", ["<!-->", "<!--->", "<!---->", "<!-- a > b -->", "<!-- a --!>", "<!-- <p>x</p> -->"])
def test_text_after_comments_is_kept(comment):
    assert [text for text, _ in html_text.leaf_blocks(f"<p>Before.{comment}</p><p>After.</p>")] == ["Before.", "After."]
