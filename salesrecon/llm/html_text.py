"""Main-text extraction: a linear-chain conditional random field over a page's leaf blocks.

A page is cut into leaf blocks, the runs of text between block-level tags. Each has
features of the elements around it (their tags and what their class, ID and role
names say) and of its text (length, share of links, punctuation). The field scores
every block together with the step from the block before, is trained on labelled
pages, and Viterbi decoding finds the most likely labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.training_pages import MARK, labelled_pages
from salesrecon.llm.words import slices

# Comments (<!--> is an empty one), elements whose content is not text, and tags with their attributes. A name ends
# at white space, a slash or >: <svg-icon> is no <svg>. Only <svg/> closes itself; HTML
# ignores the slash in the other elements without text.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<svg(?![^\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe|button)(?![^\s/>]).*?"
    r"(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"
    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+[\"']?[^>]*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"(class|id|role|itemprop|style|hidden|aria-hidden)\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?",
                       re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
             "meter output q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base col embed hr img input link meta param source track wbr br".split())
# Elements that end when the next of their kind begins, and where the search for it stops.
IMPLIED_END = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
               "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
               "tr": ({"tr"}, {"table"})}
TELLING_TAGS = set("nav header footer aside form article main section table ul ol blockquote figure "
                   "dialog address details h1 h2 h3 pre".split())

# What parts of class, ID and role names say about an element.
NAME_GROUPS = {
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs pager pagination toolbar tabs toc",
    "head": "header masthead topbar logo banner",
    "foot": "footer copyright legal colophon contentinfo",
    "side": "sidebar aside widget related recommended trending popular rail complementary",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog newsletter "
              "subscribe signup paywall",
    "comment": "comment comments disqus reply replies respond discussion",
    "extra": "share sharing social tags search login",
    "content": "content article post entry story main body text prose",
}
NAME_GROUP = {name: group for group, names in NAME_GROUPS.items() for name in names.split()}


@lru_cache(maxsize=4096)
def _element(tag: str, attributes: str) -> tuple[str, ...]:
    """What an element says about the text in it."""
    out = [tag] if tag in TELLING_TAGS else []
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("hidden", "aria-hidden"):
            out += ["unseen"] * (value != "false")
        elif name == "style":
            out += ["unseen"] * ("display:none" in value.replace(" ", "").lower())
        else:
            out += [NAME_GROUP[p.lower()] for p in NAME_PART.findall(value) if p.lower() in NAME_GROUP]
    return tuple(dict.fromkeys(out))


def leaf_blocks(page: str) -> list[tuple[str, list[str]]]:
    """Text and features of every leaf block with text, in page order."""
    blocks, stack = [], []
    parts, linked, in_link, at = [], 0, False, 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, _features(text, linked, stack)))
        parts, linked = [], 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not token["end"]
            continue
        close()
        in_link = False
        if token["end"]:
            for place in range(len(stack) - 1, -1, -1):
                if stack[place][0] == tag:
                    del stack[place:]
                    break
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        same, stop = IMPLIED_END.get(tag, ((), ()))
        for place in range(len(stack) - 1, -1, -1) if same else ():
            if stack[place][0] in stop:
                break
            if stack[place][0] in same:
                del stack[place:]
                break
        if tag not in VOID:
            stack.append((tag, _element(tag, token["attributes"])))
    parts.append(page[at:])
    close()
    return blocks


def _features(text: str, linked: int, stack: list[tuple[str, tuple[str, ...]]]) -> list[str]:
    said = [x for _, names in stack for x in names]
    words = text.count(" ") + 1
    size = "1" if words == 1 else "2-4" if words < 5 else "5-11" if words < 12 else "12-"
    share = linked / len(text)
    links = "none" if not share else "some" if share < 0.5 else "most"
    return ["bias", f"leaf {stack[-1][0] if stack else 'none'}", f"nearest {said[-1] if said else 'none'}",
            f"words {size}", f"links {links}", f"words {size} links {links}",
            "ends as sentence" if text[-1] in ".!?:\"'" else "ends open",
            *(["copyright"] if "©" in text[:40] else []), *{f"in {x}" for x in said}]


class Field:
    """Weights per feature for main text against the rest, and for each step between labels."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.steps = np.zeros((2, 2))

    def scores(self, blocks: list[list[str]]) -> list[float]:
        get = self.weights.get
        return [sum(get(f, 0.0) for f in block) for block in blocks]

    def decode(self, blocks: list[list[str]]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi); 1 is main text."""
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for k, score in enumerate(self.scores(blocks)):
            if k:
                from_other = (other + stay0 < main + to0, other + to1 < main + stay1)
                other, main = max(other + stay0, main + to0), max(other + to1, main + stay1)
                back.append(from_other)
            main += score
        labels = [int(main > other)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1] if blocks else []

    def _learn(self, blocks: list[list[str]], labels: list[int], rate: float, decay: float) -> None:
        """One gradient step on the log-likelihood of a page's labels."""
        score, count = np.array(self.scores(blocks)), len(blocks)
        ahead, behind = np.zeros((count, 2)), np.zeros((count, 2))
        ahead[0, 1] = score[0]
        for k in range(1, count):
            ahead[k] = np.logaddexp(ahead[k - 1, 0] + self.steps[0], ahead[k - 1, 1] + self.steps[1])
            ahead[k, 1] += score[k]
        for k in range(count - 2, -1, -1):
            after = behind[k + 1] + (0.0, score[k + 1])
            behind[k] = np.logaddexp(after[0] + self.steps[:, 0], after[1] + self.steps[:, 1])
        total = np.logaddexp(*ahead[-1])
        chance = np.exp(ahead[:, 1] + behind[:, 1] - total)
        for block, label, p in zip(blocks, labels, chance):
            for f in block:
                old = self.weights.get(f, 0.0)
                self.weights[f] = old + rate * (label - p - decay * old)
        change = np.zeros((2, 2))
        for k in range(1, count):
            change[labels[k - 1], labels[k]] += 1
            change -= np.exp(ahead[k - 1][:, None] + self.steps + (behind[k] + (0.0, score[k])) - total)
        self.steps += rate * (change - decay * self.steps)


def train(pages: list[str], epochs: int = 6, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Train on pages whose main-text blocks begin with ``MARK``."""
    field = Field()
    examples = []
    for page in pages:
        blocks = leaf_blocks(page.replace(MARK, ""))
        labels = [int(MARK in text) for text, _ in leaf_blocks(page)]
        if blocks:
            examples.append(([features for _, features in blocks], labels))
    for epoch in range(epochs):
        for blocks, labels in examples:
            field._learn(blocks, labels, rate / (1 + epoch), decay)
    return field


def main_text(page: str | None, field: Field) -> str:
    """The page's main text: its blocks in page order, joined by line breaks."""
    blocks = leaf_blocks(page or "")
    labels = field.decode([features for _, features in blocks])
    return "\n".join(text for (text, _), label in zip(blocks, labels) if label)


def extract_text(pages: DataFrame, field: Field | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` with its HTML column replaced by ``text`` and ``n_chars``.

    White space within a block becomes one space, character references are decoded,
    and nothing else is changed or cut. NULL, empty and text-free pages give the empty
    text. A column already named ``text`` or ``n_chars`` is replaced. Without ``field``
    one is trained on the labelled pages of this package.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    shared = pages.sparkSession.sparkContext.broadcast(field or train(labelled_pages()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            texts = [main_text(page, shared.value) for page in batch.column(html_col).to_pylist()]
            yield pa.record_batch(
                {c: batch.column(c) for c in kept}
                | {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept, F.col(html_col)).mapInArrow(run, schema)
