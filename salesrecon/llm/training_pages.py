"""Labelled web pages for training the main-text extractor.

Pages are composed from the layouts that sites use: a main text in one of several
containers, between and around menus, notices, adverts, forms, comments and footers.
The composition knows which blocks are main text and puts ``MARK`` in front of them,
so every page comes with a label for each of its blocks. The words are syllables
without meaning: only structure and shape of the text can be learned.
"""

from __future__ import annotations

import random

# A private-use character that stands before every block of main text.
MARK = "\ue000"

# {s}: a sentence, {w}: one to three words, {l}: a link, {m}: main text follows.
MAIN_CONTAINERS = [
    "<article>{}</article>", "<main><article>{}</article></main>", "<main>{}</main>",
    "<div class='post-content'>{}</div>", "<div id='content'><div class='entry'>{}</div></div>",
    "<section class='story-body'>{}</section>", "<div itemprop='articleBody'>{}</div>",
    "<div role='main'>{}</div>", "<div class='article-text'>{}</div>", "<div>{}</div>",
    "<table><tr><td>{}</td></tr></table>", "<article class='post'><div class='body'>{}</div></article>",
]
MAIN_BLOCKS = [
    "<p>{m}{s}</p>", "<p>{m}{s} {s}</p>", "<p>{m}{s} {s} {s} {l} {s}</p>", "<p>{m}{w}.</p>",
    "<p><b>{m}{s}<br>{s}</b></p>", "<h2>{m}{w}</h2><p>{m}{s}</p>", "<p>{m}{s}",
    "<ul><li>{m}{s}</li><li>{m}{s}</li></ul>", "<ol><li>{m}{w}</li><li>{m}{w}</li></ol>",
    "<blockquote>{m}{s}</blockquote>", "<pre>{m}{w}</pre>", "<div>{m}{s} {s}</div>",
    "<table><tr><th>{m}{w}</th><td>{m}{w}</td></tr></table>",
]
TITLES = ["<h1>{m}{w}</h1>", "<h1>{m}{s}</h1>", "<header><h1>{m}{w} {w}</h1></header>", ""]
INSIDE = [
    "<div class='ad'>{s}</div>", "<aside>{s}</aside>", "<div class='share'>{l} {l}</div>",
    "<div class='related'><h3>{w}</h3><ul><li>{l}</li><li>{l}</li></ul></div>",
    "<div class='newsletter'><form><label>{w}</label><p>{s}</p></form></div>",
    "<ins class='advertisement'><p>{s} {s}</p></ins>", "<div class='promo-box'><p>{s}</p></div>",
]
BEFORE = [
    "<nav><ul><li>{l}</li><li>{l}</li><li>{l}</li></ul></nav>", "<header><a href='/'>{w}</a><p>{s}</p></header>",
    "<div class='menu'>{l} {l} {l}</div>", "<ul id='navigation'><li>{l}</li><li>{l}</li></ul>",
    "<div class='cookie-notice'><p>{s} {s}</p></div>", "<div id='consent' role='dialog'>{s} {l}</div>",
    "<div class='ad'>{s}</div>", "<div class='ad-banner'><p>{s} {s}</p></div>",
    "<form class='search'><label>{w}</label></form>", "<div class='breadcrumbs'>{l} {l}</div>",
    "<div id='header'><h1>{w}</h1><p>{s}</p></div>", "<div class='alert'>{s}</div>",
    "<ul><li>{l}</li><li>{l}</li><li>{l}</li><li>{l}</li></ul>",
    "<div style='display: none'>{s}</div>", "<div hidden><p>{s} {s}</p></div>",
    "<div class='topbar'><span>{w}</span></div>", "<div class='sidebar'><h3>{w}</h3><p>{s}</p></div>",
]
AFTER = [
    "<footer>&copy; {w} {s}</footer>", "<footer><p>{s}</p><p>{s} {s}</p></footer>",
    "<div id='footer'><p>&copy; 2020 {w}</p></div>", "<aside><h3>{w}</h3><p>{s} {s}</p></aside>",
    "<section class='comments'><h2>{w}</h2><div class='comment'><p>{s} {s}</p></div>"
    "<div class='comment'><p>{s}</p></div></section>",
    "<div id='comments'><article class='comment'><p>{s} {s} {s}</p></article></div>",
    "<ol class='comment-list'><li><p>{s}</p></li><li><p>{s} {s}</p></li></ol>",
    "<div class='sidebar'><ul><li>{l}</li><li>{l}</li></ul><p>{s}</p></div>",
    "<form><p>{s}</p><label>{w}</label></form>", "<div class='related-posts'><p>{l}</p><p>{l}</p></div>",
    "<div class='ad'><p>{s}</p></div>", "<div class='newsletter-signup'><p>{s} {s}</p></div>",
    "<div class='copyright'>{s}</div>", "<p>&copy; {w} {w}</p>",
]
SYLLABLES = "an be co de er fi ga ho in ka lo mi ne or pa re su ta un ve".split()


class _Composer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.random
        return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4)))
                        for _ in range(pick.randint(low, high)))

    def fill(self, template: str) -> str:
        out = template.replace("{m}", MARK)
        while "{s}" in out:
            # Text may stop without a mark wherever it stands, so its end alone tells nothing.
            sentence = self.words(3, 40).capitalize() + self.random.choice((".", ".", ".", "!", "?", "", ""))
            out = out.replace("{s}", sentence, 1)
        while "{l}" in out:
            out = out.replace("{l}", f"<a href='/{self.words(1, 1)}'>{self.words(1, 4)}</a>", 1)
        while "{w}" in out:
            out = out.replace("{w}", self.words(1, 6), 1)
        return out

    def page(self) -> str:
        pick = self.random
        blocks = pick.choices(MAIN_BLOCKS, k=pick.randint(1, 12))
        for _ in range(pick.choice((0, 0, 1, 2))):
            blocks.insert(pick.randint(0, len(blocks)), pick.choice(INSIDE))
        main = pick.choice(MAIN_CONTAINERS).format(pick.choice(TITLES) + "".join(blocks))
        parts = [*pick.sample(BEFORE, pick.randint(0, 4)), main, *pick.sample(AFTER, pick.randint(0, 4))]
        whole = "".join(map(self.fill, parts))
        if pick.random() < 0.3:
            whole = f"<div id='page' class='content-wrapper'>{whole}</div>"
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{whole}</body></html>"


def labelled_pages(count: int = 600, seed: int = 11) -> list[str]:
    """``count`` pages whose main-text blocks begin with ``MARK``."""
    composer = _Composer(seed)
    return [composer.page() for _ in range(count)]
