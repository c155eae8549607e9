"""Main text of web pages: boosted trees over DOM nodes, decoded from the root down.

Every block element gets features of its own tag and attribute words, of those
above it, of its depth, of its siblings, and of the density of text and links below
it. The trees give the log-odds that it holds part of the article. A node without
any can't have a descendant with some, so the labels are chosen together: for each
subtree the better of "nothing of this" and "this, with the best choice for each child".

The trees are trained on invented pages (``invented_page``) whose parts are known. No
text of a page is learned from. Scripts, styles, comments in the markup and the
page's head are never text. A null page gives an empty text.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm import boosting
from thermowatch.llm.chunks import slices

TRAIN_PAGES = 500

# Only a quote at the start of a value, behind the =, can hide a >.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*>?|[^<]+|<",
    re.S,
)
_NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+")
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style head template noscript svg iframe select textarea button title".split())
RAW = set("script style title textarea".split())
#: Any other element, or text, ends a head that is still open.
IN_HEAD = set("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Within these, and for themselves, a slash at the end of a tag closes the element.
FOREIGN = {"svg", "math"}
#: A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BLOCKS_END_P = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)
#: Words in attributes that tell what a block is for.
AROUND = set(
    "ad ads advert advertisement sponsor sponsored promo promotion banner nav navigation navbar menu breadcrumb "
    "breadcrumbs sidebar side aside widget footer header masthead cookie cookies consent notice alert popup modal "
    "overlay comment comments reply replies disqus respond discussion share sharing social follow related recommended "
    "more subscribe newsletter signup login search form pagination pager tags copyright legal toolbar topbar".split()
)
WITHIN = set("article post entry story content main body text prose blog page".split())
TAGS_AROUND = set("nav footer header aside form menu dialog".split())
TAGS_WITHIN = set("article main".split())
TAGS_TEXT = set("p h1 h2 h3 h4 h5 h6 blockquote pre td dd".split())


class Page:
    """Block elements of a page in order, and its text cut by the block it belongs to."""

    def __init__(self, source: str):
        self.tags, self.parents, self.words, self.ends = ["body"], [-1], [frozenset()], [0]
        self.texts: list[tuple[int, str]] = []
        links: list[int] = []
        stack, node, hidden, linked = [("body", 0)], 0, 0, 0
        at = 0
        while m := _TOKEN.match(source, at):
            at = m.end()
            tag = m[2]
            if tag is None:
                if m[0][0] != "<" or m[0] == "<":
                    if stack[-1][0] == "head" and m[0].strip():
                        node, hidden = self._leave_head(stack, hidden)
                    if not hidden:
                        self.texts.append((node, html.unescape(m[0])))
                        links.append(linked)
                continue
            tag = tag.lower()
            if m[1]:
                if tag == "a":
                    linked = 0
                if any(t == tag for t, _ in stack[1:]):
                    while len(stack) > 1:
                        last, _ = stack.pop()
                        hidden -= last in HIDDEN
                        if last == tag:
                            break
                    node = stack[-1][1]
                if tag not in INLINE:
                    self._gap(node, links)
                continue
            if hidden and tag not in IN_HEAD and (tag == "body" or stack[-1][0] == "head"):
                node, hidden = self._leave_head(stack, hidden)
            if tag in INLINE:
                linked = 1 if tag == "a" else linked
                continue
            self._gap(node, links)
            if tag in VOID or tag in ("html", "body"):
                continue
            if m[3].endswith("/") and (tag in FOREIGN or any(t in FOREIGN for t, _ in stack)):
                continue
            over = {"p"} if tag in BLOCKS_END_P else ENDS.get(tag, ())
            while stack[-1][0] in over:
                stack.pop()
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            hidden += tag in HIDDEN
            names = " ".join(_NAMES.findall(m[3])) if m[3] else ""
            self.parents.append(stack[-1][1])
            node = len(self.tags)
            self.tags.append(tag)
            self.words.append(frozenset(w.lower() for w in _WORD.findall(names)))
            stack.append((tag, node))
        self.linked = links

    @staticmethod
    def _leave_head(stack: list[tuple[str, int]], hidden: int) -> tuple[int, int]:
        """Close an open head with all in it; the node then open and the number of hidden elements."""
        names = [t for t, _ in stack]
        if "head" in names and "template" not in names:
            for t in names[names.index("head") :]:
                stack.pop()
                hidden -= t in HIDDEN
        return stack[-1][1], hidden

    def _gap(self, node: int, links: list[int]) -> None:
        self.texts.append((node, " "))
        links.append(0)

    def features(self) -> np.ndarray:
        n = len(self.tags)
        own, linked, blocks = np.zeros(n), np.zeros(n), np.ones(n)
        stops = np.zeros(n)
        for (node, text), link in zip(self.texts, self.linked):
            size = len(text.strip())
            own[node] += size
            linked[node] += size * link
            stops[node] += text.count(".") + text.count(",")
        chars, links, marks, texts = own.copy(), linked.copy(), stops.copy(), (own > 0).astype(float)
        children, turn = np.zeros(n), np.zeros(n)
        for k in range(n - 1, 0, -1):
            p = self.parents[k]
            for x in (chars, links, marks, texts, blocks):
                x[p] += x[k]
            children[p] += 1
        depth, rows, seen = np.zeros(n), [], np.zeros(n)
        bad, good = np.zeros(n), np.zeros(n)
        for k in range(n):
            p = self.parents[k]
            tag, words = self.tags[k], self.words[k]
            bad_here = len(words & AROUND) + 2 * (tag in TAGS_AROUND)
            good_here = len(words & WITHIN) + 2 * (tag in TAGS_WITHIN)
            if p >= 0:
                depth[k], turn[k] = depth[p] + 1, seen[p]
                seen[p] += 1
                bad[k], good[k] = bad[p], good[p]
            bad[k] += bad_here
            good[k] += good_here
            rows.append(
                (
                    bad_here, bad[k], good_here, good[k], tag in TAGS_TEXT, tag in ("ul", "ol", "li"), depth[k],
                    children[p] if p >= 0 else 0, turn[k], own[k], chars[k], links[k] / (chars[k] + 1),
                    chars[k] / blocks[k], texts[k], marks[k] / (chars[k] + 1), chars[k] / (chars[0] + 1),
                    chars[k] / (chars[p] + 1) if p >= 0 else 1, links[p] / (chars[p] + 1) if p >= 0 else 0,
                )
            )
        return np.array(rows, float)

    def choose(self, odds: np.ndarray) -> np.ndarray:
        """The most likely labels in which nothing lies below a node that has none."""
        without, within = -np.logaddexp(0, odds), -np.logaddexp(0, -odds)
        without[0], within[0] = 0, 0
        for k in range(len(odds) - 1, 0, -1):
            p = self.parents[k]
            within[p] += max(within[k], without[k])
            without[p] += without[k]
        held = np.zeros(len(odds), bool)
        held[0] = True
        for k in range(1, len(odds)):
            held[k] = held[self.parents[k]] and within[k] > without[k]
        return held

    def text(self, held: np.ndarray) -> str:
        """Text of the nodes held, with one space for each stretch of white space."""
        return " ".join("".join(t if held[k] else " " for k, t in self.texts).split())


def invented_page(rng: random.Random) -> str:
    """A page of random words in one of many layouts; article blocks carry data-article."""

    def words(low: int, high: int) -> str:
        parts = ["".join(rng.choices("aeinorstdlhc", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return "".join(w + rng.choice([" ", " ", " ", " ", " ", ", ", ". "]) for w in parts).strip() + rng.choice([".", ""])

    def links(low: int, high: int) -> str:
        return "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(rng.randint(low, high)))

    def named(*names: str) -> str:
        return rng.choice(["class", "id"]) + f'="{rng.choice(names)}"'

    def around() -> str:
        kinds = [
            lambda: f"<nav><ul>{links(2, 12)}</ul></nav>",
            lambda: f"<div {named('menu', 'main-nav', 'breadcrumb')}><ul>{links(2, 9)}</ul></div>",
            lambda: f"<div {named('ad', 'advert', 'ad-banner', 'sponsored', 'promo')}>{words(2, 40)}</div>",
            lambda: f"<header><h2>{words(1, 5)}</h2><p>{words(2, 12)}</p></header>",
            lambda: f"<aside {named('sidebar', 'x', 'widget')}><h3>{words(1, 4)}</h3><p>{words(5, 60)}</p></aside>",
            lambda: f"<div {named('sidebar', 'related', 'widget')}><h3>{words(1, 4)}</h3><p>{words(5, 60)}</p></div>",
            lambda: f"<div {named('cookie-notice', 'consent', 'alert', 'notice')}><p>{words(5, 40)}</p></div>",
            lambda: f"<form action='/s'><p>{words(1, 9)}</p><input name='q'><label>{words(1, 3)}</label></form>",
            lambda: f"<section {named('comments', 'replies', 'discussion')}><h2>{words(1, 3)}</h2>"
            + "".join(f"<div {named('comment', 'reply')}><p>{words(4, 70)}</p></div>" for _ in range(rng.randint(1, 6)))
            + "</section>",
            lambda: f"<div {named('share', 'newsletter', 'social')}>{words(2, 15)}</div>",
            lambda: f"<footer>{words(2, 14)}</footer>",
            lambda: f"<footer><p>{words(2, 14)}</p><ul>{links(1, 6)}</ul></footer>",
        ]
        return rng.choice(kinds)()

    def blocks() -> str:
        out = [f"<h1 data-article>{words(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.choice([1, 1, 2, 3, 5, 9, 20])):
            kind = rng.random()
            if kind < 0.8:
                out.append(f"<p data-article>{words(1, 90)}" + rng.choice(["</p>", "</p>", ""]))
            elif kind < 0.87:
                out.append(f"<h2 data-article>{words(1, 8)}</h2>")
            elif kind < 0.92:
                items = "".join(f"<li data-article>{words(2, 20)}</li>" for _ in range(rng.randint(1, 6)))
                out.append(f"<ul data-article>{items}</ul>")
            elif kind < 0.95:
                out.append(f"<blockquote data-article>{words(5, 50)}</blockquote>")
            else:
                out.append(around())
        return "".join(out)

    opened, closed = rng.choice(
        [
            ("<article>", "</article>"), ("<main><article>", "</article></main>"), ("<main>", "</main>"),
            ('<div class="post-content">', "</div>"), ('<div id="content"><div>', "</div></div>"), ("<div>", "</div>"),
            ('<section class="x1">', "</section>"), ("", ""),
        ]
    )
    before = "".join(around() for _ in range(rng.randint(0, 4)))
    after = "".join(around() for _ in range(rng.randint(0, 4)))
    return f"<html><body>{before}{opened}{blocks()}{closed}{after}</body></html>"


def known_nodes(source: str) -> tuple[Page, np.ndarray]:
    """An invented page and which of its nodes hold a part of the article."""
    page = Page(source.replace(" data-article", ' class="zzz"'))
    held = np.array(["zzz" in w for w in page.words])
    for k in range(len(held) - 1, 0, -1):
        held[page.parents[k]] |= held[k]
    return page, held


@functools.cache
def trained(seed: int = 1) -> boosting.Boosted:
    rng = random.Random(seed)
    pages = [known_nodes(invented_page(rng)) for _ in range(TRAIN_PAGES)]
    x = np.concatenate([p.features() for p, _ in pages])
    return boosting.fit(x, np.concatenate([held for _, held in pages]).astype(float))


def main_texts(model: boosting.Boosted, sources: list[str | None]) -> list[str]:
    pages = [Page(s or "") for s in sources]
    features = [p.features() for p in pages]
    odds = model.log_odds(np.concatenate(features))
    ends = np.cumsum([len(f) for f in features])[:-1]
    return [p.text(p.choose(o)) for p, o in zip(pages, np.split(odds, ends))]


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    model = trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "html")):
            texts = main_texts(model, part["html"].to_pylist())
            columns = [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
