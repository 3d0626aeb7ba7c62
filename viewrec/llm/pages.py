"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive and
tags negative, with weights learned from pages whose own markup names the
article.  One linear scan finds the contiguous region with the highest score.
The region is then widened to the element that holds it, so that short first
and last paragraphs are not lost.  Parts that markup names as something else
(menus, forms, adverts, comments) are left out and score against a region.
Layout wrappers carry such names too, so one that holds the article is read.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never article text.
SKIPPED_TAGS = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas "
    "dialog menu".split())
#: Words in class, id or role that name a part beside the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promos promotion banner "
    "nav navbar navigation menu menus breadcrumb breadcrumbs sidebar sidebars aside widget widgets related "
    "recommended footer masthead header cookie cookies consent notice notices alert popup modal overlay newsletter "
    "subscribe subscription signup login search share sharing social comment comments reply replies respond disqus "
    "complementary contentinfo dialog form pagination pager toolbar skip".split())
#: Names of reader comments, and words that such names are combined with.
COMMENT_NAMES = frozenset("comment comments reply replies respond disqus".split())
PART_NAMES = frozenset("area block body box container item list reader readers section thread user users wrap wrapper".split())
#: Why an element is left out: always, by a name that says nothing else, or by a name or form that may be a wrapper.
ALWAYS, NAMED, PERHAPS = 3, 2, 1
#: Elements that name the article themselves; their pages serve as labelled pages.
ARTICLE_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rt rp s "
    "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements within running text; a region that lies in one of them belongs to its parent.
PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead tfoot caption pre figcaption "
                           "summary address ul ol dl table blockquote".split())
#: What a start tag ends when it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"tr"}, "option": {"option"}}
#: Weights where no page names its article.
DEFAULT_WORD, DEFAULT_TAG = 1.0, -1.0

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|template|noscript|textarea|title|svg|iframe)(?=[\s/>])[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|(?=<)|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


class _Element:
    __slots__ = ("tag", "parent", "skipped", "article", "depth", "own", "words", "prose")

    def __init__(self, tag: str, parent: "_Element | None", attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.article = bool(parent and parent.article) or tag in ARTICLE_TAGS
        self.words = self.prose = 0  # all words, and those outside links and labels
        # a header in the article holds its title; elsewhere it is the site's
        if tag in SKIPPED_TAGS or tag == "header" and not self.article:
            self.own = ALWAYS
        else:
            self.own = PERHAPS if tag == "form" else 0
            if attributes and tag not in ("html", "body", "main"):
                self.own = max(self.own, self._reason(attributes))
        self.skipped = bool(parent and parent.skipped) or self.own == ALWAYS

    def _reason(self, attributes: str) -> int:
        if self.tag != "article" and _HIDDEN.search(attributes):
            return ALWAYS
        if self.tag == "header":
            return 0
        names = {w.lower() for found in _NAMES.findall(attributes) for w in _NAME_WORDS.findall(" ".join(found))}
        names -= {"form"} if self.tag == "form" else {"header"} if self.article else set()
        if SKIPPED_NAMES.isdisjoint(names):
            return 0
        comments = not COMMENT_NAMES.isdisjoint(names)
        return NAMED if names <= (SKIPPED_NAMES | PART_NAMES if comments else SKIPPED_NAMES) else PERHAPS


def _settle(elements: list[_Element]) -> None:
    """Decide which elements are left out, once all words are known; parents come first in ``elements``.

    Neither a name nor a form counts against what holds ``main`` or the page's
    one long article.  Within that article, or the page if none is named, they
    do not count against a wrapper that holds most of the running text either.
    """
    for e in reversed(elements):
        if e.parent and e.own != ALWAYS:
            e.parent.words += e.words
    mains, articles, inside = [], [], set()
    for e in elements:
        if e.tag == "main" and not e.skipped:
            mains.append(e)
        if e.parent in inside or e.tag == "article":
            # comments and teasers are articles too, but their names often say so
            if e.parent not in inside and not e.skipped and not e.own:
                articles.append(e)
            inside.add(e)
        if e.tag == "article":
            e.own = 0
    longest = max(articles, key=lambda e: e.words, default=None)
    if longest and 2 * longest.words > sum(e.words for e in articles):
        mains.append(longest)
    for e in mains:
        while e:
            if e.own != ALWAYS:
                e.own = 0
            e = e.parent

    within, named = {mains[-1] if mains else elements[0]}, set()
    for e in elements:
        if e.parent in within:
            within.add(e)
        if e.own >= NAMED or e.parent in named:
            named.add(e)
    most = sum(e.prose for e in within - named) / 2
    for e in reversed(elements):
        if e.own == PERHAPS and e in within and e.prose > most:
            e.own = 0
        if e.parent and not e.own:
            e.parent.prose += e.prose
    for e in elements:
        e.skipped = bool(e.own or e.parent and e.parent.skipped)


def read_page(page: str) -> list[tuple[_Element, str, int, list[str]]]:
    """Blocks of text in page order: (element, text, words, tags read since the last block)."""
    here = _Element("", None)
    elements, blocks, parts, tags, at = [here], [], [], [], 0
    link, linked = None, 0  # where in parts the open link or label begins, and such words of this block

    def end_link(more: int | None = None) -> None:
        nonlocal link, linked
        if link is not None:
            linked += len("".join(parts[link:]).split())
        link = more

    def end_block() -> None:
        nonlocal tags, linked
        end_link(None if link is None else 0)
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            words = text.count(" ") + 1
            blocks.append((here, text, words, tags))
            here.words += words
            here.prose += max(words - linked, 0)
            tags = []
        linked = 0

    def enter(element: _Element) -> None:
        nonlocal here
        here = element
        elements.append(element)

    def close(element: _Element) -> None:
        nonlocal here
        end_block()
        here = element.parent

    for token in _TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag in INLINE_TAGS:
            # an inline part that is an advert or a hidden note is its own element
            if tag == "a" or tag == "label":
                opens = not token[2] and (tag == "label" or "href" in token[4].lower())
                end_link(len(parts) if opens else None)
            if tag == "br":
                parts.append(" ")
            elif token[2] or not token[4] or here.skipped or not (inner := _Element(tag, here, token[4])).own:
                if token[2] and here.tag == tag:
                    close(here)
            else:
                end_block()
                enter(inner)
            tags.append(tag)
            continue
        end_block()
        tags.append(tag)
        if token[2]:
            open_ = here
            while open_ and open_.tag != tag:
                open_ = open_.parent
            if open_:
                here = open_.parent
            continue
        if here.tag == "p" or here.tag in CLOSES.get(tag, ()):
            here = here.parent
        if tag not in VOID_TAGS and not token[4].endswith("/"):
            enter(_Element(tag, here, token[4]))
    parts.append(page[at:])
    end_block()
    _settle(elements)
    return blocks


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and last position of the contiguous run with the highest sum, in one scan."""
    best, span, total, start = -math.inf, (0, -1), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, span = total, (start, i)
    return span


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The article's blocks joined by an empty line; empty if the page has none."""
    blocks = read_page(page or "")
    word, other = weights.get("", DEFAULT_WORD), weights.get("*", DEFAULT_TAG)
    scores = [(-word if e.skipped else word) * n + sum(weights.get(t, other) for t in tags)
              for e, _, n, tags in blocks]
    if all(e.skipped for e, *_ in blocks):
        return ""
    first, last = best_region([s if not e.skipped else min(s, 0) for s, (e, *_) in zip(scores, blocks)])
    inside = [e for e, *_ in blocks[first:last + 1] if not e.skipped] or [e for e, *_ in blocks if not e.skipped][:1]
    holder = inside[0]
    for element in inside[1:]:
        while element is not holder:
            if element.depth >= holder.depth:
                element = element.parent
            else:
                holder = holder.parent
    while holder.parent and (holder.tag in PARAGRAPH_TAGS or holder.tag in INLINE_TAGS):
        holder = holder.parent
    # sections and wrappers of a named article belong together
    while holder.article and holder.parent and holder.parent.article:
        holder = holder.parent

    def held(element: _Element) -> bool:
        while element and element.depth > holder.depth:
            element = element.parent
        return element is holder

    return "\n\n".join(text for e, text, *_ in blocks if not e.skipped and held(e))


def _tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words and tags inside and outside the articles of labelled pages."""
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch["html"]:
            blocks = read_page(page or "")
            if any(e.article for e, *_ in blocks):
                for e, _, n, tags in blocks:
                    counts = inside if e.article and not e.skipped else outside
                    counts[""] += n
                    counts.update(tags)
    kinds = sorted(inside | outside)
    if kinds:
        yield pd.DataFrame({"kind": kinds, "inside": [inside[k] for k in kinds], "outside": [outside[k] for k in kinds]})


def fit_weights(pages: DataFrame, most_rows: int = 2000) -> dict[str, float]:
    """Weight of a word (key ``""``) and of each tag, from at most ``most_rows`` pages.

    Pages are chosen by a hash of their id.  Those that name an article in
    their markup count.  A kind weighs the log odds of standing inside an
    article.  Words weigh at least 0.5, tags at most -0.5.
    """
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64(F.lit(5), "page_id"), "page_id").limit(most_rows)
    # at most most_rows ids are broadcast, so no page is shuffled
    rows = (pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").mapInPandas(_tally, "kind string, inside long, outside long")
            .groupBy("kind").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")).collect())
    odds = {r["kind"]: math.log((r["i"] + 1) / (r["o"] + 1)) for r in rows}
    return {k: max(0.5, min(v, 2)) if k == "" else min(-0.5, max(v, -4)) for k, v in odds.items()}


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Reads the whole ``html``.  Character references are decoded.  White space
    within a block becomes one space, and blocks are joined by an empty line.
    A missing or empty page, or one without text beside menus and the like,
    gives an empty text.  Repeated rows stay.  ``weights`` default to
    :func:`fit_weights` of the same pages.
    """
    learned = fit_weights(pages) if weights is None else weights

    @F.pandas_udf("string")
    def read(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in pages:
            yield pd.Series([main_text(page, learned) for page in part], dtype=object)

    return pages.select("page_id", "url", read("html").alias("text"))
