"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block becomes a line and every removed element
leaves a run of empty lines.  The text per sliding window of lines then surges
where the article starts and dives where it ends.
"""

from __future__ import annotations

import html
import itertools
import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import ship_package

#: Lines in a window; also the empty lines that a removed element leaves.
WINDOW = 3
#: A stretch of lines counts as a surge from this share of the page's fullest window.
SURGE_SHARE = 0.2
#: Text in article elements counts so many times where the main stretch is sought.
ARTICLE_WEIGHT = 3
#: The article's container holds at least this share of the main stretch.
CONTAINER_SHARE = 0.9

#: Elements whose content is never article text.
REMOVED = frozenset(
    "nav footer aside form script style noscript template iframe svg canvas object select button menu dialog "
    "head title textarea audio video map".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold the article on pages that mark it.
ARTICLE = frozenset(["article", "main"])
#: Elements that no attribute removes.
WHOLE = frozenset(["html", "body", "main"])
#: Words in an element's class, id or role that mark it as something beside the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu menubar breadcrumb breadcrumbs sidebar aside complementary contentinfo footer masthead header topbar cookie "
    "cookies consent notice notices popup modal newsletter subscribe subscription signup login comment comments disqus "
    "respond replies share sharing social related recommended toolbar widget pagination pager skip search".split()
)
#: Names of elements that can be longer than the article, so that their size says nothing.
LENGTHY = frozenset("ad ads advert advertisement sponsored cookie cookies comment comments disqus respond replies".split())
#: A name that starts with one of these tells of the page's layout, as in ``has-sidebar``.
STATES = frozenset("has no not with without".split())

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def aside_names(tag: str, attributes: str, in_article: bool) -> tuple[frozenset[str], bool]:
    """The words for something beside the article in an element's class, id and role, and whether one is wholly in ``LENGTHY``."""
    words: set[str] = set()
    names: set[str] = set()
    for m in MARKS.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            found = [w.lower() for w in WORD.findall(name)]
            if found and found[0] not in STATES:
                words.update(found)
                names.add(name.lower())
    if tag in ARTICLE or in_article:
        words.discard("header")
    return ASIDE_WORDS & words, bool(names & LENGTHY)


@dataclass(slots=True)
class Block:
    """An element and its lines, from ``first`` up to ``last``."""

    tag: str
    first: int
    last: int = 0
    removed: bool = False
    named: frozenset[str] = frozenset()
    lengthy: bool = False


def page_lines(page: str) -> tuple[list[tuple[str, bool]], list[Block]]:
    """The page's lines, each with whether it stands in an article element, and the page's blocks in order.

    Elements that are never article text have no lines; those that only have a
    name of something beside the article keep theirs.
    """
    lines: list[tuple[str, bool]] = []
    blocks: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, Block | None, bool]] = []  # open elements; whether each marks the article
    opened: dict[str, int] = {}
    asides = articles = at = 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, articles > 0))
        parts.clear()

    def close() -> None:
        nonlocal asides, articles
        tag, block, marks = stack.pop()
        if block:
            end_line()
            block.last = len(lines)
            asides -= block.removed
        opened[tag] -= 1
        articles -= marks

    last_tag = page.rfind(">")
    while at < len(page):
        if at > last_tag:  # nothing closes any more: what follows is text, up to a comment
            ends = [i for i in (page.find("<!--", at), page.find("<![CDATA[", at)) if i >= 0]
            if not asides:
                parts.append(page[at : min(ends, default=len(page))])
            break
        token = TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if not asides:
            parts.append(text)
        if token is None:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE and not asides:
            end_line()
        if token[1]:
            if opened.get(tag):
                while stack[-1][0] != tag:
                    close()
                close()
        elif tag not in VOID:
            if tag in RAW:  # nothing in these is markup
                ended = RAW[tag].search(page, at)
                at = ended.end() if ended else len(page)
                continue
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                close()
            removed = tag in REMOVED or tag == "header" and not articles or bool(token[3] and tag not in WHOLE and HIDDEN.search(token[3]))
            # A name says nothing of parts of a line, or of a paragraph of the article.
            nameless = tag in WHOLE or tag in INLINE or tag == "p" and articles > 0
            named, lengthy = aside_names(tag, token[3], articles > 0) if token[3] and not nameless else (frozenset(), False)
            block = None
            if not asides and (removed or named or tag not in INLINE):
                end_line()
                block = Block(tag, len(lines), 0, removed, named, lengthy)
                blocks.append(block)
                asides += removed
            marks = tag in ARTICLE and not named
            stack.append((tag, block, marks))
            opened[tag] = opened.get(tag, 0) + 1
            articles += marks
    end_line()
    while stack:
        close()
    return lines, blocks


def _sums(sizes: Iterable[int]) -> list[int]:
    return list(itertools.accumulate(sizes, initial=0))


def beside_article(lines: list[tuple[str, bool]], blocks: list[Block]) -> list[Block]:
    """The outermost blocks that go, in order.

    A name alone does not remove blocks that hold most of the page's text or most of
    the text in article elements: they then wrap the article, or its parts.
    """
    weights = _sums(len(text) * (ARTICLE_WEIGHT if inside else 1) for text, inside in lines)
    marked = _sums(len(text) * inside for text, inside in lines)
    held: dict[frozenset[str], int] = {}  # weight by name, nested blocks counted once
    ends: dict[frozenset[str], int] = {}
    for block in blocks:
        if block.named and not block.lengthy and block.first >= ends.get(block.named, 0):
            held[block.named] = held.get(block.named, 0) + weights[block.last] - weights[block.first]
            ends[block.named] = block.last
    gone: list[Block] = []
    for block in blocks:
        if gone and block.first < gone[-1].last or not (block.removed or block.named):
            continue
        most = not block.lengthy and 2 * held.get(block.named, 0) > weights[-1]
        if block.removed or not (most or 2 * (marked[block.last] - marked[block.first]) > marked[-1]):
            gone.append(block)
    return gone


def article_container(blocks: list[Block], total: list[int], first: int, last: int) -> tuple[int, int]:
    """The lines of the smallest block that holds nearly all text of a stretch; all lines without such a block."""
    least = CONTAINER_SHARE * (total[last] - total[first])
    holding = [(b.first, b.last) for b in blocks if total[min(b.last, last)] - total[min(max(b.first, first), last)] >= least and b.last > first]
    return min(holding, key=lambda b: b[1] - b[0], default=(0, len(total) - 1))


def main_text(page: str | None) -> str:
    """The page's article: its blocks in order, one per line.

    The text per window surges where a stretch starts and dives to nothing where it
    ends.  The stretch with the most text is the main one, where text in article
    elements counts ``ARTICLE_WEIGHT`` times.  These lines stay:

    * all in the container of the main stretch: the page's article elements if it
      stands in one, else the smallest block around it;
    * the last headline before a container without one;
    * other stretches that reach ``SURGE_SHARE`` of the fullest window, but no article
      element beside a main stretch that stands in none.
    """
    lines, blocks = page_lines(page or "")
    rows: list[int] = []  # numbers of lines, -1 for an empty one
    start = 0
    for block in beside_article(lines, blocks):
        rows += [*range(start, block.first), *[-1] * WINDOW]
        start = block.last
    rows += range(start, len(lines))
    spaced: list[int] = []
    for i in rows:  # the edge of an article element ends a stretch, too
        if spaced and i >= 0 <= spaced[-1] and lines[i][1] != lines[spaced[-1]][1]:
            spaced += [-1] * WINDOW
        spaced.append(i)

    total = _sums(len(lines[i][0]) if i >= 0 else 0 for i in spaced)
    windows = [total[min(i + WINDOW, len(spaced))] - total[i] for i in range(len(spaced))]
    stretches: list[tuple[int, int]] = []
    start = 0
    while start < len(spaced):
        if spaced[start] < 0:
            start += 1
            continue
        dive = start
        while dive < len(spaced) and windows[dive]:
            dive += 1
        stretches.append((start, dive))
        start = dive
    if not stretches:
        return ""
    in_article = lambda stretch: lines[spaced[stretch[0]]][1]
    main = max(stretches, key=lambda s: (total[s[1]] - total[s[0]]) * (ARTICLE_WEIGHT if in_article(s) else 1))
    marked, least = in_article(main), SURGE_SHARE * max(windows)
    kept = {i for s in stretches if max(windows[s[0] : s[1]]) >= least and in_article(s) <= marked for i in spaced[s[0] : s[1]]}
    if marked:
        kept.update(i for i in rows if i >= 0 and lines[i][1])
    else:
        numbers = [i for i in spaced[main[0] : main[1]] if i >= 0]
        first, last = article_container(blocks, _sums(len(text) for text, _ in lines), numbers[0], numbers[-1] + 1)
        kept.update(range(first, last))
    headlines = [b for b in blocks if b.tag == "h1" and b.first < b.last and b.first <= spaced[main[0]]]
    if headlines and not any(b.tag == "h1" and b.first in kept for b in blocks):
        kept.update(range(headlines[-1].first, headlines[-1].last))
    return "\n".join(lines[i][0] for i in rows if i >= 0 and i in kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the markup, and ``n_chars``, its code points.

    White space within a block becomes one space and character references are
    decoded.  A null or empty page, or one without an article, gives the empty
    text.  Elements that never close end with their parent or the page.  Other
    columns pass through; existing ``text`` and ``n_chars`` columns are replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    others = [c for c in pages.columns if c not in (html_col, text_col, "n_chars")]
    texts = pages.select(*others, extract(F.coalesce(F.col(html_col).cast("string"), F.lit(""))).alias(text_col))
    return texts.select("*", F.char_length(text_col).cast("long").alias("n_chars"))


__all__ = ["extract_main_text", "main_text", "page_lines"]
