"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text at its block-level tags. The first pass looks
at each block alone: where it stands in the page, the share of its text inside
links, its length and its share of stop words make it content, boilerplate, or
leave it open. In the second pass an open block is content if the nearest block
decided by its text, before or after it in the same part of the page, is content.
Where most text is in a language without known stop words, length alone decides.
An article element says itself what belongs to the main text: all of it but for
elements that hold something else. Where main elements have most of the text,
blocks outside them are boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.sources.tables import read_table

# Tags that don't interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold a page's main text.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video select option textarea button datalist".split())
OUTSIDE = frozenset("nav footer aside form menu dialog".split())
MAIN = frozenset("article main".split())
# Elements that may stand in a head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
# Names in class, id and role that mark an element as something beside the main text.
OUTSIDE_WORDS = frozenset(
    "ad ads adbox adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs captcha comment comments "
    "consent cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification overlay pager pagination popup promo promoted promotion recommended related "
    "respond replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "teaser toolbar widget widgets".split()
)
# Words that may stand beside those in one name, as in main-menu; others change its meaning, as in has-sidebar.
NEUTRAL_WORDS = frozenset("site main primary secondary top bottom bar list item items box block area section links form text".split())
# Frequent words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """a about all also an and are as at be been but by can for from had has have he her his if in into is it its more no not of
    on one or our she so that the their them there they this to was we were what when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr im ist mit
    nach nicht noch nur oder sich sie sind über um und von vor war wie wird zu zum zur
    au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous ou où par pas plus pour que qui sa
    se ses son sont sur un une vous
    al como con cuando del desde donde ella el ellos entre era esta este fue ha hay las lo los más muy o para pero por porque sin
    sobre su sus también tiene una uno y ya
    che da dei della di gli i non più per sono una
    ao com da das do dos e em foi mais na nas não no nos os pela pelo são seu sua um uma
    dat een en het hij ik in is maar met niet om ook te van voor wat ze zijn""".split()
)

_WORDS = re.compile(r"[^\W\d_]+")
_SPACE = re.compile(r"\s+")
_NOT_LETTERS = re.compile(r"[^a-z]+")


@dataclass(frozen=True)
class Thresholds:
    """Characters and shares that decide a block."""

    short: int = 70
    long: int = 200
    many_links: float = 0.5
    few_stop_words: float = 0.10
    many_stop_words: float = 0.25


# Elements of running text; a name says how they look, not what they hold.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figure figcaption table".split())


def _named_outside(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> bool:
    """Whether a whole name in class, id or role stands for something beside the main text.

    Inside a main element an id is where links lead to, and running text is part of it.
    """
    if inside and tag in TEXT_TAGS:
        return False
    for key, value in attrs:
        if value and key in (("class", "role") if inside else ("class", "id", "role")):
            for name in value.lower().split():
                words = set(filter(None, _NOT_LETTERS.split(name)))
                if words & OUTSIDE_WORDS and words <= OUTSIDE_WORDS | NEUTRAL_WORDS:
                    return True
    return False


class _Blocks(HTMLParser):
    """Collects (text, characters in links, part) per block.

    The part is 0 outside any main element, else the number of that element;
    blocks that stand in boilerplate elements have part -1. The names of the
    elements numbered in ``wrappers`` don't count. ``found`` numbers those around
    a main element that only a name or a form hides.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.mains = 0
        self.articles: set[int] = set()  # those main elements that are articles
        self.found: set[int] = set()
        self._wrappers = wrappers
        self._open: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, the part within it, and the element's number
        self._count = 0
        self._tags: Counter[str] = Counter()  # open elements by tag
        self._text: list[str] = []
        self._linked = 0
        self._links = 0

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            self.blocks.append((text, self._linked, self._open[-1][1]))
        self._text.clear()
        self._linked = 0

    def _part(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        part = self._open[-1][1]
        if part == -2 or tag in HIDDEN:
            return -2
        if part == -1:
            if tag in MAIN:
                self._find_wrappers()
            return part
        if tag in ("html", "body"):
            return part
        if tag in MAIN and not (part > 0 and _named_outside(tag, attrs, True)):
            self.mains += 1
            if tag == "article":
                self.articles.add(self.mains)
            return self.mains
        wraps = self._count in self._wrappers
        if tag in OUTSIDE and not (wraps and tag == "form") or tag == "header" and part == 0 or not wraps and _named_outside(tag, attrs, part > 0):
            return -1
        return part

    def _find_wrappers(self) -> None:
        tag, _, number = next(e for e in self._open if e[1] == -1)
        if number not in self.found and (tag == "form" or tag not in OUTSIDE and tag != "header"):
            self.found.update(e[2] for e in self._open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            elif tag not in INLINE:
                self._end_block()
            return
        if tag == "body" or self._open[-1][0] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")
        self._count += 1
        part = self._part(tag, attrs)
        if tag not in INLINE or part != self._open[-1][1]:
            self._end_block()
        if tag == "p" and self._open[-1][0] == "p":
            self._open.pop()
            self._tags["p"] -= 1
        self._open.append((tag, part, self._count))
        self._tags[tag] += 1
        self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        place = 0
        if self._tags[tag]:
            place = next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag)
        if tag not in INLINE:
            self._end_block()
        if place:
            if self._open[place][1] != self._open[-1][1] or self._open[place - 1][1] != self._open[-1][1]:
                self._end_block()
            closed = Counter(t for t, *_ in self._open[place:])
            self._links -= closed["a"]
            self._tags.subtract(closed)
            del self._open[place:]

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] != -2:
            self._text.append(data)
            if self._links:
                self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def blocks_of(html: str) -> tuple[list[tuple[str, int, int]], set[int]]:
    """The blocks of a page, and the parts that are articles."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    if parser.found and not parser.mains:  # all main elements stand in wrappers with misleading names
        parser = _Blocks(frozenset(parser.found))
        parser.feed(html)
        parser.close()
    return parser.blocks, parser.articles


def _first_pass(text: str, linked: int, part: int, t: Thresholds) -> bool | None:
    """Content, boilerplate, or open."""
    if part < 0 or linked > t.many_links * len(text):
        return False
    if len(text) < t.short:
        return None
    words = _WORDS.findall(text.lower())
    stop_words = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    return stop_words >= t.many_stop_words or stop_words >= t.few_stop_words and len(text) >= t.long or None


def main_text(html: str | None, thresholds: Thresholds = Thresholds()) -> str:
    """The content blocks of a page in order, joined by one space."""
    blocks, articles = blocks_of(html or "")
    first = [b[2] in articles or _first_pass(*b, thresholds) for b in blocks]
    within, beside = (sum(len(b[0]) for b, own in zip(blocks, first) if own and (b[2] > 0) == main) for main in (True, False))
    if within > beside:
        first = [own if b[2] else False for b, own in zip(blocks, first)]
    balance: Counter[int] = Counter()  # by part: long open text less that of content
    for (text, _, part), own in zip(blocks, first):
        if own or own is None and len(text) >= thresholds.short:
            balance[part] += -len(text) if own else len(text)
    first = [
        True if own is None and len(text) >= thresholds.short and balance[part] > 0 else own
        for (text, _, part), own in zip(blocks, first)
    ]
    nearest = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        label: dict[int, bool] = {}
        seen: list[bool | None] = [None] * len(blocks)
        for i in order:
            part = blocks[i][2]
            if part >= 0 and first[i] is not None:
                label[part] = first[i]
            seen[i] = label.get(part)
        nearest.append(seen)
    undecided = not any(first)  # a page of short blocks only
    kept = []
    for (text, _, part), own, before, after in zip(blocks, first, *nearest):
        if own is None:  # inside a main element only boilerplate on both sides outweighs it
            own = undecided or before or after or part > 0 and None in (before, after)
        if own:
            kept.append(text)
    return " ".join(kept)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``text``: empty for null, empty or contentless pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return pages.withColumn("text", extract(html))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
