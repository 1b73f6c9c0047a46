"""Main text of pages against a plain reading of their article, and pages that test the rules."""

import html
import re
import time

import pytest

from aerowx.llm import html_text

import helpers

PROSE = "This is a long sentence about the weather that was in the valley when we came to the house on the hill. " * 3
LINK = '<p><a href="/x">A paragraph of the article that is a link from start to end, as lists of sources are</a></p>'


def test_an_article_stays_whole():
    """A made-up article with parts that look like boilerplate, and an advert after it."""
    parts = ['<h2 class="banner">Heading</h2>', LINK, "<p>Short.</p>", LINK, f'<section id="notice"><p>{PROSE}</p></section>', f"<p>{PROSE}</p>"]
    beside = ['<div class="ad">Buy now</div>', '<aside>See also</aside>', '<section class="comments"><article>I agree with all of this</article></section>']
    page = f"<body><nav>Home</nav><article>{''.join(parts)}{''.join(beside)}</article><div>{PROSE}Order it today.</div><footer>End</footer>"
    want = re.sub(r"\s+", " ", re.sub("<[^>]+>", " ", "".join(parts))).strip()
    assert html_text.main_text(page) == want


def test_text_beside_short_articles_stays():
    page = f"<body><div><p>{PROSE}</p><p>{PROSE}</p></div><article>A teaser of another page</article>"
    assert html_text.main_text(page).count("valley") == 6


@pytest.mark.parametrize("page", ["<font>a</i>" * 100_000, "<b><font>" * 50_000 + "</b>" * 50_000, "<div>" * 60_000 + "</p>" * 60_000])
def test_badly_closed_pages_take_little_time(page):
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 6


def test_all_pages_equal_a_plain_reading(spark):
    """The given pages mark what is no article text by element; a plain reading cuts those elements out."""
    folder = helpers.scale_dir("sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = html_text.extract_pages(spark, folder).collect()
    assert len(found) == len(pages)
    agree = 0
    for r in found:
        article = re.search(r"<article[^>]*>(.*?)</article>", pages[r.page_id] or "", re.S)
        if article:
            text = re.sub(r"<(script|style|aside|nav|form|footer|figure)\b.*?</\1>|<!--.*?-->", " ", article[1], flags=re.S)
            text = re.sub(r"\s+", " ", html.unescape(re.sub(r"</?(p|h\d|li|ul|ol|div|blockquote|br)\b[^>]*>", " ", text)))
            agree += re.sub(r"<[^>]+>", "", text).strip() == r.text
    assert agree > 0.9 * len(found)


def test_odd_tables(spark):
    pages = spark.createDataFrame([(1, None, "own"), (2, "", "own"), (3, f"<p>{PROSE * 2000}", None)], "page_id long, html string, text string")
    found = {r.page_id: len(r.text) for r in html_text.with_main_text(pages).collect()}
    assert found == {1: 0, 2: 0, 3: len(PROSE) * 2000 - 1}
    assert html_text.with_main_text(pages.limit(0)).count() == 0
