"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re
import time

import pytest

from tests import brute_force
from tests.llm.made_up_documents import (
    documents,
    generate_text,
    add_conflicting_columns,
)
from versekin.llm import queries
from versekin.llm.main_text import extract_page_text, extract_main_text

FIRST = generate_text(1, 30)
SECOND = generate_text(2, 25)
ARTICLE_HTML = f"<h1>Rain</h1><p>{FIRST}</p><p>So.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Rain\n\n{FIRST}\n\nSo.\n\n{SECOND}\n\nEnd."
MENU_HTML = (
    "<ul><li><a href='/?a>b'>Home</a><li><a href=/news>All the news of the day</a></ul>"
)
BOILERPLATE_HTML = [
    "<header><h1>The Daily Drizzle</h1></header>",
    f"<nav>{MENU_HTML}</nav>",
    f"<aside><p>{generate_text(3, 90)}</p></aside>",
    f'<div class="box cookie-notice"><p>{generate_text(4, 20)}</p><button>Accept</button></div>',
    f"<section id=comments><article><p>{generate_text(5, 200)}</p></article></section>",
    "<form><label>Name</label><input><textarea><p>type here</textarea></form>",
    '<script>let end = "</p></article>";</script><style>p {}</style><!-- <p>old</p> -->',
    '<p hidden>secret</p><p style="display: none">secret</p>',
    "<div role=contentinfo>&copy; Nobody</div><footer>Imprint</footer>",
]


@pytest.mark.parametrize("box", ["article", "main", "div"])
def test_removes_boilerplate_around_and_inside_article(box):
    boilerplate = "".join(BOILERPLATE_HTML)
    article = ARTICLE_HTML.replace(
        "<p>So", f"<div class=ad><div>Buy now</div></div>{MENU_HTML}<p>So"
    )
    page = f"<title>Rain</title><body class=sidebar>{boilerplate}<{box}>{article}</{box}>{boilerplate}"
    assert extract_page_text(page) == ARTICLE_TEXT


def test_finds_article_by_text_distribution_without_semantic_markup():
    header = (
        f"<div><p>The Daily Drizzle</p>{MENU_HTML}</div><div><p>Hello, reader</p></div>"
    )
    footer = f"<div><h3>Elsewhere</h3><p>{generate_text(6, 8)}</p></div><div><p>Imprint</p></div>"
    assert (
        extract_page_text(f"{header}<div>{ARTICLE_HTML}</div>{footer}") == ARTICLE_TEXT
    )
    two_part_page = f"{header}<div>{ARTICLE_HTML}</div><div><p>Advert</p></div><div>{ARTICLE_HTML}</div>{footer}"
    assert extract_page_text(two_part_page) == f"{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;amp; b&#33; &lt;p&gt; &eacute;&nbsp;\n x</p>",
            "a &amp; b! <p> é x",
        ),
        (
            "<P>un<B>bro</I>ken<BR>line<br> <br>next<p>1 < 2",
            "unbroken line\n\nnext\n\n1 < 2",
        ),
        ("<article><p><a href=x>See this</a></p><p>A.</p></article>", "See this\n\nA."),
        (f"<div>{FIRST}</div><article><p>Short.</p></article>", "Short."),
        (
            "<article><header><h1>Title</h1>By Ann</header>Body</article>",
            "Title\n\nBody",
        ),
        (
            f"<div>{FIRST}</div><div>So.</div><div>{SECOND}</div>",
            f"{FIRST}\n\nSo.\n\n{SECOND}",
        ),
        (
            f"<div>{ARTICLE_HTML}</div>" + "<article><p>A teaser.</p></article>" * 2,
            ARTICLE_TEXT,
        ),
        (
            f"<form><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
            ARTICLE_TEXT,
        ),
        (
            ARTICLE_HTML.replace("<p>", "<div class=text><p>").replace(
                "</p>", "</div>"
            ),
            ARTICLE_TEXT,
        ),
        ("<div>" + ARTICLE_HTML.replace("</h1>", "</h1></div><div>"), ARTICLE_TEXT),
        (
            f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Cloudy, 12 degrees</table>",
            ARTICLE_TEXT,
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<p>x &#" + "9" * 5000 + ";", "x �"),
        ("plain text", "plain text"),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (MENU_HTML, ""),
    ],
    ids=lambda value: value[:24],
)
def test_decodes_entities_collapses_whitespace_and_preserves_block_order(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<div>x", "</p>", "<b><p>", "&"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 30_000)
    assert time.process_time() - start_time < 3


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    long_page = "".join(f"<p>{generate_text(i, 40)}" for i in range(3000))
    rows = [(1, None), (2, ""), (3, ARTICLE_HTML), (3, ARTICLE_HTML), (4, long_page)]
    actual = add_conflicting_columns(documents(spark, rows)).select(
        "doc_id", extract_main_text("text")
    )
    expected = [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        long_page[3:].replace("<p>", "\n\n"),
    ]
    assert [text for _, text in sorted(actual.collect())] == expected
    assert documents(spark, []).select(extract_main_text("text")).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in blocks
        )
        return "\n\n".join(filter(None, blocks))

    pages = brute_force.read(sample_dir, "pages").itertuples()
    expected = [
        (page.page_id, page.url, text := extract_article(page.html), len(text))
        for page in pages
    ]
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)
