"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm import jobs
from barloom.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_main_text,
    propagate_labels,
    extract_page_text,
)
from tests.support import make_df, rows_of

PROSE = " ".join(
    [
        "The river runs by the old mill, and it has done so for as long as there was a town."
    ]
    * 3
)
BOILERPLATE_TEXT = " ".join(
    [
        "We use these files to learn what you do on this site, and that is all there is to it."
    ]
    * 3
)
MENU_HTML = "<div><a href='/'>Home</a> | <a href='/about'>About us</a></div>"
KEYWORDS_HTML = "<div>" + "cheap flights hotels cars deals " * 9 + "</div>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"{MENU_HTML}<h1>Mill</h1><p>{PROSE}<p>So it goes.<p>{PROSE}</p>{KEYWORDS_HTML}<p>Bye",
            f"Mill {PROSE} So it goes. {PROSE}",
        ),
        (
            f"<div>{BOILERPLATE_TEXT}</div><article><h1>T</h1><p>1 2</p></article><div>{BOILERPLATE_TEXT}</div>",
            "T 1 2",
        ),
        (
            f"<article><p>A</p><div class='ad-slot'>{BOILERPLATE_TEXT}</div><p>B</p>{MENU_HTML}<p>C</p></article>",
            "A B C",
        ),
        (
            f"<main><p>{PROSE}</p><section id=readerComments><article><p>{BOILERPLATE_TEXT}</article></section></main>",
            PROSE,
        ),
        (
            f"<header><h1>Site</h1></header><p>{PROSE}</p><aside>{BOILERPLATE_TEXT}</aside><form>{BOILERPLATE_TEXT}</form>",
            PROSE,
        ),
        (
            f"<body class=sidebar><form><h1>T</h1><p>{PROSE}</p><footer>Mine</footer></form>",
            f"T {PROSE}",
        ),
        (
            f"<div class=has-sidebar><p>{PROSE}</p><article>Read on</article></div>{MENU_HTML}",
            PROSE,
        ),
        (
            "<article><header><h1>T</h1></header><ul><li class=ad>no<li>yes</ul></article>",
            "T yes",
        ),
        (
            "<article><p>a<b>b</b>\n\t c<br>d &lt;p&gt; &amp;amp; &#xe9;&#233; 1 < 2</p>",
            "ab c d <p> &amp; éé 1 < 2",
        ),
        (
            "<article>a<script>'</p>'</script><!-- <p>x --><style>p{}</style>"
            "<i title='>'>b</i><i hidden>c</i>",
            "ab",
        ),
        ("<article>&#" + "9" * 5000 + ";", "�"),
        (
            f"<div>{BOILERPLATE_TEXT}</div><div><h1>T</h1><p>{PROSE}<p>{PROSE}<p>{PROSE}<p>The end.</div>"
            f"<div><div>Ann wrote:</div><p>{BOILERPLATE_TEXT}</div>",
            f"T {PROSE} {PROSE} {PROSE} The end.",
        ),
        (f"<article><p>A</p>{MENU_HTML}<p>B</p>{MENU_HTML}</article>", "A B"),
        (MENU_HTML + KEYWORDS_HTML, ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text(page, text):
    assert extract_page_text(page) == text


def test_ambiguous_blocks_inherit_labels_from_nearest_classified_neighbours():
    labels = [SHORT, GOOD, SHORT, SHORT, GOOD, SHORT, NEAR_GOOD, SHORT, BAD, NEAR_GOOD]
    assert propagate_labels(labels, [0] * 10, BAD) == [BAD, *[GOOD] * 6, BAD, BAD, BAD]
    assert propagate_labels([GOOD, SHORT, SHORT, BAD], [0, 2, 1, 2], BAD) == [
        GOOD,
        GOOD,
        BAD,
        BAD,
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<a href=",
                "'",
                ">",
                "<",
                "</div>",
                "<td>",
                "<!--",
                "<article>",
                "x ",
                "&",
            ]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<div class=ad>", "<b>", "<a x='", "<script>", "<!--", "</p>"]
)
def test_parses_pathological_html_in_linear_time(piece):
    assert extract_page_text("<article><p>kept</p>" + piece * 50_000) == "kept"


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{PROSE}</p>" * 5_000
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, long_page, "x"),
        (None, "<main>a", "x"),
        (None, "<main>a", "x"),
    ]
    pages = make_df(spark, rows, "page_id bigint, html string, TEXT string")
    expected = [
        (None, "a"),
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, " ".join([PROSE] * 5_000)),
    ]
    assert rows_of(extract_main_text(pages), "page_id", "text") == expected
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, corpus, corpus_sql):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = corpus_sql("SELECT page_id, html FROM pages ORDER BY page_id").to_pylist()
    expected = [
        (
            page["page_id"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in pages
    ]
    assert (
        rows_of(jobs.page_main_text(spark, corpus), "page_id", "text", "n_chars")
        == expected
    )
