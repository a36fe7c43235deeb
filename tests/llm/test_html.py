"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re

import pytest

from siltworks.llm.html_outline import parse_outline
from siltworks.llm.html_text import extract_main_text
from siltworks.llm.queries import page_texts, read_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted_rows

FULL_PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div id="cookieNotice">We use cookies</div><script>var a = "<p>no</p>";</script>
<div class="layout-with-sidebar"><main><article class="post tag-ads">
<header><h1>Caf&eacute; &amp; <i>bar</i></h1></header>
<p>One
   two<!-- no --> <a href=x>three</a>&#33;<span class="ad">Buy</span></p>
<div class=ad-slot>Buy</div>
<form><label>Mail</label><input><button>Go</button></form><p hidden>No</p>
<section id="social-history"><pre><span class="comment"># code</span></pre></section>
<section class="comments"><article><p>Nice</p></article></section><footer>Tags</footer>
</article></main><aside><article>Teaser</article></aside></div><footer>(c)</footer></body></html>"""


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (FULL_PAGE, ["Café & bar", "One two three!", "# code"]),
        ("<p><b>a<br><p>b<ul><li>c<li>d</ul>e</x><table><td>f<td>g", list("abcdefg")),
        ("<form><nav>no</nav><article>a</article></form>", ["a"]),
        (
            "<div><a>Home</a> | <a>About</a></div><h2><a>a</a></h2><p>b <a>c</a>",
            ["a", "b c"],
        ),
        ("a &lt;p&gt; &amp;lt; 1 < 2 &am", ["a <p> &lt; 1 < 2 &am"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
        ("<p>a</p><script>cut off", ["a"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
    ],
    ids=range(8),
)
def test_parse_outline_extracts_content_blocks_from_markup(page, blocks):
    assert [block for block in parse_outline(page).blocks if block] == blocks


def test_removes_boilerplate_per_host_without_markup_hints(spark):
    rng = random.Random(16)
    slogan = generate_text(rng, 8)
    quote = generate_text(rng, 20)
    adverts = [generate_text(rng, 6) for _ in range(5)]

    def make_page(page_number, article):
        body = "".join(f"<p>{paragraph}</p>" for paragraph in article)
        return (
            f"<div class=a><p>{slogan}</p></div><div class=b>{adverts[page_number % 5]}</div>"
            f"<div class=c>{body}<p>Read on</p>loose words</div>"
        )

    articles = [[generate_text(rng, 30), *[quote] * (n % 4 == 0)] for n in range(20)]
    articles += [articles[1]] * 40
    rows = [
        (n, f"https://me@SITE.example:8/{n}", make_page(n, articles[n]))
        for n in range(20)
    ]
    rows += [(n, "//site.example/copy", rows[1][2]) for n in range(20, 60)]
    expected = [(n, "\n".join(paragraphs)) for n, paragraphs in enumerate(articles)]

    full_text = "\n".join([slogan, adverts[0], "alone", "Read on", "loose words"])
    for url in ("http://other.example/", None, "no host"):
        rows.append((None, url, make_page(0, ["alone"])))
        expected.append((None, full_text))
    long_article = [generate_text(rng, 5) for _ in range(20_000)]
    rows += [
        (70, None, None),
        (70, "http://site.example", ""),
        (71, rows[0][1], make_page(0, long_article)),
    ]
    expected += [(70, ""), (70, ""), (71, "\n".join(long_article))]
    result = extract_main_text(pages(spark, rows), use_markup=False)
    assert collect_sorted_rows(result, "page_id", "text") == sort_rows(expected)


def test_removes_article_blocks_only_if_on_nearly_every_page(spark):
    def make_article(n):
        return [f"story {n}", *["a popular quote"] * (n < 7)]

    rows = [
        (
            n,
            "http://a.example",
            f"<article><p>{'<p>'.join(make_article(n))}<p>Follow us</article>",
        )
        for n in range(10)
    ]
    actual = collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text", "n_template_blocks"
    )
    assert actual == [(n, "\n".join(make_article(n)), 1) for n in range(10)]


def test_extracts_article_text_from_generated_pages(spark, medium_tables):
    def extract_article(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>?", article_html)
        ]
        return "\n".join(filter(None, blocks))

    input_rows = collect_sorted_rows(
        read_table(spark, medium_tables, "pages"), "page_id", "html"
    )
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in input_rows
    ]
    assert (
        collect_sorted_rows(
            page_texts(spark, medium_tables), "page_id", "text", "n_chars"
        )
        == expected
    )
