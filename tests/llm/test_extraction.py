"""Tests for main text extraction on synthetic websites."""

import random

from jetwake.llm.extraction import extract_main_text
from tests.llm.corpus import random_text, table

SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, rows, **options) -> list[str]:
    extracted = (
        extract_main_text(table(spark, rows, SCHEMA), **options)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.page_id, row.url) for row in extracted] == [row[:2] for row in rows]
    assert all(row.n_chars == len(row.text) for row in extracted)
    return [row.text for row in extracted]


def make_non_semantic_page(
    rng: random.Random, issue_number: int, first_paragraph: str, second_paragraph: str
) -> str:
    """Build an HTML page with no semantic markup to identify its boilerplate."""
    return f"""<body><div><div>The Daily Example, issue {issue_number}</div>
        <div><a href="/a">{random_text(rng, 3)}</a> <a href="/b">{random_text(rng, 3)}</a></div>
        <div><div><h1>Today</h1><p>{first_paragraph}</p></div><div>Print this story</div><div><p>{second_paragraph}</p></div></div>
        <div><div>We have been reporting the news for many years, and here is all about us.</div>
             <div>{random_text(rng, 2)}</div></div></div>All rights reserved</body>"""


def test_entropy_alone_removes_per_host_boilerplate(spark):
    rng = random.Random(15)
    articles = [(random_text(rng, 40), random_text(rng, 15)) for _ in range(12)]
    pages = [
        make_non_semantic_page(rng, issue_number, *article)
        for issue_number, article in enumerate(articles)
    ]
    rows = [
        (n, f"https://{'NEWS' if n % 2 else 'news'}.example/{n}", html)
        for n, html in enumerate(pages)
    ]
    rows += [(20 + i, "http://me@news.example:80/copy", pages[0]) for i in range(30)]
    rows.append(
        (
            99,
            "https://other.example/",
            "<div><div>The Daily Example, issue 1</div><div>Own text</div></div>",
        )
    )
    expected = [
        f"Today {first} {second}" for first, second in [*articles, *articles[:1] * 30]
    ]
    assert extract_texts(spark, rows, trust_markup=False) == [
        *expected,
        "The Daily Example, issue 1 Own text",
    ]


def test_removes_boilerplate_from_single_page_using_semantic_markup(spark):
    html = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>var p = "</p>";</script></head>
        <body class="has-sidebar"><form><header>Site</header><nav>Menu</nav><div id="cookieNotice">Cookies</div>
        <div>Breaking</div><main><article><header><h1>Fish &amp; chips</h1></header><!-- <p>draft</p> -->
        <p title="a > b"><b>First&nbsp; line<br>sec<i>ond</i>
        line<p>1 < 2, see <a href=/x>this</a>&#33;<div class="ad-slot">Buy</div><span hidden>No</span>
        <ul><li>One<li>Two</ul><table><tr><td>A<td>B</table><form><label>Mail</label></form>
        <section class="comments"><article>First!</article></section></article><div>Teaser</div></main>
        <aside>More</aside><footer>&copy; Us</footer></form></body></html>"""
    expected = "Fish & chips First line second line 1 < 2, see this! One Two A B"
    assert extract_texts(spark, [(1, "https://one.example/", html)]) == [expected]


def test_drops_unmarked_comments_outside_subtree_with_title_and_longest_text(spark):
    body = random_text(random.Random(1), 50)
    html = f"""<div><div><div class="entry-header"><h1>Title</h1></div><div><p>{body}</div><div>The end</div></div>
        <div><div><b>Ann</b><p>Nice one</div><div><b>Bob</b><p>I disagree</div></div></div>"""
    assert extract_texts(spark, [(1, "https://blog.example/", html)]) == [
        f"Title {body} The end"
    ]


def test_preserves_article_text_in_near_duplicate_pages(spark, nothing_broadcast):
    body = random_text(random.Random(16), 60)
    pages = [
        f"<nav>Menu</nav><article><h1>Same</h1><p>{body}</p><p>{'x' * n}</p></article>"
        for n in range(1, 13)
    ]
    rows = [
        (page_id, "https://copies.example/", html) for page_id, html in enumerate(pages)
    ]
    assert extract_texts(spark, rows) == [
        f"Same {body} {'x' * n}" for n in range(1, 13)
    ]


def test_preserves_numbers_and_full_tables_in_same_host_articles(spark):
    rng, rows, expected = random.Random(27), [], []
    for page_id, (host, tag) in enumerate(
        [("marked", "article")] * 2 + [("unmarked", "div")] * 2
    ):
        body = random_text(rng, 40)
        units_sold = 120 + page_id
        total = f"In all {units_sold + 7}" if tag == "article" else ""
        html = f"""<{tag}><h1>Sales</h1><p>{body}</p><table><tr><th>Year<th>Sold<tr><td>2024<td>{units_sold}</table>
            <div>{total}</div><table><tr><td>Print<td>Send</table></{tag}><div>Visitor {page_id}</div>"""
        rows.append((page_id, f"https://{host}.example/{page_id}", html))
        expected.append(f"Sales {body} Year Sold 2024 {units_sold} {total}".strip())
    assert extract_texts(spark, rows) == expected


def test_handles_edge_case_pages(spark):
    long_text = random_text(random.Random(17), 50_000)
    expected_by_html = {
        None: "",
        "": "",
        "plain 😀 text": "plain 😀 text",
        "<nav>Only a menu</nav>": "",
        "</p></div>stray<p": "stray",
        "open<script>never closed": "open",
        "<div>" * 3000 + "deep": "deep",
        f"<p>{long_text}": long_text,
    }
    rows = [
        (None, "https://odd.example/", "<p>No id"),
        *((n, None, html) for n, html in enumerate(expected_by_html)),
    ]
    rows += [(50, "no host", "<p>Twice")] * 2
    assert extract_texts(spark, rows) == [
        "No id",
        *expected_by_html.values(),
        "Twice",
        "Twice",
    ]


def test_handles_empty_input(spark):
    assert extract_texts(spark, []) == []
