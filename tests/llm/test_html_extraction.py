import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import queries
from landfall.llm.html_blocks import read_page
from landfall.llm.html_extraction import extract_main_text
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support.compare import assert_same_rows

SCHEMA = "page_id long, url string, html string"


def make_unlabelled_page(page_number, *paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from main content."""
    menu = f'<div><a class="n{page_number}" href="/{page_number}">Home</a> <a>About</a></div>'
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<body>{menu}<div>{body}<p>Tell a friend</p></div><div>Made by us</div></body>"
    )


def test_page_texts_returns_only_article_text(spark, corpus_dir):
    def build_expected_row(page):
        article_html = re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    rows = queries.page_texts(spark, corpus_dir).collect()
    assert_same_rows([row[:4] for row in rows], map(build_expected_row, pages))
    assert any(row.n_template_blocks for row in rows)


def test_removes_template_per_host_and_keeps_quotations(spark):
    articles = [[prose(n, 30), *["A popular quotation"] * (n % 2)] for n in range(20)]
    urls = ["https://me@Site.example:8080/a", "http://site.example?b"]
    pages = [
        (n, urls[n % 2], make_unlabelled_page(n, *parts))
        for n, parts in enumerate(articles)
    ]
    pages.append((99, "https://other.example/", make_unlabelled_page(0, "Alone")))
    result = extract_main_text(spark.createDataFrame(pages, SCHEMA)).drop("url")
    expected = [(n, " ".join(parts), 3) for n, parts in enumerate(articles)]
    assert_same_rows(
        result, [*expected, (99, "Home About Alone Tell a friend Made by us", 0)]
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>un<b>bro</b>ken<br>line<p>next</p>tail", "unbroken line next tail"),
        ("<p> a\n\t&amp;lt; &#233;&nbsp;&euro; < b R&D", "a &lt; é € < b R&D"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->body',
            "body",
        ),
        (
            "<nav>m</nav><header>h</header>text<aside>s</aside><form>f</form><footer>f",
            "text",
        ),
        (
            '<div class="cookieNotice">c</div><p class="lead shadow">p<div id="top-ad">a</div>',
            "p",
        ),
        (
            '<div role="navigation">m</div><p hidden>h<p style="display: none">h<p>p',
            "p",
        ),
        ('a <span class="ad">b <span>c</span> d</span> e', "a e"),
        (
            "<p>teaser<article><header><h1>Title</h1></header>body</article>",
            "Title body",
        ),
        (
            '<article>body</article><div id="comments"><article>reply</article></div>',
            "body",
        ),
        ('<form><div class="has-sidebar"><main>body</main>side</div></form>', "body"),
        (
            '<ul><li class="ad">a<li>b</ul><table><tr><td class="menu">c<td>d</table>',
            "b d",
        ),
        ('<pre><span class="comment"># why</span></pre>', "# why"),
        ('</div></i>text<![odd]><a href="cut off', "text"),
    ],
)
def test_parses_html_like_a_browser(page, text):
    assert " ".join(filter(None, read_page(page).blocks)) == text


@pytest.mark.parametrize(
    "page, text",
    [
        ('<h2 id="related-work">Related work</h2><p>body', "Related work body"),
        (
            '<h2><span id="Social_life">Social life</span></h2><p>body',
            "Social life body",
        ),
        ('<article class="post tag-cookies category-social"><p>body</article>', "body"),
        (
            '<div class="page has-sidebar no-ads"><p>body<div class="sidebar">s</div></div>',
            "body",
        ),
        (
            '<h3 class="comments-title">Replies</h3><div class="no-print ad">a</div>body',
            "body",
        ),
    ],
)
def test_keeps_content_with_incidental_boilerplate_keyword_in_class_or_id(page, text):
    assert " ".join(filter(None, read_page(page).blocks)) == text


@given(
    st.lists(
        st.sampled_from("< > </ <! <![ <? -- & &# x p div nav script \" = ' ;".split())
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    page = read_page("".join(fragments))
    assert all(
        0 <= tree.first <= tree.last < len(page.blocks) for tree in page.subtrees
    )


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 20_000)
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (None, "not a url", "bare", "bare"),
        (3, "http://b.example/", "<div>" + long_text.replace(" ", "<div>"), long_text),
        *[(4, "http://c.example/", "<div>same</div><div>page</div>", "same page")] * 9,
        *[
            (n, None, f"<div>menu</div><p>text {n}", f"menu text {n}")
            for n in range(10, 19)
        ],
    ]
    pages = add_conflicting_columns(
        spark.createDataFrame(cases, f"{SCHEMA}, text string")
    )
    assert_same_rows(
        extract_main_text(pages), [(n, url, text, 0) for n, url, _, text in cases]
    )
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_removes_template_per_section_at_any_path_depth(spark):
    notice = "<p>Prices may change</p>"
    menu = "<div>Scores Teams</div>"
    sections = [
        (60, "/en/shop/{}/item", notice),
        (6, "/en/sport/{}/?from=/en/shop/", menu),
        (134, "/en/news/{}", ""),
    ]
    pages, expected = [], []
    for n_pages, path, boilerplate in sections:
        for n in range(len(pages), len(pages) + n_pages):
            parts = [prose(n, 30), *["A popular quotation"] * (n % 2)]
            parts += ["Prices may change"] * (n == 199)
            page = make_unlabelled_page(n, *parts).replace(
                "</body>", f"{boilerplate}</body>"
            )
            pages.append((n, f"https://site.example{path.format(n)}", page))
            expected.append((n, " ".join(parts), 3 + bool(boilerplate)))
    assert_same_rows(
        extract_main_text(spark.createDataFrame(pages, SCHEMA)).drop("url"), expected
    )


def test_keeps_article_versions_and_removes_section_notice_from_short_page(spark):
    notice = "Prices may change at any time"
    articles = {f"story/{n}": [prose("story", 60), f"Version {n}"] for n in range(10)}
    articles |= {f"news/{n}": [prose(n, 30)] for n in range(20)}
    articles |= {
        f"shop/{n}": [prose(f"shop {n}", 30) if n else "Sold", notice]
        for n in range(10)
    }
    pages = [
        (n, f"https://site.example/{path}", make_unlabelled_page(n, *parts))
        for n, (path, parts) in enumerate(articles.items())
    ]
    result = extract_main_text(spark.createDataFrame(pages, SCHEMA)).select(
        "page_id", "text"
    )
    texts = (
        " ".join(part for part in parts if part != notice)
        for parts in articles.values()
    )
    assert_same_rows(result, enumerate(texts))
