"""Tests for main text extraction on synthetic pages and on sample pages with a known layout."""

import html
import re

import pytest

from remitflow.llm import queries
from remitflow.llm.page_outline import outline
from remitflow.llm.pages import TemplateDetectionConfig, extract_main_text
from tests.llm.corpus import (
    add_conflicting_columns,
    ordered,
    get_executed_plan,
    prose,
    collect_sorted_tuples,
)


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_unmarked_page(page_id, *paragraphs):
    """Build a page whose template can be distinguished from its article only by repetition across pages."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f'<div class="x{page_id}"><div>The Daily Thing</div><div>Est. 1901</div></div>'
        f'<div class="y"><h1>Story {page_id}</h1>{body}<div>Tell your friends</div></div><p>Imprint'
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("plain  text", ["plain text"]),
        (
            "<p>a<b>b</b> <i>c\n\td</i>&nbsp;&amp;&#233;&#x41; &am<p><b>e<br>f",
            ["ab c d &éA &am", "e", "f"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p><p>no"</script><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f</footer>",
            ["a"],
        ),
        (
            '<div id="cookieNotice">c</div><p class="lead">a<span class="ad">x</span></p><ol id="comments"><li>c',
            ["a"],
        ),
        (
            "<p>out</p><article><header><h1>t</h1></header>a<article>reply</article></article>",
            ["t", "a"],
        ),
        (
            '<main><p>a</p><div class="comments"><article>a much longer reply</article></div></main>',
            ["a"],
        ),
        (
            '<form><div class="sidebar-left"><h1>t</h1><p>a long story</p></div></form>',
            ["t", "a long story"],
        ),
        (
            '<div class="has-sidebar"><p>a<p hidden>b<p style="display: none">c</div>',
            ["a"],
        ),
        (
            '<div><a href="/">Home</a> <a href="/n">News</a></div><p>see <a>this</a></p>',
            ["see this"],
        ),
        (
            '<div class="a"><h1>t</h1>story</div><div class="a">more</div><div>reply</div>',
            ["t", "story", "more"],
        ),
        (
            '<div class="a"><h1>t</h1>by me</div><div class="b">the story</div>',
            ["t", "by me", "the story"],
        ),
        ("<div>out</div><main><div><h1>t</h1>story</div></main>", ["t", "story"]),
        ('</div></p><![odd]><p title="a>b">1 < 2<p', ["1 < 2"]),
        ("<p>&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(16),
)
def test_extracts_content_blocks_from_single_page(page, blocks):
    page_outline = outline(page)
    assert [
        block.removesuffix("<p")
        for block, is_aside in zip(page_outline["blocks"], page_outline["aside"])
        if not is_aside
    ] == blocks


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_removes_host_template_and_preserves_articles(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    articles = {
        page_id: [prose(page_id)] + ["A much quoted line."] * (page_id < 4)
        for page_id in range(6)
    }
    urls = ["http://Site.example/a", "https://user@site.example:8080/a b?c#d"]
    rows = [
        (page_id, urls[page_id % 2], make_unmarked_page(page_id, *article))
        for page_id, article in articles.items()
    ]
    rows += 20 * rows[:1]
    expected = [
        (page_id, "\n".join([f"Story {page_id}", *articles[page_id]]))
        for page_id, *_ in rows
    ]

    full_text = "The Daily Thing\nEst. 1901\nStory 7\nalone\nTell your friends\nImprint"
    rows += [
        (7, url, make_unmarked_page(7, "alone"))
        for url in ("http://other.example", "no url", None)
    ]
    expected += 3 * [(7, full_text)]

    extracted_df = extract_main_text(
        add_conflicting_columns(make_pages_df(spark, rows))
    )
    assert ("hashpartitioning" in get_executed_plan(extracted_df)) == (
        broadcast_limit == "-1"
    )
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == ordered(expected)


def test_frequency_only_detection_removes_rotating_ads_and_preserves_duplicated_article(
    spark,
):
    articles = [prose(max(page_id, 9)) for page_id in range(30)]
    rows = [
        (
            page_id,
            "//site.example",
            f"<div>Buy brand {page_id % 5}</div><div><p>{article}</div><footer>{page_id}</footer>",
        )
        for page_id, article in enumerate(articles)
    ]
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), TemplateDetectionConfig(trust_markup=False)
    )
    expected = ordered(
        (page_id, f"{article}\n{page_id}", 1)
        for page_id, article in enumerate(articles)
    )
    assert (
        collect_sorted_tuples(extracted_df, "page_id", "text", "n_template_blocks")
        == expected
    )


def test_handles_null_empty_and_deeply_nested_pages(spark):
    nested_html = "".join(f"<div>😀{depth}" for depth in range(30_000))
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "//h", "<br>"),
        (3, "//h", nested_html),
    ]
    text = "\n".join(f"😀{depth}" for depth in range(30_000))
    actual = collect_sorted_tuples(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text", "n_chars"
    )
    assert actual == [(1, "", 0), (2, "", 0), (3, text, len(text)), (None, "", 0)]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = collect_sorted_tuples(
        queries.table(spark, sample_data, "pages"), "page_id", "url", "html"
    )
    expected = ordered(
        (page_id, url, extract_article(page)) for page_id, url, page in pages
    )
    assert (
        collect_sorted_tuples(
            queries.main_text(spark, sample_data), "page_id", "url", "text"
        )
        == expected
    )
