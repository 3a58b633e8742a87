import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm.html_extraction import extract_main_text, rank_content_paths
from reelrank.llm.html_page import Page
from tests.llm.corpora import words
from tests.tables import TIGHT_LIMITS

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"

FRAGMENTS = [*"<>/ =\"'&;x", "<p>", "</p>", "<div>", "</div>", "<nav>", "<td>"]

PAGE_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Tab</title><style>p {}</style>
<script>var end = "</p>";</script></head><body class="has-sidebar"><header>Site</header>
<nav><ul><li><a href="/">Home<li><a href="/a">More</ul></nav><div id="cookie-notice">Agree</div>
<article><header><h1>Fish &amp; chips</h1></header><!-- <p>hidden</p> -->
<p title="a > b">One <b>bo</b>ld\n  word&#33;<br>1 < 2 &lt;p&gt;<p><i>Unclosed
<div class="ad-slot"><p>Buy</p></div><ul><li>First<li><a href=x>Second</a></ul>
<form><label>Mail</label></form><section class="comments"><article>Me too</article></section>
</article><aside>Also</aside><footer>&copy;</footer>"""


def read(html: str) -> str:
    return Page(html).read()[1]


def test_extracts_article_without_boilerplate():
    assert (
        read(PAGE_WITH_BOILERPLATE)
        == "Fish & chips\nOne bold word!\n1 < 2 <p>\nUnclosed\nFirst\nSecond"
    )


@pytest.mark.parametrize(
    "wrapper", ["<form><main>", '<div class="sidebar-wrap"><article>']
)
def test_keeps_main_content_nested_in_boilerplate(wrapper):
    assert (
        read(f"{wrapper}<h1>Title</h1><p>Text</p><form>Search</form>") == "Title\nText"
    )


@pytest.mark.parametrize("topic", ["tag-social", "category-advertising"])
def test_topic_classes_are_not_treated_as_boilerplate(topic):
    assert (
        read(f'<div class="post {topic}"><p>Text</p><div class="social">Like</div>')
        == "Text"
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<p><a ", "<!--", "<a x='", "</x>"]
)
def test_parses_malformed_html_in_linear_time(opening):
    assert read("<p>Text</p>" + opening * 50_000) == "Text"


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    page = Page("".join(fragments))
    assert all(block and block == block.strip() for block in page.blocks)
    assert all(candidate in page.at(candidate.path) for candidate in page.best(1))


def test_host_consensus_corrects_per_page_extraction_errors(spark, tight_limits):
    rng = random.Random(1)
    articles = [words(rng, 5 if n < 3 else 200) for n in range(30)]
    templates = [
        '<div class="x"><div class="post-{}"><p>{}</p></div><div class="y"><p>{}</p></div></div>',
        '<table id="t{}"><tr><td class="l">{}<td class="r">{}</table>',
    ]
    html_pages = [
        templates[n % 2].format(n, text, words(rng, 40))
        for n, text in enumerate(articles)
    ]
    rows = [
        (n, f"https://{'Ee'[n % 2]}x.test:80/{n}", html)
        for n, html in enumerate(html_pages)
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    assert read(html_pages[0]) != articles[0]
    assert rank_content_paths(pages_df).collect() == [
        ("ex.test", ["table#t*/td.l", "div.x/div.post-*"])
    ]
    assert [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ] == articles


def test_handles_multiple_unlabelled_templates_per_host(spark):
    rng = random.Random(2)
    menu = " | ".join(f'<a href="/{n}">Link {n}</a>' for n in range(4))
    templates = [
        "<div>{menu}</div><div><h1>{0}</h1>{1}<br><br>{2}</div><div>{other}</div>",
        "<div>{other}</div><article><h1>{0}</h1><div>{1}</div><div>{menu}</div><P>{2}</article>",
        '<div class="c1">{other}</div><div class="c2"><h1>{0}</h1><ol><li>{1}<li>{2}</ol></div>',
        '<div class="t"><h1>{0}</h1><p>{1}</div><div class="u">{other}</div><div class="t">{2}',
    ]
    blocks_by_page = [[words(rng, size) for size in (5, 90, 40)] for _ in range(40)]
    rows = [
        (
            n,
            "http://a.test/",
            templates[n % 4].format(*blocks, menu=menu, other=words(rng, 30)),
        )
        for n, blocks in enumerate(blocks_by_page)
    ]
    actual = (
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text.split("\n") for row in actual] == blocks_by_page


@pytest.mark.parametrize("settings", [{}, TIGHT_LIMITS], ids=["broadcast", "salted"])
def test_finds_content_path_for_every_template_on_large_host(
    spark, configure, settings
):
    configure(settings)
    rng = random.Random(3)
    topics = ["".join(letters) for letters in product("abcdef", repeat=2)]
    template = (
        '<div class="post category-{}"><p>{}</p></div><div class="y"><p>{}</p></div>'
    )
    articles = [
        (topic, words(rng, size)) for topic in topics for size in (0, 5, *[200] * 5)
    ]
    rows = [
        (n, "http://a.test/", template.format(*article, words(rng, 40)))
        for n, article in enumerate(articles)
    ]
    pages_df = spark.createDataFrame(rows * 2, PAGES_SCHEMA)
    actual = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [row.text for row in actual] == [
        text for _, text in articles for _ in range(2)
    ]
    assert rank_content_paths(pages_df).first().paths == [
        f"div.category-{t}.post" for t in topics
    ]


def test_path_counts_as_present_regardless_of_rank(spark):
    rng = random.Random(4)
    blocks_by_page = [[words(rng, 10) for _ in range(40)] for _ in range(12)]
    template = '<div class="box">Box</div><{0} class="post"><div>{1}</div></{0}>'
    html_pages = [
        template.format("main" if n < 2 else "article", "</div><div>".join(blocks))
        for n, blocks in enumerate(blocks_by_page)
    ]
    html_pages += ['<div class="box">Alone</div>'] * 2
    pages_df = spark.createDataFrame(
        [(n, "http://a.test/", h) for n, h in enumerate(html_pages)], PAGES_SCHEMA
    )
    actual = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [row.text.split("\n") for row in actual] == [
        *blocks_by_page,
        ["Alone"],
        ["Alone"],
    ]
    assert rank_content_paths(pages_df).collect() == [
        ("a.test", ["article.post", "main.post"])
    ]


def test_deeply_nested_page_is_ranked_and_fully_extracted(spark):
    pages_df = spark.createDataFrame(
        [(1, "http://a/", "<article>" + "<div>x" * 50_000)] * 2, PAGES_SCHEMA
    )
    assert (
        extract_main_text(pages_df).select("path", "n_chars").collect()
        == [("article", 99_999)] * 2
    )


def test_empty_article_at_preferred_path_returns_empty_text():
    assert Page("<div>Elsewhere</div><article></article>").read(["article"]) == (
        "article",
        "",
    )


def test_preserves_rows_for_edge_case_pages(spark):
    long_html = "<p>😀 word</p>" * 50_000
    rows = [
        (1, None, "Bare"),
        (None, "::", None),
        (2, "", ""),
        *[(3, "http://a/", long_html)] * 2,
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    pages_df = pages_df.selectExpr("*", "7 AS text", "8 AS host", "9 AS paths")
    result_df = extract_main_text(pages_df).select(
        "page_id", "n_chars", "host", "paths"
    )
    expected_sizes = [(None, 0), (1, 4), (2, 0), (3, 349_999), (3, 349_999)]
    assert result_df.orderBy("page_id").collect() == [
        (*row, 8, 9) for row in expected_sizes
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
