import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from spokewise.llm.extraction import extract_main_text, select_content_paths
from spokewise.llm.page import Page
from spokewise.llm.queries import read_corpus_table, html_extraction
from tests.llm.samples import prose, create_df, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = prose(0, 60)


def text_of(html):
    page = Page(html)
    return "" if page.best_path is None else page.text(page.best_path)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;&#x20AC;&nbsp;\n <b>b</b>c<p>&lt;p&gt;", ["a &€ bc", "<p>"]),
        pytest.param(f"a&#{'1' * 5000};", ["a\ufffd"], id="overlong_number"),
        ("<P><B>a<BR>b<br> <br/>c<p>d</i></div>", ["a b", "c", "d"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d<hr>e", ["a", "b", "c", "d", "e"]),
        ('<p title="x>y">1 < 2<script>"</p>"</script><!-- <p>no -->!', ["1 < 2!"]),
        ("<title>no</title><style>p{}</style>a<!-- never closed <p>no", ["a"]),
        (
            '<p>See <a href=/x/>this</a>.<p><a href="/y">All link</a>',
            ["See this.", "All link"],
        ),
        ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", ["a", "b", "c"]),
        (
            "<article><header><h1>T</h1>by X</header><section>a</section></article>",
            ["T", "a"],
        ),
        ('<form><div class="sidebar-layout"><main><p>a</p></main></div></form>', ["a"]),
        ('<div class="header-fixed"><div><h1>T</h1><p>a</p></div></div>', ["T", "a"]),
        (
            '<div id="page"><header><h1>Site</h1></header><div id="x"><p>a</div></div>',
            ["a"],
        ),
        (
            '<div class="x"><h1>T</h1><div class="y"><p>longer</p></div></div>',
            ["T", "longer"],
        ),
        ('<nav>menu</nav><div class="ad">buy</div><footer>legal</footer>', []),
    ],
)
def test_extracts_text_blocks_from_malformed_and_unusual_html(html, blocks):
    assert text_of(html) == "\n\n".join(blocks)


@pytest.mark.parametrize("wrapper", ["article", 'div class="x1"', "div"])
def test_removes_boilerplate_around_and_inside_article(wrapper):
    boilerplate = f"""<nav>menu</nav><aside>{prose(1, 99)}</aside><div id="cookieBanner">agree</div>
        <div class="box ad-slot">buy</div><form><label>mail</label></form><p hidden>unseen</p>
        <ul><li><a href="/1">one</a><li><a href="/2">two</a></ul><div role="navigation">up</div>
        <section class="comments"><article><p>{prose(2, 200)}</article></section>"""
    html = f"""<body class="has-sidebar"><header><h1>Site</h1></header>{boilerplate}
        <{wrapper}><h1>Title</h1><p>{ARTICLE_TEXT}</p>{boilerplate}<p>End.</p></{wrapper.split()[0]}>
        <div>An unmarked note.</div><footer>legal</footer>"""
    assert text_of(html) == f"Title\n\n{ARTICLE_TEXT}\n\nEnd."


def test_excludes_unmarked_comments_of_same_length_as_article():
    comments = "".join(f'<div class="r"><p>{prose(n, 20)}</div>' for n in range(1, 4))
    html = f"""<div class="w"><h1>Title</h1><div class="p"><p>{ARTICLE_TEXT}</div>
        <div class="q">{comments}</div><div class="s">{prose(5, 15)}</div></div>"""
    assert text_of(html) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "damage", ["<div>", "<b>", "<b></i>", '<a b="', "<!--", "<p ", "<script "]
)
def test_parses_large_malformed_pages_in_linear_time(damage):
    start_time = time.process_time()
    assert text_of(f"<i><article>kept{damage * 50_000}").startswith("kept")
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ p div li td a href= " x & <p> <div> </div> <br>'.split()
        )
    )
)
def test_returns_string_for_arbitrary_markup(fragments):
    assert isinstance(text_of("".join(fragments)), str)


def test_host_content_path_takes_precedence_over_longer_sidebar(spark, as_if_large):
    def render_post(post_id, content):
        return f"""<body><div class="post-{post_id}"><div class="c1"><p>{content}</div>
            <div class="c2"><p>{prose(9, 20)}</div></div>"""

    rows = [
        (n, f"https://Blog.example:8080/{n}", render_post(n, ARTICLE_TEXT))
        for n in range(20)
    ]
    rows += [
        (20, "http://blog.example?short", render_post(20, "Short.")),
        (21, "http://blog.example/other-layout", "<main>Elsewhere.</main>"),
        (22, "http://alone.example/", render_post(22, "Short.")),
    ]
    pages = create_df(spark, PAGES_SCHEMA, rows)
    paths_by_host = dict(select_content_paths(pages).collect())
    assert paths_by_host["blog.example"] == ["/body/div.post-#/div.c1", "/main"]
    texts = [
        text
        for _, text in collect_sorted_rows(extract_main_text(pages), "page_id", "text")
    ]
    assert texts == [*[ARTICLE_TEXT] * 20, "Short.", "Elsewhere.", prose(9, 20)]


def test_selects_content_path_per_layout_for_host_with_many_layouts(spark):
    def render_post(layout, content):
        return f"""<div class="{layout}"><div class="c1"><p>{content}</div>
            <div class="c2"><p>{prose(9, 20)}</div></div>"""

    layouts = list(map("".join, product("klmnopq", repeat=2)))
    contents = [ARTICLE_TEXT, ARTICLE_TEXT, "Short."]
    posts = [render_post(layout, content) for layout in layouts for content in contents]
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, "http://blog.example", html) for n, html in enumerate(posts)],
    )
    content_paths = select_content_paths(pages)
    assert content_paths.first().paths == [
        f"/div.{layout}/div.c1" for layout in layouts
    ]
    for paths in (None, content_paths):
        result = collect_sorted_rows(extract_main_text(pages, paths), "page_id", "text")
        assert [text for _, text in result] == contents * len(layouts)


@pytest.mark.parametrize("url", [None, "http://one.example/page"])
def test_duplicate_pages_with_same_or_null_url_do_not_skew_partitions(
    spark, as_if_large, configure, url
):
    configure({"spark.sql.adaptive.enabled": "false"})
    pages = create_df(spark, PAGES_SCHEMA, [(n, url, "<p>a") for n in range(3000)])
    result = extract_main_text(pages).groupBy(spark_partition_id(), "text").count()
    texts, partition_sizes = zip(*collect_sorted_rows(result, "text", "count"))
    assert (
        set(texts) == {"a"}
        and sum(partition_sizes) == 3000
        and max(partition_sizes) < 1000
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, "http://a.example", None),
        (2, "", ""),
        *[(3, None, "<p>a")] * 2,
        (None, "x", long_text),
    ]
    result = extract_main_text(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows), "text", "path")
    )
    assert collect_sorted_rows(result, "page_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, long_text),
    ]
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_invalid_bytes_are_replaced(spark):
    # The page intentionally contains invalid UTF-8.
    pages = spark.sql(
        "SELECT 'http://a.example' AS url, CAST(X'61FF62' AS STRING) AS html"
    )
    assert collect_sorted_rows(extract_main_text(pages).select("text")) == [
        ("a\ufffdb",)
    ]


def test_recovers_source_documents_from_sample_pages(spark, sample_data):
    docs = read_corpus_table(spark, sample_data / "sf0.01", "documents")
    source_texts = {
        " ".join(text.split()) for (text,) in collect_sorted_rows(docs, "text")
    }
    for text, length in collect_sorted_rows(
        html_extraction(spark, sample_data / "sf0.01"), "text", "n_chars"
    ):
        _, _, body = text.partition("\n\n")
        assert body.replace("\n\n", " ") in source_texts and length == len(text)
