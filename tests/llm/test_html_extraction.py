"""Tests for HTML article extraction. All pages and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.html_extraction import extract_articles, rank_content_paths
from lapledger.llm.page_layout import PageLayout
from tests.llm.corpora import prose, with_clashing_columns

ARTICLE_TEXT = (
    "The story itself, which is long enough to outweigh the rest of the page."
)
HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> </div> <div> <a> <svg> <nav> <!-- <![ <? < > & &#x &#9 x ' =".split()


def extract_main_content(html: str) -> str:
    layout = PageLayout(html)
    return layout.text_of(layout.best()) if layout.best() else ""


def line(seed: int, num_words: int) -> str:
    return " ".join(prose(seed, num_words).split())


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_non_semantic_page(page_id: int, article: str, comments: str) -> str:
    """Build a page with no semantic tags or class names to distinguish the article from its comments."""
    return f"""<div class="w"><div class="m"><a href="/">Home</a> <a href="/x">More</a></div>
        <div class="k k-{page_id}"><p>{article}</div><div class="z"><p>{comments}</div></div>"""


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<article><h1>A &amp;\n B</h1><p>x<b>y</b> &#233;&nbsp;&lt;p&gt;<br>z<p>&amp;lt;",
            "A & B\nxy é <p>\nz\n&lt;",
        ),
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>c --><p>text",
            "text",
        ),
        (
            "<article><ul><li>1<li>2</ul><table><tr><td>a<td>b<tr><td>c</table>end</article>",
            "1\n2\na\nb\nc\nend",
        ),
        (
            "<article><header><h1>Title</h1><p>By someone</header><p>Body</p><footer>Tags</footer>",
            "Title\nBody",
        ),
        (
            f"<article><h1>Title</h1><div><div><p>{ARTICLE_TEXT}</div></div></article>",
            f"Title\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class='post'><h1>Title</h1><div class='body'><p>{ARTICLE_TEXT}</div></div>",
            f"Title\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class='page has-sidebar'><div><p>{ARTICLE_TEXT}</div><div class='sideBar'><p>{ARTICLE_TEXT * 3}</div></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class=sidebar-right><div><h1>Title</h1>{ARTICLE_TEXT}</div><div class=sidebar>More</div>",
            f"Title\n{ARTICLE_TEXT}",
        ),
        (
            f"<title>Title | Site</title><div><h1>Title</h1></div><div><p>{ARTICLE_TEXT}</div>",
            f"Title\n{ARTICLE_TEXT}",
        ),
        (
            f"<title>Title | Site</title><div><h1>Site</h1></div><div><p>{ARTICLE_TEXT}</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<table><tr><td><a href=/>Home</a><td><p>{ARTICLE_TEXT}<td>Weather: fine</table>",
            ARTICLE_TEXT,
        ),
        (
            f"<div id=left>About us</div><div id=centre>{ARTICLE_TEXT}</div><div class=c1>a</div><div class=c2>b</div>",
            ARTICLE_TEXT,
        ),
        (f"<form><nav>Menu</nav><main><p>{ARTICLE_TEXT}</main></form>", ARTICLE_TEXT),
        (
            f"<article><p>{ARTICLE_TEXT}</article><div id=comments><article><p>{ARTICLE_TEXT * 5}</article></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<article><p>Short</article><div id=comments><article><p>{ARTICLE_TEXT * 50}</article></div>",
            "Short",
        ),
        (
            f"<article><p>See <a href=/>this</a>.<div><a href=/>Next</a></div><p>{ARTICLE_TEXT}",
            f"See this.\n{ARTICLE_TEXT}",
        ),
        (
            "<article><p>a<span hidden>b</span>c<p style='display: none'>d<p class=notice>e<p>f</article>",
            "ac\nf",
        ),
        (
            "<article><p>a<div class='ad-slot'>b</div><aside>c</aside><form>d<button>e</button></form><p>f",
            "a\nf",
        ),
        ("<nav>Menu</nav><div class=ad>Buy</div><footer>Imprint</footer>", ""),
        pytest.param(
            f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="long numbers"
        ),
        ("no markup at all", "no markup at all"),
        ("</div></p><![odd]><p>stray</span> tags", "stray tags"),
    ],
)
def test_extracts_article_from_single_page(html, expected):
    assert extract_main_content(html) == expected


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert extract_main_content("<div>" * 30_000 + "deep") == "deep"
    assert extract_main_content("<article>" + "<p><b>open" * 30_000) == "\n".join(
        ["open"] * 30_000
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_handles_malformed_markup(fragments):
    assert "\n\n" not in extract_main_content("".join(fragments))


def test_host_template_takes_precedence_when_comments_are_longer_than_article(spark):
    typical_rows = [
        (
            n,
            f"https://www.Example.org/{n}",
            make_non_semantic_page(n, line(n, 90), line(-n, 20)),
        )
        for n in range(1, 9)
    ]
    comment_heavy = make_non_semantic_page(9, line(9, 20), line(99, 300))
    rows = [
        *typical_rows,
        (9, "http://example.org:80/9", comment_heavy),
        (10, "https://other.example/", comment_heavy),
    ]
    texts = {
        row.page_id: row.text for row in extract_articles(pages(spark, rows)).collect()
    }
    assert texts == {
        **{n: line(n, 90) for n in range(1, 9)},
        9: line(9, 20),
        10: line(99, 300),
    }


def test_handles_multiple_templates_per_host_and_unmatched_pages(spark):
    layouts = (
        ["<div class=a><p>{}</div>"] * 5
        + ["<main><p>{}</main>"] * 4
        + ["<section><p>{}</section>"]
    )
    crawl = pages(
        spark,
        [
            (n, "https://example.org/", layout.format(line(n, 30)))
            for n, layout in enumerate(layouts)
        ],
    )
    assert [len(row.paths) for row in rank_content_paths(crawl).collect()] == [2]
    actual = sorted(extract_articles(crawl).collect())
    assert [row.text for row in actual] == [line(n, 30) for n in range(10)]
    assert {row.path for row in actual} == {"body>div.a", "body>main", "body>section"}


def test_preserves_null_malformed_and_duplicate_rows(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "no url", None),
        (3, "", ""),
        (None, "//h/", "<p>b"),
        *[(4, "//h/", "<p>c")] * 2,
    ]
    actual = (
        extract_articles(with_clashing_columns(pages(spark, rows)))
        .drop("path")
        .collect()
    )
    expected = [
        (page_id, url, (html or "").removeprefix("<p>")) for page_id, url, html in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert extract_articles(pages(spark, [])).collect() == []
