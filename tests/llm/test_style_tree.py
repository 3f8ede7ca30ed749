"""Tests for main text extraction. All sites and pages are synthetic."""

import math

import pytest

from tests.llm.support import prose, with_conflicting_columns
from tests.support import collect_sorted_rows
from tripstrata.llm import queries
from tripstrata.llm.html_blocks import FURNITURE, extract_blocks
from tripstrata.llm.style_tree import extract_main_text, build_site_style_tree
from tripstrata.operators.frames import create_local_df

BOILERPLATE_NOTICE = prose("notice", 60)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "page_id bigint, url string, html string"
        ).repartition(3)
    )


def article(seed):
    return [prose((seed, i), 8) for i in range(1 + seed % 3)]


def make_non_semantic_page(seed, paragraphs):
    """Build a page with no semantic markup to identify the article, and a notice longer than the article."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div>Daily Lantern | visitor {seed}</div><div>{body}<div>Tell a friend</div></div><div><p>{BOILERPLATE_NOTICE}</div>"


def extract_non_boilerplate_text(html):
    return [block.text for block in extract_blocks(html) if block.zone != FURNITURE]


def test_boilerplate_is_removed_per_site(spark):
    hosts = ["lantern.test", "kim@LANTERN.test:80"]
    rows = [
        (n, f"https://{hosts[n % 2]}/{n}", make_non_semantic_page(n, article(n)))
        for n in range(9)
    ]
    other_site_row = (9, "https://other.test/", f"<div><p>{BOILERPLATE_NOTICE}</div>")
    texts = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, [*rows, other_site_row])),
        "page_id",
        "text",
    )
    assert texts == [
        *((n, "\n".join(article(n))) for n in range(9)),
        (9, BOILERPLATE_NOTICE),
    ]


def test_importance_is_entropy_over_pages(spark):
    def make_page(n):
        parts = [
            "same",
            "ab"[n % 2],
            prose(n, 3) + "<div></div>" * n,
            f"<a>{prose(n, 2)}</a>",
        ]
        return "".join(f"<div>{part}</div>" for part in parts)

    tree_df = build_site_style_tree(
        make_pages_df(spark, [(n, "http://a.test/", make_page(n)) for n in range(8)])
    )
    nodes = {
        path: values
        for path, *values in collect_sorted_rows(
            tree_df, "path", "pages", "content", "presentation", "importance"
        )
    }
    two_variant_entropy = math.log(2) / math.log(8)
    assert nodes == {
        "/div": pytest.approx([8, 0, 0, 0]),
        "/div[2]": pytest.approx([8, two_variant_entropy, 0, two_variant_entropy]),
        "/div[3]": pytest.approx([8, 1, 1, 1]),
        "/div[4]": pytest.approx([8, 1, 0, 0]),
    }


def test_article_on_duplicate_pages_is_not_treated_as_boilerplate(spark):
    seeds = [0] * 200 + [1, 2, 3]
    rows = [
        (n, f"http://a.test/{n}", make_non_semantic_page(seed, article(seed)))
        for n, seed in enumerate(seeds)
    ]
    texts = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    )
    assert texts == [(n, "\n".join(article(seed))) for n, seed in enumerate(seeds)]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&lt;p&gt;\n c<br>d <b>e</b>f<p> <p>1 < 2",
            ["a &amp; b é<p> c d ef", "1 < 2"],
        ),
        (
            "<title>t</title><STYLE>p{}</STYLE><script>x='</p><p>y'</script><!-- <p>z --><p title='a>b'>kept",
            ["kept"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>f<hr>g</div>h",
            [*"abcdefgh"],
        ),
        (
            "<nav>n</nav><header>h</header><p>a<form>f</form><aside>s</aside><footer>o</footer>",
            ["a"],
        ),
        (
            "<p>a<span class=ad>x</span> b<button>y</button><div hidden>z</div><div id=cookieNotice>c</div>",
            ["a b"],
        ),
        (
            "<div>x</div><article><header><h1>T</h1></header><p>a<article>reply</article></article><p>y",
            ["T", "a"],
        ),
        (
            "<form><div class='with-sidebar'><main><p>a</main><div class=sidebar>s</div></div></form>",
            ["a"],
        ),
        (
            "<div><div><h1>T</h1><div><p>longer text</div></div><div><p>remark</div></div>",
            ["T", "longer text"],
        ),
        ("<b><p>a</b> b</p><svg/><p>c<script>never closed <p>d", ["a b", "c"]),
    ],
)
def test_extracts_content_blocks(source, expected):
    assert extract_non_boilerplate_text(source) == expected


def test_malformed_html_avoids_quadratic_time():
    assert extract_non_boilerplate_text(
        "<div>" * 50_000 + "deep" + "</i>" * 50_000 + "<a b='" * 50_001
    ) == ["deep"]
    assert len(extract_non_boilerplate_text("<p><b>x" * 50_000)) == 50_000


def test_extraction_handles_edge_cases(spark, tmp_path):
    paragraphs = [prose(seed, 40) for seed in range(3000)]
    rows = [
        (1, "http://a.test/", None, ""),
        (2, None, "", ""),
        (3, None, "<p>same</p><div>one</div>", "same\none"),
        (4, "no address", "<p>same</p><div>two</div>", "same\ntwo"),
        (5, None, "<p>same</p><div>three</div>", "same\nthree"),
        (
            6,
            "http://b.test/",
            "<p>".join(["<nav>x</nav>", *paragraphs]),
            "\n".join(paragraphs),
        ),
        *[(7, "http://c.test/", "bare 😀", "bare 😀")] * 3,
        (8, "http://d.test/", "<nav>only furniture</nav>", ""),
    ]
    pages_df = make_pages_df(spark, [row[:3] for row in rows])
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert (
        collect_sorted_rows(queries.page_main_texts(spark, str(tmp_path))) == expected
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0
