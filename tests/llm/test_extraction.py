"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import random
import re
from functools import cache
from itertools import combinations
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import queries
from skytally.llm.alignment import longest_common_subsequence
from skytally.llm.extraction import extract_main_text
from skytally.llm.html_lines import parse_html_lines
from tests.compare import assert_same_rows
from tests.llm.corpora import create_df, prose, stored

PAGES_SCHEMA = "page_id long, url string, html string"


def article(seed):
    return [prose(seed, 5), prose(1000 + seed, 40), prose(2000 + seed, 30)]


def make_unmarked_page(section, lines):
    """Build a page whose boilerplate cannot be identified by tag or class name."""
    blocks = [
        f"Welcome to {section}",
        "Sign in",
        *lines,
        f"More from {section}",
        "Imprint",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=16), st.lists(st.integers(0, 4), max_size=16)
)
def test_alignment_is_longest_common_subsequence(a, b):
    @cache
    def lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            (a[i] == b[j]) + lcs_length(i + 1, j + 1),
        )

    positions = longest_common_subsequence(a, b)
    b_iter = iter(b)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(a[position] in b_iter for position in positions)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a <b>b</b>c\n d<br>e<p>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;x 1 < 2", ["<p> &amp; éA x 1 < 2"]),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c -->d',
            ["d"],
        ),
        (
            '<a title="a > b" href=it\'s>x</a></span></div>y<script>never closed',
            ["x", "y"],
        ),
        ("<p>one <span class='ad'>buy</span> two<button>go</button></p>", ["one two"]),
        (
            "<form><article><header><h1>h</h1></header><form>f</form>t</article></form>",
            ["h", "t"],
        ),
        (
            "<div class='has-sidebar'>kept<div id=comments><article>gone</article></div>",
            ["kept"],
        ),
        (
            "<div class=sidebar-layout><main><div class=post-header>h</div>t</main>s",
            ["h", "t"],
        ),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parse_html_lines(page, expected):
    assert [line.text for line in parse_html_lines(page) if not line.marked] == expected


def test_diffing_removes_section_templates_without_markup_hints(spark, as_on_a_cluster):
    sections = ["news", "shop", "sport"]
    pages = [
        (
            n,
            f"//{'ab'[n % 2]}.example/{sections[n % 3]}/{n}",
            make_unmarked_page(n % 6, article(n)),
        )
        for n in range(60)
    ]
    result = extract_main_text(create_df(spark, pages, PAGES_SCHEMA), block_pages=3)
    assert_same_rows(
        result, [(n, url, "\n".join(article(n)), 4) for n, url, _ in pages]
    )


def test_duplicate_article_is_not_used_as_reference_page(spark):
    bodies = {
        "a/1": article(1),
        "a/1?x": article(1),
        "a/1?y": [*article(1), "Edit"],
        "a/2": article(2),
    }
    pages = [
        (0, f"//a.example/{path}", make_unmarked_page("a", lines))
        for path, lines in bodies.items()
    ]
    expected = [("\n".join(lines),) for lines in bodies.values()]
    pages += [(0, f"//twins.example/{n}", "<p>Only this</p>") for n in range(2)]
    result = extract_main_text(create_df(spark, pages, PAGES_SCHEMA))
    assert_same_rows(result.select("text"), expected + [("Only this",)] * 2)


def assert_template_removed(
    spark, bodies, render_page=lambda lines: make_unmarked_page("a", lines), odd=()
):
    pages = [(0, url, render_page(lines)) for url, lines in bodies.items()]
    pages += [(1, url, text) for url, text in odd]
    expected = [(url, "\n".join(lines)) for url, lines in bodies.items()]
    result = extract_main_text(create_df(spark, pages, PAGES_SCHEMA))
    assert_same_rows(result.select("url", "text"), [*expected, *odd])


def test_finds_reference_page_for_many_url_variants(spark, as_on_a_cluster):
    bodies = {f"//{host}.example/{n}": article(n) for host in "ab" for n in (1, 3)}
    for n in range(300):
        bodies[f"//a.example/2?utm={n}"] = article(2)
        bodies[f"//b.example/4?visit={n}"] = [*article(4), f"Visit {n}"]
        bodies[f"//c.example/{n % 2}?ref={n}"] = article(n % 2)
    error_pages = [
        (f"//a.example/2?utm={n}x", "Not found" * (n % 2)) for n in range(100, 300, 15)
    ]
    assert_template_removed(spark, bodies, odd=error_pages)


def test_reference_page_search_skips_interleaved_duplicates(spark):
    bodies = [article(1) + [prose(7, 30)] * (n % 2) for n in range(40)]
    pages = [
        (n % 2, f"//a.example/1?v={n:02}", make_unmarked_page("a", lines))
        for n, lines in enumerate(bodies)
    ]
    pages.append((2, "//a.example/2", make_unmarked_page("a", article(2))))
    result = extract_main_text(create_df(spark, pages, PAGES_SCHEMA)).filter(
        "page_id = 0"
    )
    assert_same_rows(result.select("text"), [("\n".join(article(1)),)] * 20)


def test_removes_large_template_from_short_articles(spark):
    def render_page(lines):
        menu = [f"Entry number {n} of a very long menu" for n in range(60)]
        return make_unmarked_page("a", menu[:30] + lines + menu[30:])

    def make_short_article(seed):
        return [prose(seed, 60)[:150].strip()]

    bodies = {f"//a.example/{n}": make_short_article(n) for n in range(20)}
    bodies |= {f"//a.example/5?utm={n}": make_short_article(5) for n in range(20)}
    bodies |= {f"//pair.example/{n}": make_short_article(n) for n in range(2)}
    bodies |= {
        f"//b.example/{n}": [prose(n, 200)] if n % 2 else [f"Photo {n}"]
        for n in range(6)
    }
    bodies |= {
        f"//c.example/?id={n}": [prose(n, 200)] if n % 2 else make_short_article(n)
        for n in range(6)
    }
    assert_template_removed(spark, bodies, render_page)


def test_preserves_article_when_all_pages_are_near_duplicates(spark):
    text = prose(1, 600)
    extras = {f"//a.example/1?ref={n}": prose(10 + n, 25) for n in range(9)}
    extras |= {f"//b.example/visit-{n}/1": f"Visit {n}" for n in range(9)}
    extras |= {f"//c.example/path-{n}": prose(20 + n, 30)[:90] for n in range(5)}
    pages = [
        (0, url, make_unmarked_page("a", [text, extra]))
        for url, extra in extras.items()
    ]
    result = extract_main_text(create_df(spark, pages, PAGES_SCHEMA)).collect()
    assert [text in row.text for row in result] == [True] * len(pages)


def test_markup_hints_preserve_shared_content_and_remove_dynamic_boilerplate(spark):
    def render_page(n):
        return (
            f"<nav>menu {n}</nav><div>Stray {n}</div><article><h1>Title {n}</h1>"
            "<div>Like this!</div><p>A common sentence.</p>"
            f"<div class='ad'>offer {n}</div><p>{prose(n, 30)}</p>"
            f"<section class='comments'><p>reader {n}</p></section></article><footer>{n}</footer>"
        )

    pages_df = create_df(
        spark,
        [(n, f"http://a.example/{n}", render_page(n)) for n in range(3)],
        PAGES_SCHEMA,
    )
    expected = [(f"Title {n}\nA common sentence.\n{prose(n, 30)}", 1) for n in range(3)]
    assert_same_rows(extract_main_text(pages_df).select("text", "n_shared"), expected)


def test_preserves_article_inside_boilerplate_like_wrappers(spark):
    wrappers = [
        '<div class="content-sidebar-wrap"><article>{}</article></div>',
        '<article class="post comments-open">{}</article>',
        '<main><div class="entry share-enabled">{}</div></main>',
        '<form id="aspnetForm"><div>Welcome</div><div>{}</div><div class="ad">{n}</div></form>',
        '<div class="sidebar-layout"><div>{}</div><div class="sidebar">Also {n}</div></div>',
    ]
    pages, expected = [], []
    for host, wrapper in enumerate(wrappers):
        for n in range(5):
            body = wrapper.format(
                f'<h2 id="related-work">On {n}</h2><p>{prose(n, 120)}</p>', n=n
            )
            page = f"<div>Home About</div>{body}<div>Imprint</div><footer>Ours</footer>"
            pages.append((n, f"//{host}.example/{n}", page))
            expected.append((pages[-1][1], f"On {n}\n{prose(n, 120)}"))
    assert_same_rows(
        extract_main_text(create_df(spark, pages, PAGES_SCHEMA)).select("url", "text"),
        expected,
    )


def test_reference_page_has_nearest_url_on_same_host(spark):
    def url_distance(index, other):
        return (
            -len(commonprefix([paths[index], paths[other]])),
            abs(other - index),
            other,
        )

    rng = random.Random(0)
    paths = sorted(
        {"".join(rng.choices("ab/", k=rng.randint(1, 6))) for _ in range(40)}
    )
    pairs = list(combinations(range(len(paths)), 2))
    pages, expected = [], []
    for n, path in enumerate(paths):
        # Each pair of pages shares exactly one line, so the removed line identifies the reference.
        reference_index = min(
            set(range(len(paths))) - {n}, key=lambda other: url_distance(n, other)
        )
        page_pairs = [pair for pair in pairs if n in pair]
        pages.append(
            (
                n,
                f"//a.example/{path}",
                "".join(f"<div>{pair}</div>" for pair in page_pairs),
            )
        )
        expected.append(
            (
                n,
                "\n".join(
                    str(pair) for pair in page_pairs if reference_index not in pair
                ),
            )
        )
    result = extract_main_text(create_df(spark, pages, PAGES_SCHEMA), block_pages=4)
    assert_same_rows(result.select("page_id", "text"), expected)


def test_handles_edge_case_rows(spark):
    long_lines = [f"line {n}" for n in range(60_000)]
    cases = [
        (1, None, "<p>no address</p>", "no address"),
        (None, "http://a.example/null", None, ""),
        (2, "http://a.example/empty", "", ""),
        *[(3, "http://a.example/twice", "<p>twice</p>", "twice")] * 2,
        (3, "not a url", "﻿plain", "plain"),
        (
            4,
            "http://b.example/1",
            make_unmarked_page("b", long_lines),
            "\n".join(long_lines),
        ),
        (
            5,
            "HTTP://B.example/2",
            make_unmarked_page("b", article(5)),
            "\n".join(article(5)),
        ),
    ]
    result = extract_main_text(
        create_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_same_rows(result.drop("n_shared"), [(*case[:2], case[3]) for case in cases])


def test_query_matches_reference_on_sample_tables(spark, typical):
    expected = []
    for page_id, url, page in stored(typical, "pages", "page_id", "url", "html"):
        body = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", body))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, typical).drop("n_shared"), expected)
