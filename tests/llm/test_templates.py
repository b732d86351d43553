"""Tests for main text extraction on synthetic pages with known article content."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from arcloom.llm import markup, templates
from arcloom.llm.articles import extract_article_text
from arcloom.llm.templates import extract_main_text
from tests.llm.support import (
    assert_same_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support.spark import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
BOILERPLATE_TAGLINE = "Fresh thoughts every day"


def extract(spark, rows):
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA).repartition(3)
    )
    return extract_main_text(pages_df).select("page_id", "text")


def make_nonsemantic_page(page_id, body):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    return (
        f'<p class="q{page_id}">Open  from <b>nine</b><div>{BOILERPLATE_TAGLINE}</div>'
        f"<p>{body}</p><table><tr><td>Made by hand<td>Since long ago</table><p>Goodbye"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;c&gt; &#233;&eacute; &amp;amp;</p>", "a&b <c> éé &amp;"),
        (
            "<h1> One\n two</h1><p>th<b>re</b>e<br>four<p>five<li>six",
            "One two three four five six",
        ),
        (
            '<title>t</title><script>a="</p>"</script><STYLE>p{}</STYLE><!-- <p>c --><p>kept',
            "kept",
        ),
        ('<p title="a > b">1 < 2 </i>stays</p><script>never closed', "1 < 2 stays"),
        ("<nav>n</nav><header>h</header><p>kept</p><aside>a</aside><footer>f", "kept"),
        (
            '<p class="ad">a</p><p id="cookieNotice">c</p><p class="headline">kept</p>',
            "kept",
        ),
        (
            '<p hidden>a</p><p style="display: none">b</p><form>c<input></form><p>kept',
            "kept",
        ),
        ("<div>stray</div><article><p><b>kept<br><p>too</article><p>stray", "kept too"),
        (
            '<article>kept<div class="comments"><article>a reply</article></div></article>',
            "kept",
        ),
        (
            "<article><header><h1>Title</h1>by me</header><p>body</article>",
            "Title body",
        ),
        (
            '<form><div class="sidebar-grid"><main>kept</main><aside>a</aside></div></form>',
            "kept",
        ),
        (
            '<div class="has-sidebar"><div id="content">kept</div><div>stray</div></div>',
            "kept",
        ),
        (
            "<div><a>Home</a> <a>About</a></div><p>See <a>this</a> and <a>it</a>",
            "See this and it",
        ),
        (
            "<article>the whole long story</article><article>ad</article>",
            "the whole long story",
        ),
        (
            "<article><h1>T</h1>short</article><article>a much longer reply</article>",
            "T short",
        ),
        (
            "<div>buy it</div><h1>T</h1><p>one<div>box</div><p>two</p><div>by us",
            "T one box two",
        ),
        (
            "<table><td>buy it<td><h1>T</h1><p>the story<td>side notes</table>",
            "T the story",
        ),
        (
            '<div>buy it</div><div><h1>T</h1></div><div class="x"><p>first half</div>'
            '<div class="x"><p>second</div><div><div><p>a rather longer comment</div></div>',
            "T first half second",
        ),
        (
            "<div>buy it</div><div>a story<br>in two lines</div><div>by us",
            "a story in two lines",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_article_text_from_single_page(page, text):
    assert extract_article_text(markup.parse(page)) == text


@given(
    st.lists(
        st.sampled_from('< > </ /> <p> </h2> <h1> <li> <a <td> <!-- =" x &'.split())
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_article_text(markup.parse(" ".join(fragments)))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    ("opening", "nested", "repeated", "text"),
    [
        ("<article><h1>Title</h1><p>body</p>", "<aside>x", "", "Title body"),
        ("<article>", "<div>", "", "link"),
        ("<article><table><tr><td><table>", "<div>", "<td></td>", "link"),
        ("<article><li><ul>", "<div>", "<li></li>", "link"),
    ],
)
def test_deep_nesting_takes_linear_time(opening, nested, repeated, text):
    page = f"{opening}{nested * 30_000}{repeated * 30_000}<a>link</a>"
    start = time.process_time()

    assert extract_article_text(markup.parse(page)) == text
    assert time.process_time() - start < 20


@pytest.mark.parametrize("broadcast_limit", [0, templates.BROADCAST_SUBTREES])
def test_removes_repeated_subtrees_per_host(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(templates, "BROADCAST_SUBTREES", broadcast_limit)
    urls = ["http://News.example/a", "https://me@news.example?b", "news.example/c"]
    rows = [
        (n, urls[n % 3], make_nonsemantic_page(n, generate_text(n, 30)))
        for n in range(12)
    ]
    expected = [(n, generate_text(n, 30)) for n in range(12)]
    for page_id, url in ((20, "http://other.example/"), (21, None), (22, "")):
        rows.append((page_id, url, f"<div>{BOILERPLATE_TAGLINE}</div>"))
        expected.append((page_id, BOILERPLATE_TAGLINE))

    assert_same_records(extract(spark, rows), expected)


def test_keeps_shared_quotes_and_removes_site_wide_boilerplate(spark):
    quote = "A line that many articles quote."
    texts = {
        n: f"{quote if n % 2 else generate_text(-n, 5)}</p><p>{generate_text(n, 20)}"
        for n in range(1, 21)
    }
    # Duplicates of a single page must not be treated as a template, however many there are.
    texts |= dict.fromkeys(range(100, 200), texts[1])
    rows = [
        (
            n,
            f"http://blog.example/{n}",
            f"<p>{n} views<article><p>{text}<p>Thanks for reading",
        )
        for n, text in texts.items()
    ]
    expected = [(n, text.replace("</p><p>", " ")) for n, text in texts.items()]
    assert_same_records(extract(spark, rows), expected)


def test_handles_edge_case_rows(spark):
    url = "http://odd.example/"
    long_text = generate_text(1, 150_000)
    rows = [
        (1, url, None),
        (2, url, ""),
        (3, url, "bare"),
        (3, url, "bare"),
        (3, url, "bare"),
    ]
    rows += [(None, url, "<p>no id"), (4, url, "<p>" + long_text.replace("0 ", "0<p>"))]
    expected = [(1, ""), (2, ""), *[(3, "bare")] * 3, (None, "no id"), (4, long_text)]

    assert_same_records(extract(spark, rows), expected)
    assert extract(spark, []).isEmpty()
