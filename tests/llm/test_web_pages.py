"""Main text of web pages; all pages are made up for the tests."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from waferline.llm.pages import Block, parse
from waferline.llm.wrappers import Shapes, host_trees, main_text, with_main_text

SCHEMA = "page_id long, url string, html string, text string, host string"


def sentence(i: int, j: int) -> str:
    return " ".join(f"w{(i * 31 + j * 7 + k * k) % 997}" for k in range(25))


def page(i: int) -> tuple[str, str]:
    """A page without an article element, and its main text."""
    title, first, last = f"Title &amp; more {i}", sentence(i, 1), sentence(i, 2)
    body = (
        f"<header>My site</header><div class='top'><ul><li><a href=/a>Home {i}</a><li><a href=/b>News</a></ul></div>"
        f"<div id=page><div class='side-bar sidebar'>Seen lately: thing {i}</div><div class=story><h1>{title}</h1>"
        f"<div class=byline>All rights reserved by us</div><p>{first}<br>and\n so on<p><b>{last}</b>"
        f"<div class=comments><p>I was here {i}</div></div></div><footer>Page {i}</footer>"
    )
    html = f"<!doctype html><title>x</title><script>if (a<b) '</p>'</script><body>{body}"
    return html, f"Title & more {i}\n\n{first} and so on\n\n{last}"


def test_layout_is_told_from_content(spark):
    made = {i: page(i) for i in range(30)}
    rows = [(i, f"https://a.example.com/{i}", html, "t", "h") for i, (html, _) in made.items()]
    got = {r.page_id: r for r in with_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.text for i, r in got.items()} == {i: text for i, (_, text) in made.items()}
    assert all(r.n_chars == len(r.text) and r.host == "h" for r in got.values())


def test_copies_of_an_article_are_content(spark):
    html = "<nav><a>menu {0}</a></nav><article><h1>One title</h1><p>{1}</article><footer>foot {0}</footer>"
    rows = [(i, f"https://b.example.com/{i}", html.format(i, sentence(1, 1)), "", "") for i in range(40)]
    texts = {r.text for r in with_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {f"One title\n\n{sentence(1, 1)}"}


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "far down" + "</div>" * 5000
    rows = [
        (1, "http://c.example.com/1", None), (2, None, "<p>alone"), (3, "no host", "<p>also alone"), (4, "http://c.example.com/4", ""),
        (5, "http://d.example.com/5", deep), (None, "http://e.example.com", "<article>x<p>y</article>"), (7, "http://f.example.com", "no tags < at > all"),
        (7, "http://f.example.com", "no tags < at > all"),
    ]
    pages = spark.createDataFrame([(*r, "t", "h") for r in rows], SCHEMA)
    got = sorted((r.page_id or 0, r.text) for r in with_main_text(pages).collect())
    assert got == [(0, "x\n\ny"), (1, ""), (2, "alone"), (3, "also alone"), (4, ""), (5, "far down"), (7, "no tags < at > all"), (7, "no tags < at > all")]
    assert with_main_text(pages.limit(0)).count() == 0
    assert host_trees(pages, "host").count() == 1


@pytest.mark.parametrize("html, texts", [
    ("<p>a<p>b<div>c</p>d", ["a", "b", "c", "d"]),
    ("<ul><li>a<li>b<ul><li>c</ul>d</ul>e", ["a", "b", "c", "d", "e"]),
    ("<table><tr><td>a<td><table><td>b</table>c<tr><td>d</table>", ["a", "b", "c", "d"]),
    ("a<!-- <p>no --><b>b</b>&lt;c&gt; &eacute;&#33;<style>p{}</style><select><option>x</select>", ["ab<c> é!"]),
    ("<button>not closed<p title='a>b' class=\"x\">a<script>never closed <p>b", ["not closed", "a"]),
])
def test_missing_tags(html, texts):
    def below(block):
        for part in block.parts:
            yield from below(part) if isinstance(part, Block) else [part[0]]

    assert list(below(parse(html))) == texts


trees = st.recursive(st.tuples(st.sampled_from("ab"), st.just(())), lambda t: st.tuples(st.sampled_from("ab"), st.lists(t, max_size=3, unique=True).map(tuple)), max_leaves=6)


def plain_match(a, b):
    """The most matched elements, trying every choice of children that keeps their order."""
    if a[0] != b[0]:
        return 0
    sizes = [
        sum(plain_match(x, y) for x, y in zip(left, right))
        for n in range(min(len(a[1]), len(b[1])) + 1)
        for left in itertools.combinations(a[1], n) for right in itertools.combinations(b[1], n)
    ]
    return 1 + max(sizes)


@settings(max_examples=200, deadline=None)
@given(trees, trees)
def test_tree_matching_is_the_greatest(a, b):
    shapes = Shapes()

    def number(tree):
        return shapes.number(tree[0], [number(c) for c in tree[1]])

    assert shapes.match(number(a), number(b))[0] == plain_match(a, b)


def test_page_without_a_tree_is_read_alone():
    assert main_text("<div class=menu>m</div><main><p>a b c</main>") == "a b c"
