from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftgate.llm import queries
from liftgate.llm.html_text import extract_text, render_page

LAYOUT_CASES = {
    "<h1>Top</h1>\n <p>one\n  two <b>th</b>ree<p>next": "Top\n\none two three\n\nnext",
    "<div>a</div><div> b <span> c</span></div>d": "a\nb c\nd",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "x<pre>\n  keep   this\n\n    too</pre>y": "x\n\n  keep   this\n\n    too\n\ny",
    "1 < 2 &amp;&amp; 3 &gt; 2&nbsp;&copy; &#x41;": "1 < 2 && 3 > 2 © A",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g": (
        "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\ng"
    ),
    "<ol reversed><li>a<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>said": "term\n  meaning\nother\n\n  said",
    "<table><tr><th>Name<th>Qty<tr><td>Watermelon<td>2<tr><td><td>30</table>": (
        "Name        Qty\nWatermelon  2\n            30"
    ),
    "<table><td colspan=2>spanning<td>c<tr><td rowspan=2>a<td>b<td>c<tr><td>B<td>C": (
        "spanning  c\na  b      c\n   B      C"
    ),
    "<table><caption>Cap</caption><thead><td>漢字<td>x<tbody><td>a<br>b<td>y": (
        "Cap\n漢字  x\na     y\nb"
    ),
    "<table><tr><td>a</td>stray<td><table><td>i<td>j</table><td>z</table>": "stray\na  i  j  z",
    "<td>no</td><tr> table": "no table",
    "<b><p>one</b> line</p>after": "one line\n\nafter",
    "<a title='a > b' href=x>link</a>": "link",
    "a<span style='display:block'>b</span>c": "a\nb\nc",
    "<style>nav li{display:inline}</style><nav><ul><li>a<li>b</ul></nav><ul><li>c": "a b\n\n- c",
    "<details>no<summary>a</summary><p>no</details><details open><summary>b</summary>c": "a\nb\nc",
    "<h1>Title</h2>body text": "Title\n\nbody text",
    "<table><tfoot><td>sum<tbody><td>one<thead><td>top": "top\none\nsum",
    "<p style='font-size:0'>no<b style='font-size:2em'>no</b><b style='font-size:9px'>yes": "yes",
}

HIDDEN_SNIPPETS = [
    '<script>var s = "</p><p>secret";</script>',
    "<style>p::after { content: 'secret' }</style>",
    "<!-- <p>secret</p> -->",
    "<template><table><td>secret</template>",
    "<noscript><p>secret</noscript>",
    "<span hidden><span>secret</span>secret</span>",
    "<span style='color: red; DISPLAY : None !important'>secret</span>",
    "<span style='visibility:hidden'>secret</span>",
    "<style>/* } */ .a, #b { display: none }</style><i class='x a'>secret</i><i id=b>secret</i>",
    "<dialog>secret</dialog>",
    "<h1 hidden>secret</h2>",
    "<span style='opacity: 0.0'><b style='opacity: 1'>secret</b></span>",
    "<p><b hidden>"
    + "".join(f"<i class=c{n}><u>" for n in range(30))
    + "<p>secret</b>",
    "<p><b hidden>secret<p>secret</b>",
    "<ul><li><i hidden>secret</li><li><span>secret</span></ul></i>",
    "<u><font style='display:none'>secret</u>secret</font>",
    "<table><td><p><b hidden>secret</p></table>",
    "<p hidden>secret<div></div>",
    "<table><tr hidden><td>secret<tr><td hidden>secret</table>",
    "<svg><title>secret</title><style/><desc/></svg>",
]

# A test page, and stylesheets mapped to the words that remain visible when each is applied.
STYLED_PAGE = "<body class=home><div id=top class='a b'><p role=note>one <b class=a>two</b></div>three"
STYLESHEET_CASES = {
    "div.a.b { display: none }": "three",
    "div.a.c, P.a { display: none }": "one two three",
    "#top b { display: none }": "one three",
    "#top > b { display: none }": "one two three",
    "html .home>div > * .a { display: none }": "one three",
    "[role='note'] b, [lang] { display: none }": "one three",
    "#top { display: block } .a { display: none }": "one three",
    ".b { display: none } .a { display: inline }": "one two three",
    ".b { display: none !important } #top { display: block }": "three",
    "@media only screen, print { b { display: none } } p { color: red }": "one three",
    "@media (max-width: 30em) { @media screen { b { display: none } } }": "one two three",
    "b { display: none } @media (min-width: 768px) { b { display: inline } }": "one two three",
    "@media screen and (width >= 100em), not screen { b { display: none } }": "one two three",
    "b:hover, p + b, p::after, :not(a, b, p) { display: none }": "one two three",
    "div { visibility: hidden } p { visibility: unset } b { visibility: initial }": "two three",
}


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_css_cascade_determines_visibility(sheet):
    assert (
        render_page(f"<style>{sheet}</style>{STYLED_PAGE}")[1].split()
        == STYLESHEET_CASES[sheet].split()
    )


@given(st.text("ab.#*>[]=,:(){} @!;'"))
@settings(max_examples=300, deadline=None, database=None)
def test_malformed_selector_does_not_hide_body_text(selector):
    assert (
        "three"
        in render_page(f"<style>{selector}{{display:none}}</style>{STYLED_PAGE}")[1]
    )


def test_long_selector_on_deep_tree_does_not_backtrack():
    html = f"<style>p {'div ' * 50}{{ display: none }}</style>{'<div>' * 120}deep"
    assert render_page(html)[1] == "deep"


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render_page(html)[1] == LAYOUT_CASES[html]


@pytest.mark.parametrize("hidden", HIDDEN_SNIPPETS)
def test_drops_hidden_content_and_preserves_surrounding_text(hidden):
    title, text = render_page(f"before {hidden} after")
    assert (title, text.split()) == (None, ["before", "after"])


def test_keeps_content_when_hiding_rules_are_overridden_or_inapplicable():
    html = (
        "<style>@media print { p { display: none } } .x { display: none }</style><p>one "
        "<i class=x style='display:inline'>two</i>"
        "<i style='visibility:hidden'>no<b style='visibility:visible'>three"
    )
    assert render_page(html)[1] == "one two three"


@pytest.mark.parametrize(
    "opening", "<div> <b> <p><b> <ul><li> <table><td> <blockquote>".split()
)
def test_deep_nesting_preserves_all_words(opening):
    assert render_page(f"{opening} word " * 2000)[1].count("word") == 2000


@pytest.mark.parametrize(
    "opening", "<font> <div> <ul><li> <table><td> <blockquote>".split()
)
def test_deep_nesting_preserves_visibility_and_cell_separation(opening):
    inner_html = "<div style='display:none'><p>secret</p></div><table><tr><td>a<td>b<tr><td>c<td>d"
    lines = render_page(opening * 2000 + inner_html)[1].splitlines()
    assert [line.strip(" -") for line in lines if line.strip(" -")] == ["a  b", "c  d"]


def test_large_rowspan_reserves_column_through_last_row():
    lines = render_page("<table><td rowspan=300>tall" + "<td>x<tr>" * 300)[
        1
    ].splitlines()
    assert lines == ["tall  x", *["      x"] * 299]


def test_unclosed_formatting_tags_with_identical_styles_do_not_accumulate():
    html = "".join(f"<p><b id=n{i}>word" for i in range(20_000))
    assert render_page(html)[1].count("word") == 20_000


STYLES = ["", "hidden", "class=gone", "style=opacity:0", "style=visibility:hidden"]
HTML_TREES = st.recursive(
    st.integers(0, 99),
    lambda children: st.tuples(
        st.sampled_from(["div", "span", "section"]),
        st.sampled_from(
            [*STYLES, "style=visibility:visible", "class=gone style=display:block"]
        ),
        st.lists(children, max_size=4),
    ),
)


@given(HTML_TREES)
@settings(max_examples=400, deadline=None, database=None)
def test_well_formed_html_matches_recursive_reference_renderer(tree):
    def render_node(node, visible: bool) -> tuple[str, str]:
        """Return the node's markup and expected visible text."""
        if isinstance(node, int):
            return f" w{node} ", f" w{node} " * visible
        tag, style, children = node
        visible = "visible" in style or visible and ":hidden" not in style
        markup, text = map(
            "".join, zip(("", ""), *(render_node(child, visible) for child in children))
        )
        separator = "\n" * (tag != "span" or "block" in style)
        visible_text = "" if style in STYLES[1:4] else separator + text + separator
        return f"<{tag} {style}>{markup}</{tag}>", visible_text

    markup, text = render_node(tree, True)
    lines = [" ".join(line.split()) for line in text.splitlines() if line.strip()]
    assert (
        render_page("<style>.gone { display: none }</style>" + markup)[1].splitlines()
        == lines
    )


@pytest.mark.parametrize(
    "junk", ["<", "<a ", "<a b='", "<!--", "&#9", "9", "<script>", "=", "{"]
)
def test_long_malformed_markup_is_parsed_in_one_pass(junk):
    assert render_page("start &#" + junk * 100_000)[1].startswith("start")


TAG_NAMES = (
    "a b p div li ul ol dd h1 pre br table caption tbody tr td svg option".split()
)


@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{name}>" for name in TAG_NAMES for slash in ("", "/")]
        )
    )
)
@settings(max_examples=400, deadline=None, database=None)
def test_tag_soup_renders_each_word_once(markup):
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(markup))
    words = [word for word in render_page(html)[1].split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{i}" for i in range(len(markup)))


@pytest.mark.parametrize("tag", ["style", "title", "textarea"])
def test_unclosed_formatting_is_not_reopened_in_raw_text_elements(tag):
    assert render_page(f"<p><b>one</p><{tag}> </{tag}>two")[1].split() == ["one", "two"]


def test_handles_null_empty_and_duplicate_pages_with_conflicting_columns(spark):
    page = "<title> A &amp; B </title><p>body"
    rows = [(1, None, "old"), (2, "", "old"), (None, page, "old"), (None, page, "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    extracted = extract_text(pages).select("page_id", "title", "text").collect()
    assert extracted == [(1, None, ""), (2, None, ""), *[(None, "A & B", "body")] * 2]
    assert extract_text(pages.filter("false")).count() == 0


def test_strips_markup_and_preserves_text_in_sample_pages(spark, sample_dir):
    rows = queries.page_texts(spark, sample_dir).collect()
    assert len(rows) == queries.read_corpus_table(spark, sample_dir, "pages").count()
    for row in rows:
        assert row.title in row.text and "©" in row.text
        assert "track(" not in row.text and "<p>" not in row.text
