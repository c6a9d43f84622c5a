"""Tests for browser-compatible HTML parsing of a single page. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabletrend.operators.markup import ParsedPage


def texts(html: str) -> list[list[str]]:
    return [[cell.text for cell in row.cells] for row in ParsedPage(html).rows]


@pytest.mark.parametrize(
    "inner, expected",
    [
        ("&nbsp;R&amp;D ", "R&D"),
        ("&#54364;&lt;b&gt;", "표<b>"),
        pytest.param(f"a&#{'9' * 5000};b", "a\ufffdb", id="overlong entity"),
        pytest.param(f"a&#{'0' * 5000}66;c", "aBc", id="zero-padded entity"),
        ("a \t\r\n b", "a b"),
        ("a&nbsp; &nbsp;b", "a   b"),
        ("\u3000a\u3000b\u3000", "a\u3000b"),
        ("<b>x </b> <i> y</i>", "x y"),
        ("one <br> two<BR/><br>three</br>four", "one\ntwo\n\nthree\nfour"),
        ("a&nbsp;<br>b", "a \nb"),
        ("a<div> b </div><p>c<p>d", "a\nb\nc\nd"),
        ("<div>a<br></div>b", "a\nb"),
        ("<ul><li hidden>a<li>b</ul>", "b"),
        ("a<!-- <td>x --><script>'</td>'</script><style>b{}</style>b", "ab"),
        (
            'a<span style="color:red; DISPLAY : None !important">x<br><b>y</b></span>b',
            "ab",
        ),
        (
            '<span style="display:none;display:inline" title="hidden" data-hidden>a</span>',
            "a",
        ),
        ("<a title=\"x>y\" alt='>'>a</a>", "a"),
        ("1 < 2 <3", "1 < 2 <3"),
        ("a</span></div>b", "ab"),
        ("<img hidden>a", "a"),
        ("", ""),
    ],
)
@pytest.mark.parametrize("ending", ["</td></tr></table>", ""])
def test_extracts_visible_text(inner, expected, ending):
    assert texts(f"<div><span><table><tr><td>{inner}{ending}") == [[expected]]


@pytest.mark.parametrize(
    "html, expected",
    [
        (None, []),
        ("<tr><td>outside</td></tr>", []),
        ("<template><table><tr><td>a</table></template>", []),
        ("<TABLE><TR><TD>a<TD><TR><TD>b", [["a", ""], ["b"]]),
        ("<table><td>a</td></tr><td>b</table>", [["a"], ["b"]]),
        ("<table><caption>c<colgroup><col><tr><td>a", [["a"]]),
        ("<div hidden><table><tr><td>a</td><td><b>b</b></table></div>", [["", ""]]),
        ("<table><tr hidden><td>a</td><tr><td>b</td></tr>", [[""], ["b"]]),
        ("<table><tr><td>a</th></tr></table>", [["a"]]),
        ('<table><tr><td>a</td><td class="n', [["a"]]),
        ("<table><tr><td>a</t", [["a"]]),
        ("<table><tr><td>a<!-- <tr><td>b", [["a"]]),
        (
            "<table><tr><td>a<table><tr><td>b</td><td>c</td></tr></table>d<td>e",
            [["a\nb c\nd", "b", "c", "e"], ["b", "c"]],
        ),
    ],
)
def test_parses_rows_and_cells(html, expected):
    assert texts(html) == expected


def test_directly_nested_table_starts_new_table():
    page = ParsedPage("<table><thead><tr><th>a</th></tr><table><tr><td>b<tfoot><tr>")
    assert [(row.parent.parent.index, row.parent.tag) for row in page.rows] == [
        (0, "thead"),
        (1, "tbody"),
        (1, "tfoot"),
    ]


@pytest.mark.parametrize(
    "html, table",
    [
        (
            "<table></table><h2><b>R&amp;D</b> list</h2><div><table></table></div><p>x<table></table><table>",
            2,
        ),
        ("<h2>The R&D list<span hidden>!</span></h3><table>", 0),
        ("<h2>R&D  list</h2><table>", None),
        ("<h3>R&D list</h3><table>", None),
        ("<div><h2>R&D list</h2></div><h2>R&D list</h2><table>", None),
        ("<div><h2>R&D list</h2></div><div><table>", None),
    ],
)
def test_finds_section_table_by_heading(html, table):
    section_table = ParsedPage(html, "R&D list").section_table
    assert (section_table and section_table.index) == table


@pytest.mark.parametrize("tag", ["font", "div", "ul"])
def test_deeply_nested_unclosed_tags_do_not_drop_later_rows(tag):
    rows_html = "".join(f"<tr><td>{number}" for number in range(50))
    html = f"<table><tr><td>{f'<{tag}>' * 5000}a<td>b{rows_html}</table>"
    assert texts(html) == [["a", "b"], *([str(number)] for number in range(50))]


TAG_NAMES = "table tr td th thead tbody caption div p h2 b br li script body".split()


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAG_NAMES for slash in ("", "/")]
            + [*'x<>"= &', "<!--", "-->"]
        )
    )
)
def test_tag_soup_yields_well_formed_rows(tokens):
    for row in ParsedPage("<table>" + "".join(tokens), "x").rows:
        assert (
            row.parent.tag in ("thead", "tbody", "tfoot")
            and row.parent.parent.tag == "table"
        )
        assert all(cell.text == cell.text.strip() for cell in row.cells)


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        " ",
        "<td>x",
        "<div>",
        "<b></i>",
        "<p><b>",
    ],
)
def test_pathological_input_parses_in_linear_time(piece):
    start_time = time.process_time()
    ParsedPage("<table><tr><td>" + piece * 50_000)
    assert time.process_time() - start_time < 10
