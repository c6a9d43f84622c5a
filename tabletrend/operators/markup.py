"""Parse the table rows of a single HTML page as a browser would render them.

This is the per-page parser used by :mod:`tabletrend.operators.extract`. Spark's XML functions are unsuitable
because real pages are not well-formed. The parser makes a single pass over the tags and applies the HTML rules
that define rows and cells (implied tags, scopes, hidden text) without building a DOM tree.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Set
from html import unescape
from typing import NamedTuple

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
_CELL_TAGS = frozenset("td th".split())
_TABLE_PART_TAGS = _ROW_GROUP_TAGS | _CELL_TAGS | {"tr", "caption", "colgroup"}
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr li main menu nav ol p pre section summary table tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Scope boundaries: an end tag cannot close elements outside its enclosing table or cell.
_SCOPE_TAGS = _CELL_TAGS | {"table", "caption"}
# List items that are implicitly closed by the start tag of a sibling.
_LIST_ITEM_SIBLING_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
# Allowed parents of rows and cells. All other table parts are direct children of the table.
_ALLOWED_PARENT_TAGS = {
    "tr": _ROW_GROUP_TAGS | {"table"},
    **dict.fromkeys(_CELL_TAGS, _ROW_GROUP_TAGS | {"table", "tr"}),
}
_CACHE_MAX_ENTRIES = 50_000
_CACHE_MAX_TEXT_LENGTH = 200

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
# A text-only cell that is guaranteed to be closed by the next tag. This covers nearly all cells.
_PLAIN_CELL_PATTERN = r"""(t[dh]) (?:\s(?:[^<>"'=]++|="[^<>"]*+"|=\w)*+)? > [^<]*+ (?:</\2>\s*+)? (?=<t[dhr][\s>]|</tr>)"""
_TOKEN_RE = re.compile(
    rf"""(?: ((?:<{_PLAIN_CELL_PATTERN})+)
           | <(script|style|title|textarea|template|noscript|iframe)(?=[\s/>]) .*? (?:</\3\b[^>]*+>?|\Z)
           | <(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>     # any other tag
           | <!--(?:-?>|.*?(?:--!?>|\Z))               # a comment
           | </?[a-z].*                                # a tag in which the page was cut off
           | <[!?/][^>]*>? )
         ((?:[^<]++|<(?![a-z!?/]))*+)                  # and the text that follows
    """,
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DISPLAY_RE = re.compile(r"(?:^|;)\s*display\s*:\s*([\w-]+)")
_SPAN_RE = re.compile(r"\s*0*([1-9][0-9]{0,2}|1000)\s*", re.ASCII)
# A numeric entity that may be too long for Python to parse. Truncating is safe: eight digits are already out of range.
_LONG_ENTITY_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_WHITESPACE_RE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
# After whitespace is collapsed, "\n" is used as the marker for a br and "\r" for a block boundary.
_LINE_END_RE = re.compile(r" ?(?:\n ?)?\r[ \r]*| ?\n ?")
_SPACE_RUN_RE = re.compile(r"  +")


class DisplayAttributes(NamedTuple):
    """HTML attributes that affect how an element is rendered."""

    hidden: bool = False
    rowspan: int = 1
    colspan: int = 1


class Cell(NamedTuple):
    """A td or th and its visible text. ``nested`` is true when it is listed under a row of an enclosing table."""

    tag: str
    look: DisplayAttributes
    text: str
    nested: bool = False


class Element:
    """An HTML element. ``unseen`` is true if the element or any ancestor is hidden.

    ``index`` is the position on the page for tables and rows, and the position in the row's ``cells`` for open cells.
    For rows, ``in_head`` and ``in_section`` flag whether any ancestor is a thead or the section table, respectively.
    """

    __slots__ = (
        "tag",
        "look",
        "parent",
        "unseen",
        "index",
        "cells",
        "text_start",
        "in_head",
        "in_section",
    )

    def __init__(
        self, tag: str, display_attrs: DisplayAttributes, parent: Element | None
    ):
        self.tag = tag
        self.look = display_attrs
        self.parent = parent
        self.unseen = display_attrs.hidden or (parent is not None and parent.unseen)


class _MemoCache(dict):
    """Bounded memoization cache for short strings, since pages repeat the same few labels and numbers."""

    def __init__(self, function: Callable[[str], object]):
        self._function = function

    def __missing__(self, text: str):
        result = self._function(text)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if len(text) <= _CACHE_MAX_TEXT_LENGTH:
            self[text] = result
        return result


def _decode_entities(text: str) -> str:
    return unescape(_LONG_ENTITY_RE.sub(r"&#\1", text)) if "&" in text else text


def _parse_display_attributes(attributes: str) -> DisplayAttributes:
    values = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_RE.findall(attributes))
    }
    display = _DISPLAY_RE.findall(_decode_entities(values.get("style", "")).lower())
    spans = [
        _SPAN_RE.fullmatch(values.get(name, "")) for name in ("rowspan", "colspan")
    ]
    return DisplayAttributes(
        "hidden" in values or display[-1:] == ["none"],
        *[int(span[1]) if span else 1 for span in spans],
    )


def _parse_plain_cell(markup: str) -> Cell | None:
    """Parse a text-only cell from the ``markup`` between two ``<`` characters. Return None for an end tag."""
    if not markup or markup[0] == "/":
        return None
    start_tag, _, text = markup.partition(">")
    display_attrs = _LOOKS[start_tag[2:]]
    visible_text = (
        "" if display_attrs.hidden else _WHITESPACE_RE.sub(" ", _decode_entities(text))
    )
    return Cell(
        start_tag[:2].lower(), display_attrs, visible_text.replace("\xa0", " ").strip()
    )


_LOOKS = _MemoCache(_parse_display_attributes)
_PLAIN_CELLS = _MemoCache(_parse_plain_cell)


class ParsedPage:
    """The tables parsed from an HTML page.

    ``rows`` holds the tr elements in document order. Each row has a page-level ``index``, a row group and a
    table as ancestors, and all of its descendant td and th elements in ``cells``.
    ``section_table`` is the first table among the following siblings of the first h2 containing ``heading``.
    """

    def __init__(self, html: str | None, heading: str | None = None):
        self.rows: list[Element] = []
        self.table_count = 0
        self.section_table: Element | None = None
        self._heading = heading
        self._heading_open: Element | None = None
        self._heading_text: list[str] = []
        self._heading_parent: Element | None = None
        self._current = Element("", DisplayAttributes(), None)
        self._depth = 0
        # Maps each tag to the depths at which it is open, for constant-time lookup at any nesting depth.
        self._open_at: dict[str, list[int]] = defaultdict(list)
        self._in_section = False
        self._open_rows: list[Element] = []
        self._shown: list[str] = []
        self._scan(html or "")

    def _scan(self, html: str) -> None:
        for plain_cells, _, _, closing, tag, attributes, text in _TOKEN_RE.findall(
            html
        ):
            if plain_cells:
                self._add_plain_cells(plain_cells.split("<"))
            elif closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), _LOOKS[attributes])
            if text:
                self._add_text(text)
        while self._current.parent is not None:
            self._close()

    def _add_plain_cells(self, fragments: list[str]) -> None:
        """Add text-only cells. In a visible, non-nested row, a fast path appends them without opening elements."""
        row = self._current
        if self._open_rows == [row] and not row.unseen and not self._heading_open:
            row.cells += filter(None, map(_PLAIN_CELLS.__getitem__, fragments))
            return
        for fragment in fragments:
            if cell := _PLAIN_CELLS[fragment]:
                self._start_tag(cell.tag, cell.look)
                self._add_text(fragment.partition(">")[2])

    def _add_text(self, text: str) -> None:
        if self._heading_open is not None:
            self._heading_text.append(_decode_entities(text))
        if self._open_rows and self._current is not self._open_rows[0]:
            self._show(_WHITESPACE_RE.sub(" ", _decode_entities(text)))

    def _show(self, text: str) -> None:
        if self._open_rows and not self._current.unseen:
            self._shown.append(text)

    def _start_tag(self, tag: str, display_attrs: DisplayAttributes) -> None:
        if tag in _DOCUMENT_TAGS:
            self._current.unseen |= display_attrs.hidden
            return
        if tag in _TABLE_PART_TAGS:
            if not self._enter_parent_of(tag):
                return
        elif tag in _BLOCK_TAGS:
            if tag == "table":
                self._close_nearest({"table"}, _SCOPE_TAGS)
            elif tag in _LIST_ITEM_SIBLING_TAGS:
                self._close_nearest(
                    _LIST_ITEM_SIBLING_TAGS[tag], _SCOPE_TAGS | {"dl", "ol", "ul"}
                )
            self._close_nearest({"p"}, _SCOPE_TAGS)
            if tag in _HEADING_TAGS and self._current.tag in _HEADING_TAGS:
                self._close()
        self._open(tag, display_attrs)
        if tag in _VOID_TAGS:
            self._close()

    def _end_tag(self, tag: str) -> None:
        if tag == self._current.tag:
            self._close()
        elif tag == "br":
            self._show("\n")
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close_nearest({tag}, {"table"})
        elif tag in _BLOCK_TAGS:
            self._close_nearest(
                _HEADING_TAGS if tag in _HEADING_TAGS else {tag}, _SCOPE_TAGS
            )
        else:
            self._close_nearest({tag}, _SCOPE_TAGS | _BLOCK_TAGS)

    def _enter_parent_of(self, tag: str) -> bool:
        """Close elements and open implied ones until ``tag`` has a valid parent. Return False outside a table."""
        if tag == "tr" and self._current.tag in _ROW_GROUP_TAGS:
            return True
        if not (depth := self._nearest(_ALLOWED_PARENT_TAGS.get(tag, ["table"]))):
            return False
        while self._depth > depth:
            self._close()
        if tag in _ALLOWED_PARENT_TAGS and self._current.tag == "table":
            self._open("tbody", DisplayAttributes())
        if tag in _CELL_TAGS and self._current.tag != "tr":
            self._open("tr", DisplayAttributes())
        return True

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self._open_at.get, tags) if depths], default=0
        )

    def _close_nearest(self, tags: Set[str], boundary_tags: Set[str]) -> None:
        """Close the nearest open element in ``tags`` and its descendants, unless one in ``boundary_tags`` is nearer."""
        if (depth := self._nearest(tags)) and depth >= self._nearest(boundary_tags):
            while self._depth >= depth:
                self._close()

    def _open(self, tag: str, display_attrs: DisplayAttributes) -> None:
        element = self._current = Element(tag, display_attrs, self._current)
        self._depth += 1
        self._open_at[tag].append(self._depth)
        if tag in _CELL_TAGS:
            element.index, element.text_start = len(element.parent.cells), len(
                self._shown
            )
        elif tag == "br":
            self._show("\n")
        elif tag in _BLOCK_TAGS:
            self._show("\r")
            if tag == "tr":
                element.index, element.cells = len(self.rows), []
                element.in_head, element.in_section = (
                    bool(self._open_at["thead"]),
                    self._in_section,
                )
                self.rows.append(element)
                self._open_rows.append(element)
            elif tag == "table":
                element.index = self.table_count
                self.table_count += 1
                if (
                    self.section_table is None
                    and element.parent is self._heading_parent
                ):
                    self.section_table, self._in_section = element, True
            elif (
                tag == "h2" and self._heading is not None and self._heading_open is None
            ):
                self._heading_open, self._heading_text = element, []

    def _close(self) -> None:
        element = self._current
        if element.tag in _CELL_TAGS:
            text = "".join(self._shown[element.text_start :])
            if len(self._shown) - element.text_start > 1:
                text = _LINE_END_RE.sub("\n", _SPACE_RUN_RE.sub(" ", text))
            cell = Cell(element.tag, element.look, text.replace("\xa0", " ").strip())
            element.parent.cells.insert(element.index, cell)
            self._show(" ")
        elif element.tag in _BLOCK_TAGS:
            if element.tag == "tr":
                self._open_rows.pop()
                if self._open_rows:
                    self._open_rows[-1].cells += [
                        cell._replace(nested=True) for cell in element.cells
                    ]
            elif element is self.section_table:
                self._in_section = False
            elif element is self._heading_open:
                self._heading_open = None
                if self._heading in "".join(self._heading_text):
                    self._heading, self._heading_parent = None, element.parent
            self._show("\r")
        self._open_at[element.tag].pop()
        self._depth -= 1
        self._current = element.parent
