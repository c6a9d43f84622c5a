"""A simple, unoptimized DOM built on the standard HTML parser, used as a reference for testing the extractor."""

import re
from html.parser import HTMLParser

ROW_GROUP_TAGS = ("thead", "tbody", "tfoot")
PARENT_TAGS = {
    "td": ("tr",),
    "th": ("tr",),
    "tr": ROW_GROUP_TAGS,
    **dict.fromkeys(ROW_GROUP_TAGS, ()),
}


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []
        self.ancestors = [parent, *parent.ancestors] if parent else []
        self.hidden = (
            "hidden" in self.attributes
            or "display:none" in self.attributes.get("style", "").replace(" ", "")
        )

    def elements(self):
        return [child for child in self.children if isinstance(child, Node)]

    def find(self, *tags):
        return [
            node
            for child in self.elements()
            for node in [child] * (child.tag in tags) + child.find(*tags)
        ]

    def raw_text(self):
        return "".join(
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        )

    def _marked_text(self):
        if self.hidden or self.tag in ("script", "style"):
            return ""
        inner_text = "".join(
            child if isinstance(child, str) else child._marked_text()
            for child in self.children
        )
        return (
            "⏎"
            if self.tag == "br"
            else (
                f"¶{inner_text}¶"
                if self.tag in ("table", "tr", "div", "p")
                else inner_text
            )
        )

    def visible_text(self):
        if any(ancestor.hidden for ancestor in self.ancestors):
            return ""
        text = re.sub("[ \t\r\n\f]+", " ", self._marked_text())
        return re.sub(" ?⏎ ?|[ ¶]*¶ ?", "\n", text).replace("\xa0", " ").strip()

    def span(self, name):
        value = self.attributes.get(name, "")
        return int(value) if value.isdigit() and 1 <= int(value) <= 1000 else 1


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.node = Node("")
        self.feed(html or "")
        self.close()
        self.tables, self.rows = self.root.find("table"), self.root.find("tr")

    def handle_starttag(self, tag, attributes):
        while tag in PARENT_TAGS and self.node.tag not in ("table", *PARENT_TAGS[tag]):
            self.node = self.node.parent
        if tag == "tr" and self.node.tag == "table":
            self.handle_starttag("tbody", ())
        node = Node(tag, attributes, self.node)
        self.node.children.append(node)
        self.node = self.node if tag == "br" else node

    def handle_endtag(self, tag):
        for node in (self.node, *self.node.ancestors):
            if node.tag == tag:
                self.node = node.parent
            if node.tag in (tag, "table"):
                break

    def handle_data(self, data):
        self.node.children.append(data)

    def describe(self, row):
        return {
            "table_idx": self.tables.index(row.parent.parent),
            "row_idx": self.rows.index(row),
            "section": row.parent.tag,
            "cells": [cell.visible_text() for cell in row.find("td")],
            "headers": [cell.visible_text() for cell in row.find("th")],
        }

    def rows_under(self, heading):
        for heading_node in self.root.find("h2"):
            if heading is not None and heading in heading_node.raw_text():
                siblings = heading_node.parent.elements()
                tables = [
                    node
                    for node in siblings[siblings.index(heading_node) :]
                    if node.tag == "table"
                ]
                return tables[0].find("tr") if tables else []
        return []

    def grid(self):
        """Map each (row, column) slot to the cell that covers it and whether it is a rowspan or colspan copy."""
        slots = {}
        for row in self.rows:
            row_group, column = row.parent.elements(), 0
            for cell in (cell for cell in row.elements() if not cell.hidden):
                while (row, column) in slots:
                    column += 1
                for spanned_row in row_group[row_group.index(row) :][
                    : cell.span("rowspan")
                ]:
                    for spanned_column in range(column, column + cell.span("colspan")):
                        slots.setdefault(
                            (spanned_row, spanned_column),
                            (cell, (spanned_row, spanned_column) != (row, column)),
                        )
                column += cell.span("colspan")
        return slots
