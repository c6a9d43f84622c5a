"""Parse HTML pages into trees of block elements with text blocks as leaves, and compute features for each node."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

from tabletrend.llm.arrays import owners
from tabletrend.llm.tree_model import Forest

# Void and document-level tags, inline tags, and tags whose content is never prose.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = frozenset(
    "annotation audio button canvas datalist object rp select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any other block tag closes only a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    **dict.fromkeys(_HEADING_TAGS, {"p", *_HEADING_TAGS}),
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|noframes|noembed|iframe)(?=[\s/>])
            (?:/>|{_ATTRIBUTES_PATTERN}(?:(?<=["'\s]/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)))
      | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)
      | (<?[^<]*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_FRAGMENT_LINK_RE = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_RE = re.compile(r"&#0*(\d{1,8})\d*")

# Tags and class/id/role keywords (hints), grouped by semantic role. The model learns the weight of each group.
_TAG_GROUPS = (
    "article main",
    "div section center",
    "p pre blockquote",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dd dt",
    "table thead tbody tfoot tr",
    "td th caption",
    "figure figcaption",
    "header hgroup",
    "nav menu",
    "footer address",
    "aside dialog",
    "form fieldset legend label",
)
_HINT_GROUPS = (
    "article blog body content entry main post prose story text",
    "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc toolbar topbar",
    "banner head header masthead top",
    "bottom colophon contentinfo copyright foot footer legal",
    "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "ad ads adsbygoogle adsense advert advertisement advertising promo sponsor sponsored",
    "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "comment comments discussion disqus feedback replies reply respond responses reviews thread",
    "form login newsletter search signup subscribe",
    "author byline date meta share sharing social tags",
)
_TAG_TO_GROUP = {
    tag: index for index, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_HINT_TO_BIT = {
    word: 1 << index
    for index, words in enumerate(_HINT_GROUPS)
    for word in words.split()
}
_OTHER, _TEXT, _PAGE = range(len(_TAG_GROUPS), len(_TAG_GROUPS) + 3)
_BLOCK_TAGS = frozenset([*_TAG_TO_GROUP, "details", "summary"]) - {"label"}
_TEXT_LINE_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dd dt td th caption figcaption".split()
)
_AD_OR_NOTICE_MASK = _HINT_TO_BIT["advert"] | _HINT_TO_BIT["notice"]


def _parse_attributes(tag: str, raw_attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether it is hidden. Custom element names also contribute hints."""
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
    }
    hint_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    ) + f" {tag}" * ("-" in tag)
    hints = sum(
        {_HINT_TO_BIT.get(word.lower(), 0) for word in _NAME_WORD_RE.findall(hint_text)}
    )
    return hints, "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )


def _is_block(tag: str, hints: int, in_text_line: bool) -> bool:
    """Check for a block element. Unknown tags and inline ads or notices qualify unless inside a line of text."""
    if tag in _BLOCK_TAGS:
        return True
    return (
        not in_text_line
        and tag not in _NON_TEXT_TAGS
        and (tag not in _INLINE_TAGS or hints & _AD_OR_NOTICE_MASK > 0)
    )


def _append_page_nodes(page_html: str, nodes: list[tuple], texts: list[str]) -> None:
    """Append the page's nodes in document order as (parent, depth, group, hints, chars, link_chars, ends_sentence)."""
    stack, open_tags, text_buffer = [("", len(nodes))], Counter(), []
    nodes.append((-1, 0, _PAGE, 0, 0, 0, 0))
    link_chars, in_link, has_text, hidden_depth = 0, False, False, None

    def flush_text_block() -> None:
        nonlocal link_chars, has_text
        if text := " ".join("".join(text_buffer).split()):
            ends_sentence = text[-1] in ".!?。…"
            nodes.append(
                (
                    stack[-1][1],
                    len(stack),
                    _TEXT,
                    0,
                    len(text),
                    min(link_chars, len(text)),
                    ends_sentence,
                )
            )
            texts.append(text)
        text_buffer.clear()
        link_chars, has_text = 0, False

    def close_element() -> str:
        nonlocal hidden_depth
        if text_buffer and hidden_depth is None:
            flush_text_block()
        closed_tag, _ = stack.pop()
        open_tags[closed_tag] -= 1
        if hidden_depth == len(stack):
            hidden_depth = None
        return closed_tag

    for _, closing_slash, tag, attributes, text in _TOKEN_RE.findall(page_html):
        if text:
            if hidden_depth is None:
                text_buffer.append(
                    html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                link_chars += in_link * len(text)
                has_text = has_text or not text.isspace()
            continue
        if not (tag := tag.lower()):
            continue
        if tag == "a":
            is_heading_anchor = stack[-1][0] in _HEADING_TAGS - {
                "h1"
            } and _FRAGMENT_LINK_RE.search(attributes)
            in_link = (
                not closing_slash
                and not is_heading_anchor
                and "href" in attributes.lower()
            )
        if tag in ("br", "hr"):
            if hidden_depth is None:
                flush_text_block()
        elif closing_slash:
            while open_tags[tag] and close_element() != tag:
                pass
            in_link &= tag not in ("p", "li", "td")
        elif tag not in _IGNORED_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            hints, is_hidden = (
                _parse_attributes(tag, attributes)
                if attributes or "-" in tag
                else (0, False)
            )
            is_hidden = is_hidden or tag in _NON_TEXT_TAGS
            if _is_block(tag, hints, has_text or stack[-1][0] in _TEXT_LINE_TAGS):
                while stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    close_element()
                if text_buffer and hidden_depth is None:
                    flush_text_block()
            elif not (is_hidden or open_tags[tag]):
                continue
            if is_hidden and hidden_depth is None:
                hidden_depth = len(stack)
            if hidden_depth is None:
                group = _TAG_TO_GROUP.get(
                    tag, _TAG_TO_GROUP["div"] if hints else _OTHER
                )
                nodes.append((stack[-1][1], len(stack), group, hints, 0, 0, 0))
            stack.append((tag, len(nodes) - 1))
            open_tags[tag] += 1
    flush_text_block()


@dataclass(frozen=True)
class PageTrees:
    """A batch of pages as one forest. ``texts[i]`` is the text of node ``leaves[i]`` on page ``page_of_leaf[i]``."""

    forest: Forest
    features: np.ndarray
    leaves: np.ndarray
    texts: list[str]
    page_of_leaf: np.ndarray

    @classmethod
    def of(cls, pages: list[str]) -> PageTrees:
        nodes, texts = [], []
        for page in pages:
            _append_page_nodes(page, nodes, texts)
        parent, depth, group, *node_attrs = np.array(nodes, np.int64).T
        forest = Forest(parent, depth)
        leaves = np.flatnonzero(group == _TEXT)
        page = owners(np.diff(np.flatnonzero(parent < 0), append=len(parent)))
        return cls(
            forest,
            _build_node_features(forest, group, *node_attrs),
            leaves,
            texts,
            page[leaves],
        )


def _build_node_features(
    forest: Forest,
    group: np.ndarray,
    hints: np.ndarray,
    chars,
    link_chars,
    ends_sentence,
) -> np.ndarray:
    """Build the feature matrix from each node's tag group, hints, text and link statistics, and page position."""
    root, is_text = forest.roots, group == _TEXT
    parent = np.where(forest.parent < 0, root, forest.parent)
    is_prose = is_text & (2 * link_chars < chars)
    is_title, is_subtitle = (
        is_prose & (group[parent] == _TAG_TO_GROUP[tag]) for tag in ("h1", "h2")
    )
    # If a page has no h1 that is mostly non-link text, use its first subheading (h2-h6) as the title.
    subtitle_cumsum = np.cumsum(is_subtitle)
    is_title |= (
        is_subtitle
        & (subtitle_cumsum - subtitle_cumsum[root] == 1)
        & (np.bincount(root, is_title)[root] == 0)
    )

    node_stats = np.column_stack(
        [
            chars - link_chars,
            is_title,
            link_chars,
            is_text,
            is_text & ~is_prose,
            is_text & (chars < 25),
            ends_sentence,
        ]
    )
    prose, titles, links, blocks, link_blocks, short_blocks, sentences = (
        forest.subtree_sums(node_stats).T
    )
    prefix_sums = np.cumsum(node_stats[:, :2], axis=0) - node_stats[:, :2]
    prose_before, titles_before = (prefix_sums - prefix_sums[root]).T

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def sum_over_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * (forest.parent >= 0), len(parent))

    # Article paragraphs are direct children, whereas comment and teaser lists wrap each item in a container.
    is_container = np.isin(
        group, [_TAG_TO_GROUP[tag] for tag in ("article", "div", "li")]
    ) & (sum_over_children(~is_text) > 0)
    paragraph_chars = sum_over_children(
        (is_text | (group == _TAG_TO_GROUP["p"])) * prose
    )
    titled_blocks = sum_over_children((titles > 0) * (blocks - link_blocks))
    is_title_sibling = (titles == 0) & (titles[parent] > 0)
    common_features = [
        safe_divide(links, prose + links),
        (links > 0) & (link_blocks == blocks),
        np.log1p(np.minimum(safe_divide(prose, blocks), 400)) / 4,
        (titles[root] > 0) & (titles_before == 0) & (titles == 0),
    ]
    element_features = [
        safe_divide(prose, prose[root]),
        safe_divide(prose, prose[parent]),
        safe_divide(prose_before, prose[root]),
        titles > 0,
        is_title_sibling,
        is_title_sibling & (titled_blocks[parent] > 2),
        is_title_sibling
        & (sum_over_children((titles > 0) * (prose > 200))[parent] > 0),
        blocks == 0,
        np.log1p(blocks) / 3,
        is_container,
        is_container & (hints == 0),
        is_container * safe_divide(paragraph_chars, prose),
        is_container * safe_divide(paragraph_chars[parent], prose[parent]),
        (titles == 0) * safe_divide(sum_over_children(is_container * prose), prose),
        (titles == 0) & (hints > 1),
        *[
            (blocks > 1) * safe_divide(counts, blocks)
            for counts in (link_blocks, short_blocks, sentences)
        ],
    ]
    columns = [
        group[:, None] == np.arange(_PAGE + 1),
        hints[:, None] >> np.arange(len(_HINT_GROUPS)) & 1,
        np.column_stack(common_features) * is_text[:, None],
        np.column_stack(common_features + element_features) * ~is_text[:, None],
    ]
    return np.hstack(columns, dtype=np.float32)
