"""Extract the main text of web pages using a graphical model over their DOM trees.

Each node has one of three states: *boilerplate*, *content*, or *frame* (an ancestor of the article element).
Parent-child potentials propagate labels, so paragraphs in a comment section or sidebar are dropped even if they
resemble article text, while very short lines inside the article are kept. A text block is kept if its marginal
probability of being content meets a threshold.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tabletrend.llm.frames import encode_utf8
from tabletrend.llm.page_tree import PageTrees
from tabletrend.llm.tasks import apply_text_udf
from tabletrend.llm.tree_model import TreeModel

NODE_STATES = BOILERPLATE, CONTENT, FRAME = range(3)


def _label_nodes(trees: PageTrees, is_content: list[bool]) -> np.ndarray:
    """Label each node. The deepest element containing all content is the article; its ancestors are frame nodes."""
    forest = trees.forest
    is_content_leaf = np.zeros(len(trees.features), bool)
    is_content_leaf[trees.leaves] = is_content
    content_counts = forest.subtree_sums(is_content_leaf)
    has_all_content = (
        (content_counts > 0)
        & (content_counts == content_counts[forest.roots])
        & ~is_content_leaf
    )
    labels = np.where(content_counts > 0, CONTENT, BOILERPLATE)
    labels[forest.parent[has_all_content & (forest.parent >= 0)]] = FRAME
    return labels


def train_extractor(labeled_pages: DataFrame, max_pages: int = 1000) -> TreeModel:
    """Fit the model on pages with ``html`` and main ``text`` columns, where ``text`` has one block per line.

    Training uses at most ``max_pages`` distinct pages, sampled by hash. Rows with a null in either column are ignored.
    """
    valid_pages = labeled_pages.select("html", "text").dropna().distinct()
    sample = valid_pages.orderBy(xxhash64("html", "text")).take(max_pages)
    if not sample:
        raise ValueError("There are no labelled pages to learn from.")
    trees = PageTrees.of([page for page, _ in sample])
    content_blocks = [
        {" ".join(line.split()) for line in text.split("\n")} for _, text in sample
    ]
    labels = _label_nodes(
        trees,
        [
            text in content_blocks[page_index]
            for text, page_index in zip(trees.texts, trees.page_of_leaf)
        ],
    )
    return TreeModel.fit(trees.forest, trees.features, labels, len(NODE_STATES))


def _extract_text_batch(pages: list[bytes], model: TreeModel, threshold: float) -> list:
    trees = PageTrees.of([page.decode("utf-8-sig", "replace") for page in pages])
    marginals, _ = model.marginals(trees.forest, trees.features)
    blocks_by_page = [[] for _ in pages]
    for text, page_index, probability in zip(
        trees.texts,
        trees.page_of_leaf.tolist(),
        marginals[CONTENT, trees.leaves].tolist(),
    ):
        if probability >= threshold:
            blocks_by_page[page_index].append(text)
    return [["\n".join(blocks) for blocks in blocks_by_page]]


def extract_main_text(
    html_column: str, model: TreeModel, threshold: float = 0.5
) -> Column:
    """Extract the article text from a full HTML page, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed. A line break ends a block.
    Scripts, styles, form controls and hidden elements are skipped; an unclosed control ends with its enclosing
    element. Null pages and pages with no article return ``''``. Rows are processed independently, so duplicate rows
    and null ids need no special handling.
    """
    extract = partial(_extract_text_batch, model=model, threshold=threshold)
    return apply_text_udf(extract, "text string", encode_utf8(html_column), 1 << 20)[
        "text"
    ]
