"""Synthetic labelled pages for training the text extractor when users have no labelled data of their own.

Each page contains an article of random tokens surrounded by typical site boilerplate. Page elements are marked with
semantic tags, with descriptive class names, or not at all. The extractor uses only page structure, never the words.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tabletrend.batches import map_values

# Maps each page part to its semantic tag and its common class or id names.
_PAGE_PARTS = {
    "frame": (
        "div",
        "page wrapper container layout row site has-sidebar with-ads site-content grid columns",
    ),
    "main": ("main", "main content primary main-content col center"),
    "article": (
        "article",
        "article post entry story content blog-post hentry post-with-comments news",
    ),
    "body": (
        "div",
        "article-body entry-content post-content text prose story-body inner",
    ),
    "heading": ("header", "entry-header article-head headline title"),
    "section": ("section", "section block chapter part"),
    "header": ("header", "header masthead site-header top banner"),
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs pagination topbar"),
    "footer": ("footer", "footer site-footer copyright bottom legal"),
    "sidebar": ("aside", "sidebar widget related-posts rail popular side more-stories"),
    "advert": ("div", "ad ads advert ad-slot sponsored promo ad-banner"),
    "notice": (
        "div",
        "cookie-notice consent alert modal notice disclaimer cookie-banner",
    ),
    "comments": (
        "section",
        "comments discussion responses comment-list post-comments thread",
    ),
    "comment": ("article", "comment reply comment-body item comment-content"),
    "form": ("form", "newsletter subscribe search-form login signup"),
    "byline": ("div", "byline meta post-meta author date share tags social"),
}


class _PageGenerator(random.Random):
    """Generate one random page, recording the article's text blocks in ``blocks``."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.semantic, self.named = self.choice(
            [(1, 0), (1, 1), (0, 1), (0, 1), (0.5, 0.8), (0, 0)]
        )
        self.wordiness, self.full_stops = self.choice(
            [3, 10, 25, 50, 200]
        ), self.choice([0, 0.7, 0.7, 1])
        self.blocks = []

    def maybe(self, probability: float, generate) -> str:
        return generate() if self.random() < probability else ""

    def several(self, min_count: int, max_count: int, generate) -> str:
        return "".join(generate() for _ in range(self.randint(min_count, max_count)))

    def words(self, mean_words: float) -> str:
        return " ".join(
            f"{self.getrandbits(20):x}"
            for _ in range(1 + int(self.expovariate(1 / mean_words)))
        )

    def prose(self, mean_words: float) -> str:
        return self.words(mean_words) + "." * (self.random() < self.full_stops)

    def link(self, mean_words: float = 1) -> str:
        return f'<a href="/">{self.words(mean_words)}</a>'

    def part(self, kind: str, inner_html: str) -> str:
        tag, class_names = _PAGE_PARTS[kind]
        # Parts with no dedicated semantic tag get a class or id even on sites that otherwise rely on tags.
        has_attr = self.random() < max(
            self.named, self.semantic * (tag in ("div", "section"))
        )
        tag = tag if self.random() < self.semantic or kind == "form" else "div"
        attr = (
            f' {self.choice(["class", "id"])}="{self.choice(class_names.split())}"'
            if has_attr
            else ""
        )
        if tag == "div" and self.random() < 0.15:
            if (
                has_attr
                and "<" not in inner_html.replace("<a", "").replace("</a", "")
                and kind != "frame"
            ):
                return f"<p{attr}>{inner_html}</p>"
            return self.choice(
                [
                    f"<table><tr><td{attr}>{inner_html}</table>",
                    f"<div{attr}><div>{inner_html}</div></div>",
                ]
            )
        return f"<{tag}{attr}>{inner_html}</{tag}>"

    def links(self, mean_words: float = 1) -> str:
        if self.random() < 0.3:
            return self.several(2, 6, lambda: self.link(mean_words) + " | ")
        return (
            "<ul>"
            + self.several(2, 6, lambda: f"<li>{self.link(mean_words)}</li>")
            + "</ul>"
        )

    def blurb(self, mean_words: float = 14) -> str:
        text = self.prose(mean_words) + self.maybe(0.3, lambda: " " + self.link())
        return self.choice([text, f"<p>{text}</p>"])

    def label(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self.choice(["h3", "h3", "div", "b"]), self.words(1)
        )

    def comment(self) -> str:
        author = self.choice(
            [
                f"<div>{self.link()} {self.words(1)}</div>",
                f"<b>{self.words(1)}</b>",
                self.label(),
                "",
            ]
        )
        return self.part(
            "comment",
            author + self.several(1, 2, lambda: self.blurb(self.choice([10, 25, 50]))),
        )

    def comments(self) -> str:
        if self.random() < 0.25:
            return (
                "<ol>"
                + self.several(1, 6, lambda: f"<li>{self.comment()}</li>")
                + "</ol>"
            )
        return self.several(1, 6, self.comment)

    def teaser(self) -> str:
        return "<{0}><h3>{1}</h3>{2}</{0}>".format(
            "article" if self.semantic else "div", self.link(5), self.blurb()
        )

    def furniture(self, *kinds: str) -> str:
        kind = self.choice(kinds)
        generators = {
            "header": lambda: self.choice(
                [self.link(), f"<h1>{self.link()}</h1>", f"<h1>{self.words(1)}</h1>"]
            )
            + self.maybe(0.4, lambda: self.blurb(5))
            + self.maybe(0.6, lambda: self.furniture("menu")),
            "menu": self.links,
            "footer": lambda: self.maybe(0.4, self.links)
            + self.several(1, 2, self.blurb),
            "sidebar": lambda: self.maybe(0.7, self.label)
            + self.several(
                1,
                3,
                lambda: self.choice([self.links(5), self.blurb(25), self.teaser()]),
            ),
            "comments": lambda: self.maybe(0.7, self.label) + self.comments(),
            "form": lambda: self.maybe(0.6, self.blurb)
            + f"<label>{self.words(1)}</label><input>",
            "byline": lambda: self.choice(
                [self.words(2) + " " + self.link(), self.links()]
            ),
        }
        return self.part(kind, generators.get(kind, self.blurb)())

    def block(self, tag: str, text: str) -> str:
        self.blocks.append(text)
        if " " in text and self.random() < 0.2:
            mostly_link = tag == "p" and self.random() < 0.3
            text = (
                '{} <a href="/">{}</a>' if mostly_link else '<a href="/">{}</a> {}'
            ).format(*text.split(" ", 1))
        return f"<{tag}>{text}</{tag}>" if tag else text + "<br>"

    def passage(self, tag: str) -> str:
        sample = self.random()
        if sample < 0.08:
            return self.block("h2", self.words(3))
        if sample < 0.13:
            return (
                "<ul>"
                + self.several(2, 4, lambda: self.block("li", self.prose(5)))
                + "</ul>"
            )
        if sample < 0.16:
            return f"<blockquote>{self.block('p', self.prose(15))}</blockquote>"
        if sample < 0.18:
            rows = (
                self.several(2, 2, lambda: self.block("td", self.words(1)))
                for _ in range(self.randint(1, 3))
            )
            return "<table><tr>" + "<tr>".join(rows) + "</table>"
        if sample < 0.185:
            return self.block("pre", self.words(8))
        if sample < 0.195:
            return f"<figure><img>{self.block('figcaption', self.prose(6))}</figure>"
        if sample < 0.27 and (self.named or self.semantic):
            return self.furniture(
                "advert", "advert", "sidebar", "form", "notice", "menu"
            )
        return self.block(tag, self.prose(self.wordiness))

    def article(self) -> str:
        tag = self.choice(["p"] * 6 + ["div", ""])
        header = self.maybe(
            0.9, lambda: self.block(self.choice(["h1"] * 5 + ["h2"]), self.prose(6))
        )
        header += self.maybe(0.3, lambda: self.furniture("byline"))
        body = self.block(tag, self.prose(self.wordiness))
        body += self.several(0, self.choice([1, 6, 12]), lambda: self.passage(tag))
        if self.random() < 0.2:
            body += self.several(
                1,
                3,
                lambda: self.part(
                    "section", self.several(2, 4, lambda: self.passage(tag))
                ),
            )
        if self.random() < (0.15 if self.named or self.semantic else 0.03):
            return header + body
        header = self.choice([header, header, self.part("heading", header)])
        body = self.choice([body, self.part("body", body)])
        footer = self.maybe(0.3, lambda: self.furniture("byline", "footer", "comments"))
        return self.part("article", header + body + footer)

    def page(self) -> str:
        content = self.article() + self.maybe(0.4, lambda: self.furniture("comments"))
        content += self.maybe(0.05 * self.named, self.comments)
        content = self.choice(
            [
                content,
                self.part(
                    "main", self.maybe(0.2, lambda: self.furniture("menu")) + content
                ),
            ]
        )
        left, right = (
            self.maybe(probability, lambda: self.furniture("sidebar"))
            for probability in (0.25, 0.4)
        )
        layout = self.choice(
            ["{}{}{}", self.part("frame", "{}{}{}")] * 4
            + ["<table><tr><td>{}<td>{}<td>{}</table>"]
        )
        header = self.maybe(0.9, lambda: self.furniture("header", "menu"))
        header += self.several(
            0, 2, lambda: self.furniture("advert", "notice", "menu", "form")
        )
        footer = self.maybe(0.3, lambda: self.furniture("advert", "notice", "form"))
        footer += self.maybe(0.9, lambda: self.furniture("footer"))
        sample = self.random()
        if sample < 0.03:
            self.blocks.clear()
            return header + left + footer
        if sample < 0.06:
            self.blocks.clear()
            tag = self.choice(["p", "p", ""])
            return self.several(
                1, 4, lambda: self.block(tag, self.prose(self.wordiness))
            )
        page = header + layout.format(left, content, right) + footer
        return self.choices(
            [page, self.part("frame", page), f"<form>{page}</form>"], [20, 10, 1]
        )[0]


def _labelled_page(seed: int) -> tuple[str, str]:
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.blocks)


def generate_starter_pages(spark: SparkSession, count: int = 1000) -> DataFrame:
    """Generate ``count`` deterministic pages, each with its ``html`` and its main-content ``text``."""
    page = map_values(_labelled_page, "html string, text string", "id")
    return spark.range(count).select(page.alias("page")).select("page.*")
