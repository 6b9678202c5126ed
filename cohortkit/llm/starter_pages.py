"""Synthetic labelled pages for training an initial extractor when no labelled data is available.

Pages are assembled at random from common website components, so their main text is known. The
words are placeholders, as the extractor's features use only markup, lengths, links and sentences.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.html_blocks import CONTENT_WORDS
from cohortkit.sources.literals import create_literal_df

# Templates for paragraphs that are not marked up as a single element.
_PARAGRAPH_TEMPLATES = {"broken": "%s<br><br>", "wrapped": "<div><p>%s</p></div>"}


class _SyntheticPage:
    """A random page marked up with semantic tags, descriptive class names, or neither."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = self._random.choices(["semantic", "named", "opaque"], [4, 3, 2])[
            0
        ]
        self.main_blocks: list[str] = []
        self.html = self._compose()

    def _maybe(self, probability: float, *builders) -> str:
        return "".join(
            builder() for builder in builders if self._random.random() < probability
        )

    def _some(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return self._some(
            min_words, max_words, lambda: f" w{self._random.randrange(10**4)}"
        ).strip()

    def _prose(self) -> str:
        max_words = self._random.choice([3, 12, 40, 90])
        return self._words(1 + max_words // 4, max_words) + self._maybe(
            0.85, lambda: "."
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 3) -> str:
        if self._random.random() < 0.3:
            return self._some(2, 6, lambda: f"{self._link(max_words)} | ")
        return (
            f"<ul>{self._some(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        )

    def _region(self, tag: str, class_names: str, inner_html: str) -> str:
        if self._style == "semantic" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            "x" if self._style == "opaque" else self._random.choice(class_names.split())
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def _line(self, inner_html: str) -> str:
        return self._random.choice([inner_html, f"<p>{inner_html}</p>"])

    def _heading(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._words(1, 3)}</{tag}>"

    def _menu(self) -> str:
        return self._region("nav", "menu navbar breadcrumbs", self._links())

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h1"])
        brand = (
            f"<{tag}>{self._random.choice([self._link(), self._words(1, 8)])}</{tag}>"
        )
        return self._region(
            "header", "site-header masthead", brand + self._maybe(0.6, self._menu)
        )

    def _notice(self) -> str:
        button = self._maybe(0.6, lambda: f"<button>{self._words(1, 2)}</button>")
        return self._region(
            "div", "cookie-bar notice", self._line(self._prose()) + button
        )

    def _advert(self) -> str:
        is_link = self._style == "opaque" or self._random.random() < 0.3
        ad_content = self._link(12) if is_link else self._prose()
        return self._region(
            self._random.choice(["div", "aside"]), "ad promo", self._line(ad_content)
        )

    def _form(self) -> str:
        intro = self._maybe(0.5, self._heading, lambda: f"<p>{self._prose()}</p>")
        field = f"<label>{self._words(1, 4)}</label><input><button>{self._words(1, 2)}</button>"
        return f"<form>{intro}{field}</form>"

    def _related(self) -> str:
        inner_html = self._maybe(0.6, self._heading) + self._links(9)
        return self._region("div", "related share tags", inner_html)

    def _sidebar(self) -> str:
        paragraphs = self._some(0, 2, lambda: f"<p>{self._prose()}</p>")
        return self._region(
            "aside", "sidebar widget", self._heading() + paragraphs + self._links(8)
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            tag = (
                "article"
                if self._style == "semantic"
                else self._random.choice(["div", "li"])
            )
            author = self._random.choice([self._link(2), self._words(1, 4), ""])
            return f"<{tag}>{self._line(author)} {self._line(self._prose())}</{tag}>"

        inner_html = self._maybe(0.7, self._heading) + self._some(1, 6, build_comment)
        return self._region(
            "div", "comments discussion", inner_html + self._maybe(0.4, self._form)
        )

    def _footer(self) -> str:
        line = self._line(self._maybe(0.7, lambda: "&copy; ") + self._prose())
        return self._region(
            "footer", "footer legal", self._maybe(0.5, self._links) + line
        )

    def _kept(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        words = text.split(" ")
        n_link_words = (
            self._random.randint(1, len(words)) * 2 // 3
            if self._random.random() < 0.2
            else 0
        )
        link = f'<a href="/">{" ".join(words[:n_link_words])}</a>'
        return _PARAGRAPH_TEMPLATES.get(tag, f"<{tag}>%s</{tag}>") % " ".join(
            [link, *words[n_link_words:]]
        )

    def _passage(self, paragraph_style: str) -> str:
        def build_short_block(tag: str) -> str:
            return self._kept(tag, self._words(1, 9))

        def build_table_row() -> str:
            return f"<tr>{self._some(2, 3, lambda: build_short_block(self._random.choice(['td', 'th'])))}</tr>"

        weighted_builders = [
            (16, lambda: self._kept(paragraph_style, self._prose())),
            (3, lambda: build_short_block(self._random.choice(["h2", "h3", "h4"]))),
            (
                1,
                lambda: f"<ul>{self._some(2, 5, lambda: build_short_block('li'))}</ul>",
            ),
            (
                1,
                lambda: f"<ol>{self._some(2, 4, lambda: self._kept('li', self._prose()))}</ol>",
            ),
            (1, lambda: f"<blockquote>{self._kept('p', self._prose())}</blockquote>"),
            (
                1,
                lambda: self._kept(
                    self._random.choice(["pre", "blockquote"]), self._prose()
                ),
            ),
            (1, lambda: f"<table>{self._some(1, 3, build_table_row)}</table>"),
            (0.5, lambda: f"<figure><img>{build_short_block('figcaption')}</figure>"),
            (
                0.5,
                lambda: f"<dl>{build_short_block('dt')}{build_short_block('dd')}</dl>",
            ),
        ]
        weights, builders = zip(*weighted_builders)
        boilerplate = self._maybe(
            0.03, self._advert, self._advert, self._related, self._form
        )
        return self._random.choices(builders, weights)[0]() + boilerplate

    def _article(self) -> str:
        title = self._maybe(0.85, lambda: self._kept("h1", self._words(1, 12)))
        if title and self._random.random() < 0.25:
            title = self._region("header", "entry-header", title)
        paragraph_style = self._random.choices(
            ["p", "div", *_PARAGRAPH_TEMPLATES], [6, 2, 1, 1]
        )[0]

        def build_passages() -> str:
            first_paragraph = self._kept(paragraph_style, self._prose())
            return first_paragraph + self._some(
                0, 9, lambda: self._passage(paragraph_style)
            )

        body = self._random.choice(
            [
                build_passages,
                build_passages,
                lambda: self._region("div", "entry-content text", build_passages()),
                lambda: self._some(
                    2, 3, lambda: self._region("section", "section", build_passages())
                ),
            ]
        )()
        boilerplate = self._maybe(0.15, self._related, self._footer, self._comments)
        if self._random.random() < 0.1:
            return title + body + boilerplate
        return self._region(
            "article", " ".join(sorted(CONTENT_WORDS)), title + body + boilerplate
        )

    def _compose(self) -> str:
        if self._random.random() < 0.06:
            return self._random.choice(
                [self._article, lambda: self._kept("span", self._prose())]
            )()
        content = self._article() + self._maybe(
            0.3, self._related, self._form, self._comments
        )
        if self._random.random() < 0.4:
            content = self._region("main", "main content", content)
        content = (
            self._maybe(0.2, self._sidebar) + content + self._maybe(0.4, self._sidebar)
        )
        if self._random.random() < 0.3:
            content = self._region("div", "container wrapper content", content)
        header = self._maybe(0.5, self._notice, self._header, self._menu, self._advert)
        page = (
            header
            + content
            + self._maybe(0.8, self._footer)
            + self._maybe(0.2, self._notice)
        )
        wrapper_tag = self._random.choices(["body", "div", "form"], [15, 4, 1])[0]
        return f"<html><{wrapper_tag}>{page}</{wrapper_tag}></html>"


def generate_synthetic_pages(
    spark: SparkSession, count: int = 500, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` pages with ``html`` and ``main_text``, deterministically for each seed."""
    pages = map(_SyntheticPage, range(first_seed, first_seed + count))
    rows = [(page.html, "\n".join(page.main_blocks)) for page in pages]
    return create_literal_df(spark, rows, "html string, main_text string")
