"""Synthetic labelled web pages for text extraction, marked up with semantic HTML5 tags, class names or neither."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.starters.prose import random_words

# Maps each page section to its HTML5 tag and typical CSS class.
_PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice"),
    "advert": ("div", "ad"),
    "main": ("main", "content"),
    "article": ("article", "post"),
    "form": ("form", "newsletter"),
    "comments": ("div", "comments"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
}


def generate_labelled_pages(
    spark: SparkSession, num_rows: int = 300, seed: int = 0
) -> DataFrame:
    """Generate rows with a page's ``html`` and its main content as ``text``."""
    rng = Random(seed)
    pages = [_PageBuilder(rng) for _ in range(num_rows)]
    html_docs = [page.html() for page in pages]
    return spark.createDataFrame(
        pa.table(
            {"html": html_docs, "text": ["\n".join(page.content) for page in pages]}
        )
    )


class _PageBuilder:
    """Builds one random page and records the text blocks of its article."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._tagged = rng.random() < 0.5
        self._marked_share = rng.choice([1.0, 1.0, 0.7, 0.0])
        self.content: list[str] = []

    def html(self) -> str:
        logo_tag = self._random.choice(["h1", "h2", "div"])
        before = self._some(
            header=f"<{logo_tag}>{self._words(1, 3)}</{logo_tag}><div>{self._words(3, 7)}</div>",
            menu=self._links(1, 2),
            notice=f"<p>We use cookies. {self._prose(5, 25)}</p>",
            advert=self._prose(3, 25),
        )
        after = self._some(
            comments="".join(
                f"<div><h4>{self._words(1, 2)}</h4><p>{self._prose(3, 40)}</p></div>"
                for _ in range(3)
            ),
            sidebar=f"<h3>{self._words(1, 3)}</h3>{self._links(3, 8)}<p>{self._prose(5, 40)}</p>",
            footer=f"© {self._prose(2, 15)}",
        )
        article = (
            self._part("article", self._article())
            if self._random.random() < 0.95
            else ""
        )
        page_template = self._random.choice(
            ["<html><body>{}</body></html>", "<html><body><div>{}</div></body></html>"]
        )
        return page_template.format(
            before + (self._some(main=article) or article) + after
        )

    def _article(self) -> str:
        block_builders = (
            lambda: self._kept(
                self._random.choice(["p", "p", "p", "div"]), self._prose(15, 70)
            ),
            lambda: self._kept(
                self._random.choice(["p", "p", "div", "blockquote", "pre"]),
                self._prose(1, 12),
            ),
            lambda: self._kept("h2", self._words(1, 6)),
            lambda: f"<ul>{''.join(self._kept('li', self._words(1, 9)) for _ in range(3))}</ul>",
            lambda: f"<table><tr>{''.join(self._kept('td', self._words(1, 2)) for _ in range(3))}</tr></table>",
            self._linking_paragraph,
            lambda: self._part(
                self._random.choice(["advert", "form", "sidebar"]),
                f"<p>{self._prose(1, 30)}</p>",
                1.0,
            ),
            lambda: self._links(2, 7),
        )
        title = self._random.choice(["{}", "<div>{}</div>"]).format(
            self._kept("h1", self._words(2, 10))
        )
        section_template = self._random.choice(
            ["{}", "<div>{}</div>", "<section>{}</section>", "<div><div>{}</div></div>"]
        )
        sections = (
            self._random.choices(
                block_builders,
                [10, 4, 2, 1, 0.5, 2, 1.5, 0.3],
                k=self._random.randint(1, 6),
            )
            for _ in range(self._random.randint(1, 4))
        )
        return title + "".join(
            section_template.format("".join(build() for build in builders))
            for builders in sections
        )

    def _linking_paragraph(self) -> str:
        before = self._words(2, 20)
        link_text = self._words(1, 6)
        after = self._prose(1, 20)
        self.content.append(f"{before} {link_text} {after}")
        return f'<p>{before} <a href="/">{link_text}</a> {after}</p>'

    def _kept(self, tag: str, text: str) -> str:
        self.content.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _some(self, **sections: str) -> str:
        return "".join(
            self._part(section, inner_html)
            for section, inner_html in sections.items()
            if self._random.random() < 0.6
        )

    def _part(self, section: str, inner_html: str, min_markup_prob: float = 0.0) -> str:
        tag, css_class = _PAGE_SECTIONS[section]
        if self._random.random() >= max(min_markup_prob, self._marked_share):
            return f"<div>{inner_html}</div>"
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if self._tagged and tag != "div"
            else f'<div class="{css_class}">{inner_html}</div>'
        )

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f'<li><a href="/">{self._words(min_words, max_words)}</a></li>'
            for _ in range(self._random.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _prose(self, min_words: int, max_words: int) -> str:
        return (
            self._words(min_words, max_words)
            + self._random.choices([".", "", " cookies."], [40, 8, 1])[0]
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return random_words(self._random, min_words, max_words)
