"""Generate synthetic labelled pages for a corpus that has no hand-labelled data.

Paragraphs from the corpus are inserted into randomised layouts, so the main text is known.
Layouts use semantic tags, descriptive class names or bare ``div`` elements, so that a model
learns to use markup when it is available and to fall back on text features when it is not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html import escape
from random import Random

from pyspark.sql import DataFrame

from tablewright.llm.batches import Batches, Columns, map_batches
from tablewright.llm.dom_blocks import leaf_blocks
from tablewright.llm.sampling import bounded_sample

# Tags and class names commonly used for each page section.
_PAGE_SECTIONS = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs pagination"),
    "header": ("header", "header site-header masthead topbar"),
    "footer": ("footer", "footer site-footer colophon post-footer"),
    "aside": ("aside", "sidebar related-posts widget share-tools"),
    "advert": ("div", "ad advert sponsored promo-box banner"),
    "notice": ("div", "cookie-notice consent alert"),
    "form": ("form", "newsletter signup search-box"),
    "comments": ("section", "comments comment-list discussion"),
    "main": ("main", "main content page-content"),
    "article": ("article", "post entry-content story article-body"),
}
_MARKUP_STYLES = ("tags", "classes", "bare")
_GENERIC_CLASS_NAMES = ("", "", "", "col", "box", "row", "c1", "wrap", "inner")
_FALLBACK_PROSE = (
    "This sentence stands in for running text. It is used where a corpus offers none."
)
_PARAGRAPH_WORDS = 120


def generate_labelled_pages(
    pages: DataFrame, layouts: int = 1200, max_paragraphs: int = 500, seed: int = 0
) -> DataFrame:
    """Generate ``layouts`` rows, each with a page's ``html`` and its main ``text``.

    Content is sampled from at most ``max_paragraphs`` of the ``pages``, one paragraph per page.
    """
    sample_df = bounded_sample(pages.select("html"), "html", max_paragraphs, seed)
    paragraphs = sorted(
        text
        for (text,) in map_batches(
            sample_df, _extract_paragraphs, "text string"
        ).collect()
    )

    def render_pages(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for page_id in batch["id"].to_pylist():
                layout = _SyntheticPage(
                    Random(f"{seed}/{page_id}"), paragraphs or [_FALLBACK_PROSE]
                )
                yield [layout.page()], ["\n".join(layout.main_text)]

    return map_batches(
        pages.sparkSession.range(layouts), render_pages, "html string, text string"
    )


def _extract_paragraphs(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for blocks in filter(None, map(leaf_blocks, batch["html"].to_pylist())):
            longest = max((block.text for block in blocks), key=len)
            yield ([" ".join(longest.split()[:_PARAGRAPH_WORDS])],)


class _SyntheticPage:
    """A randomly generated page. Rendering it populates ``main_text``."""

    def __init__(self, rng: Random, paragraphs: Sequence[str]) -> None:
        self.main_text: list[str] = []
        self._random, self._prose = rng, paragraphs
        self._style = rng.choice([*_MARKUP_STYLES, "mixed"])
        self._uses_tables = self._chance(0.2)

    def page(self) -> str:
        title = self._words(2, 10)
        article = self._unnamed() + self._article(title) + self._unnamed()
        column = self._some("menu", "advert", odds=0.15) + article
        column += self._some("aside", "comments", "form", "advert", odds=0.3)
        column = self._random.choice(
            [column, self._part("main", column), self._box(column)]
        )
        body = (
            self._some("notice", "header", "menu", "advert", "aside", odds=0.5)
            + self._unnamed()
        )
        body += (
            column + self._unnamed() + self._some("aside", "form", "notice", odds=0.25)
        )
        body = self._nest(body + self._some("footer", odds=0.85))
        return f"<html><head><title>{escape(title)}</title></head><body>{body}</body></html>"

    def _chance(self, odds: float) -> bool:
        return self._random.random() < odds

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._random.choice(self._prose).split()
        count = self._random.randint(min_words, max_words)
        start = self._random.randrange(len(words))
        return " ".join((words * (count // len(words) + 2))[start : start + count])

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.8)

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{escape(self._words(1, max_words))}</a>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 6))]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _line(self, min_words: int, max_words: int) -> str:
        tag = self._random.choice(["p", "p", "div", "span"])
        return f"<{tag}>{escape(self._sentence(min_words, max_words))}</{tag}>"

    def _box(self, inner_html: str) -> str:
        if self._uses_tables:
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        return f'<div class="{self._random.choice(_GENERIC_CLASS_NAMES)}">{inner_html}</div>'

    def _nest(self, inner_html: str) -> str:
        return self._box(inner_html) if self._chance(0.3) else inner_html

    def _part(self, section: str, inner_html: str, named: bool = False) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        style = (
            self._random.choice(_MARKUP_STYLES)
            if self._style == "mixed"
            else self._style
        )
        if style == "bare" and not named:
            return self._box(inner_html)
        if style == "tags" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = tag if style == "tags" else "div"
        return f'<{tag} class="{self._random.choice(class_names.split())}">{inner_html}</{tag}>'

    def _some(self, *sections: str, odds: float, named: bool = False) -> str:
        selected = [section for section in sections if self._chance(odds)]
        return "".join(
            self._part(section, self._furniture(section), named) for section in selected
        )

    def _unnamed(self) -> str:
        """Occasionally render boilerplate that only the article's markup distinguishes from content."""
        if self._style not in ("tags", "classes") or not self._chance(0.15):
            return ""
        return self._box(
            self._furniture(self._random.choice(["comments", "aside", "notice"]))
        )

    def _furniture(self, section: str) -> str:
        level = self._random.randint(2, 4)
        heading = f"<h{level}>{escape(self._words(1, 3))}</h{level}>" * self._chance(
            0.5
        )
        match section:
            case "menu":
                return self._links(2)
            case "header":
                tag = self._random.choice(["div", "div", "p", "h1"])
                site_name = (
                    self._link(3) if self._chance(0.5) else escape(self._words(1, 3))
                )
                site_name = (
                    site_name if self._chance(0.3) else f"<{tag}>{site_name}</{tag}>"
                )
                return site_name + self._line(3, 12) * self._chance(0.4)
            case "footer":
                copyright_notice = (
                    f"&copy; {escape(self._words(1, 6))} " * self._chance(0.8)
                )
                suffixes = ["", self._link(1), self._links(2), self._line(5, 40)]
                return copyright_notice + self._random.choice(suffixes)
            case "aside":
                return heading + self._line(8, 60) * self._chance(0.4) + self._links(8)
            case "comments":
                return heading + "".join(
                    self._comment() for _ in range(self._random.randint(1, 4))
                )
            case "notice":
                return "".join(
                    self._line(6, 60) for _ in range(self._random.randint(1, 3))
                )
        return self._line(3, 30) + self._link(3) * self._chance(0.5)

    def _comment(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._style == "tags" else "div"]
        )
        author = self._random.choice(["", self._link(2), self._line(1, 3)])
        return f"<{tag}>{author}<p>{escape(self._sentence(4, 80))}</p></{tag}>"

    def _kept(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        words = escape(text).split()
        if len(words) > 3 and self._chance(0.2):
            n_link_words = self._random.randint(1, len(words) // 2)
            words[:n_link_words] = [f'<a href="/">{" ".join(words[:n_link_words])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _article(self, title: str) -> str:
        header = (
            self._kept("h1" if self._chance(0.85) else "h2", title)
            if self._chance(0.9)
            else ""
        )
        header += f'<p class="byline">{escape(self._words(2, 6))}</p>' * self._chance(
            0.15
        )
        if self._style == "tags" and self._chance(0.2):
            header = f"<header>{header}</header>"
        paragraph_tag = "div" if self._chance(0.15) else "p"
        body = ""
        wrapper = "<section>{}</section>" if self._chance(0.12) else "{}"
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 12])):
            body += wrapper.format(self._passage(paragraph_tag))
            body += self._some(
                "advert", "aside", "form", "notice", odds=0.03, named=True
            )
        body = self._nest(body) + self._some(
            "menu", "footer", "comments", odds=0.12, named=True
        )
        if self._chance(0.15):
            return self._box(header + self._part("article", body))
        return self._part("article", header + body)

    def _passage(self, paragraph_tag: str) -> str:
        count = self._random.randint(2, 4)
        match self._random.randrange(20):
            case 0:
                items = "".join(
                    self._kept("li", self._words(1, 16)) for _ in range(count)
                )
                return f"<ul>{items}</ul>"
            case 1:
                cells = "".join(
                    self._kept("td", self._words(1, 5)) for _ in range(count)
                )
                return f"<table><tr>{cells}</tr></table>"
            case 2:
                return self._kept(
                    self._random.choice(["blockquote", "pre"]), self._sentence(4, 50)
                )
            case 3:
                tag = self._random.choice(["section", "blockquote", "div"])
                return f"<{tag}>{''.join(self._passage(paragraph_tag) for _ in range(count))}</{tag}>"
            case 4 | 5:
                return self._kept(f"h{count}", self._words(1, 8)) + self._passage(
                    paragraph_tag
                )
        max_words = self._random.choice([8, 40, 80, _PARAGRAPH_WORDS])
        return self._kept(paragraph_tag, self._sentence(1, max_words))
