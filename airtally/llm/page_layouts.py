"""Synthetic labelled pages for training the main-text model when no labelled data is available.

Each page renders filler text in a layout sampled from common markup styles: semantic elements,
named `div`s, or anonymous `div`s and table cells, with menus, notices, adverts, sidebars, forms and
comments around and inside an article. Because the pages are generated, their ground-truth main text
is known exactly.
"""

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airtally.llm.batches import BatchIterator

SYLLABLES = [consonant + vowel for consonant in "bdklmnrstv" for vowel in "aeiou"]

Part = Callable[[], str]


def generate_labelled_pages(spark: SparkSession, num_pages: int = 1_000) -> DataFrame:
    """Generate `num_pages` deterministic pages, each with its `html` and main `text`."""

    def generate_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            pages = map(SyntheticPage, batch["id"].to_pylist())
            yield pa.RecordBatch.from_pylist(
                [{"html": p.html, "text": p.text} for p in pages]
            )

    return spark.range(num_pages).mapInArrow(
        generate_batches, "html string, text string"
    )


class SyntheticPage:
    """A page generated from a random seed, with its `html` and ground-truth main `text`."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        style = self._random.choices(["semantic", "named", "anonymous"], [5, 4, 2])[0]
        self._semantic = style == "semantic"
        self._anonymous = style == "anonymous"
        self._blocks: list[str] = []
        header = self._some(
            self._notice, self._masthead, self._menu, self._menu, self._advert
        )
        article = self._article() if self._chance(0.96) else ""
        after_article = self._some(self._comments, self._teasers)
        main_column = self._wrap(self._some(self._advert) + article + after_article)
        if self._blocks and self._chance(0.4):
            main_column = self._box(main_column, "main", "main content main-content")
        if article.startswith(("<article>", "<main>")):
            main_column = (
                self._some(self._unnamed) + main_column + self._some(self._unnamed)
            )
        columns = self._random.sample([main_column, self._some(self._sidebar)], 2)
        footer = self._some(
            self._form, self._advert, self._footer, self._footer, self._notice
        )
        if self._anonymous and self._chance(0.3):
            rows = "<tr><td>".join(
                [header, "<td>".join(columns), footer + self._some(self._prose)]
            )
            body = f"<table><tr><td>{rows}</table>"
        else:
            body = self._wrap(header + self._wrap("".join(columns)) + footer)
        self.html = f"<html><body>{body}</body></html>"
        self.text = "\n\n".join(self._blocks)

    def _article(self) -> str:
        header = (
            self._main(self._pick("h1", "h1", "h1", "h2"), 1, 12)
            if self._chance(0.9)
            else ""
        )
        if not self._anonymous and self._chance(0.3):
            header += f'<p class="{self._pick("byline", "post-meta")}">{self._words(2, 8)}</p>'
        if "<h1" in header and self._chance(0.2):
            header = self._box(header, "header", "entry-header article-head title")
        num_extra_parts = self._pick(0, 0, 1, 2, 4, 7, 12) + 2 * self._anonymous
        part_types = [self._paragraph, self._structure, self._interruption]
        parts = [
            self._paragraph,
            *self._random.choices(part_types, [7, 2, 1], k=num_extra_parts),
        ]
        body = "".join(part() for part in parts)
        if self._chance(0.3):
            body = self._box(body, "section", "entry-content article-body text inner")
        if self._chance(0.25):
            body += self._pick(self._comments, self._interruption)()
        if self._chance(0.05):
            return header + body
        tag = self._pick("article", "article", "main")
        return self._box(header + body, tag, "post story content article entry col")

    def _paragraph(self) -> str:
        min_words = 8 if self._anonymous else 1
        text = self._words(min_words, min_words + self._pick(1, 8, 30, 80, 80, 400))
        self._blocks.append(text)
        if self._chance(0.25):
            words = text.split()
            link_end = self._random.randint(1, 8)
            text = f"{_render_link(' '.join(words[:link_end]))} {' '.join(words[link_end:])}"
        (template,) = self._random.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<hr>"], [20, 2, 1]
        )
        return template.format(text)

    def _structure(self) -> str:
        """Render article content other than a plain paragraph, such as a list, table or quote."""
        match self._random.randrange(7):
            case 0:
                items = self._times(2, 6, lambda: self._main("li", 1, 15))
                return self._pick("<ul>{}</ul>", "<ol>{}</ol>").format(items)
            case 1:
                rows = self._times(1, 4, self._table_row)
                return f"<table>{self._pick(rows, f'<tbody>{rows}</tbody>')}</table>"
            case 2:
                return f"<blockquote>{self._paragraph()}</blockquote>"
            case 3:
                return f"<figure><img src=x>{self._main('figcaption', 2, 15)}</figure>"
            case 4:
                inner_html = self._main("h2", 1, 8) + self._times(1, 3, self._paragraph)
                return self._pick("<section>{}</section>", "<div>{}</div>").format(
                    inner_html
                )
            case 5:
                return f"<dl>{self._main('dt', 1, 3)}{self._main('dd', 2, 20)}</dl>"
        return self._main(self._pick("h2", "h3", "h4", "pre", "blockquote"), 1, 12)

    def _table_row(self) -> str:
        return f"<tr>{self._main(self._pick('td', 'td', 'th'), 1, 4)}{self._main('td', 1, 9)}</tr>"

    def _interruption(self) -> str:
        """Render in-article boilerplate. Without class names, only link density identifies it."""
        if self._anonymous:
            return self._links()
        aside = self._box(
            self._prose(), self._pick("aside", "footer"), "related promo post-footer"
        )
        buttons = self._box(self._links(), "nav", "share tags")
        return self._pick(self._advert(), self._form(), aside, buttons)

    def _menu(self) -> str:
        return self._box(self._links(), "nav", "menu navbar main-nav breadcrumbs links")

    def _masthead(self) -> str:
        template = self._pick(
            "<div>{}</div>",
            "<p>{}</p>",
            f"<h1>{_render_link('{}')}</h1>",
            "<h1>{}</h1>",
        )
        menu = self._menu() if self._anonymous else self._some(self._menu)
        inner_html = template.format(self._words(1, 6)) + menu
        return self._box(inner_html, "header", "header masthead site-header")

    def _notice(self) -> str:
        return self._box(self._prose(), "", "cookie-banner consent notice alert modal")

    def _unnamed(self) -> str:
        """Render boilerplate identifiable only by its position next to a semantic article tag."""
        inner_html = self._heading() + self._times(
            1, 3, lambda: self._wrap(self._prose())
        )
        return self._pick("<div>{}</div>", "<section>{}</section>", "{}<hr>").format(
            inner_html
        )

    def _advert(self) -> str:
        return self._box(self._prose(), "", "ad ads advert sponsored promo content-ad")

    def _footer(self) -> str:
        inner_html = self._some(self._links) + self._prose()
        return self._box(inner_html, "footer", "footer site-footer legal")

    def _form(self) -> str:
        return (
            f"<form>{self._prose()}<input><button>{self._words(1, 2)}</button></form>"
        )

    def _sidebar(self) -> str:
        def render_widget() -> str:
            return self._wrap(self._heading() + self._pick(self._links, self._prose)())

        return self._box(
            self._times(1, 3, render_widget), "aside", "sidebar rail widget-area"
        )

    def _teasers(self) -> str:
        def render_teaser() -> str:
            inner_html = (
                f"<h3>{_render_link(self._words(4, 9))}</h3><p>{self._words(3, 15)}</p>"
            )
            return self._box(inner_html, "article", "card post item")

        inner_html = self._heading() + self._times(2, 4, render_teaser)
        return self._box(
            inner_html, self._pick("aside", ""), "related recommended more"
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self._pick("", f"<div>{_render_link(self._words(1, 2))}</div>")
            text = self._times(
                1, 2, lambda: f"<p>{self._words(3, self._pick(15, 60, 200))}</p>"
            )
            tag = self._pick("div", "div", "article", "li")
            class_name = self._pick("comment", "comment-body", "item")
            return f'<{tag} class="{class_name}">{author}{text}</{tag}>'

        tag = self._pick("section", "div")
        element_id = self._pick("comments", "discussion", "post-comments")
        return f'<{tag} id="{element_id}">{self._heading()}{self._times(1, 6, render_comment)}</{tag}>'

    def _links(self) -> str:
        item_template, list_template = self._pick(
            ("<li>{}</li>", "<ul>{}</ul>"), ("{} | ", "<div>{}</div>")
        )
        return list_template.format(
            self._times(
                2, 7, lambda: item_template.format(_render_link(self._words(1, 4)))
            )
        )

    def _heading(self) -> str:
        return self._pick("", "<h2>{}</h2>", "<h3>{}</h3>").format(self._words(1, 4))

    def _prose(self) -> str:
        """Render boilerplate text, kept short unless markup distinguishes it from the article."""
        text = self._words(
            1, 12 if self._anonymous else self._pick(5, 20, 40, 120, 600)
        )
        text += self._pick("", f" {_render_link(self._words(1, 3))}")
        return self._pick(text, f"<p>{text}</p>")

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        self._blocks.append(self._words(min_words, max_words))
        return f"<{tag}>{self._blocks[-1]}</{tag}>"

    def _box(self, inner_html: str, semantic_tag: str, class_names: str) -> str:
        if self._semantic and semantic_tag and self._chance(0.9):
            return f"<{semantic_tag}>{inner_html}</{semantic_tag}>"
        class_name = "" if self._anonymous else self._pick(*class_names.split())
        return f'<div class="{class_name}">{inner_html}</div>'

    def _wrap(self, inner_html: str) -> str:
        """Randomly wrap in a layout-only `div`. Around the article, its class may be misleading."""
        use_named_class = "<h1" in inner_html and not self._anonymous
        class_name = (
            self._pick("row", "has-sidebar", "site-content")
            if use_named_class
            else "row"
        )
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self._chance(0.3)
            else inner_html
        )

    def _words(self, min_words: int, max_words: int) -> str:
        syllables = iter(
            self._random.choices(
                SYLLABLES, k=3 * self._random.randint(min_words, max_words)
            )
        )
        return " ".join(map("".join, zip(syllables, syllables, syllables)))

    def _some(self, *parts: Part) -> str:
        return "".join(part() for part in parts if self._chance(0.45))

    def _times(self, min_count: int, max_count: int, part: Part) -> str:
        return "".join(
            part() for _ in range(self._random.randint(min_count, max_count))
        )

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _render_link(text: str) -> str:
    return f'<a href="/">{text}</a>'
