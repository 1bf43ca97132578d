"""Synthetic labelled pages for initial training, generated from rules that mimic common site layouts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.expressions import create_text_table
from blotter.llm.html_text import BLOCK_SEPARATOR

# Maps each page section to its HTML5 element, if any, and its common class names.
PAGE_PARTS = {
    "wrapper": (
        "main",
        "wrapper container page layout row inner main site-content has-sidebar",
    ),
    "article": (
        "article",
        "article post entry story content main-content blog-post text",
    ),
    "body": (
        "div",
        "article-body post-content entry-content story-body prose body-text",
    ),
    "header": ("header", "header site-header masthead topbar banner branding"),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb pagination tabs toc",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget related recommended popular trending complementary rail more-stories",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal contentinfo colophon",
    ),
    "form": ("form", "newsletter subscribe signup search login contact-form"),
    "comments": (
        None,
        "comments comment-list discussion responses replies reader-comments thread feedback",
    ),
    "comment": (None, "comment comment-body reply response"),
    "advert": (None, "ad ads advert advertisement ad-slot sponsor sponsored promo"),
    "notice": (
        None,
        "cookie cookie-banner consent notice alert gdpr modal popup paywall disclaimer",
    ),
    "tools": (None, "share social sharing tags toolbar byline meta author-box"),
}

# Phrases common in the boilerplate around an article.
BOILERPLATE_PHRASES = (
    "Copyright",
    "All rights reserved",
    "We use cookies",
    "Privacy policy",
    "Subscribe",
    "Sponsored",
)


class _PageBuilder:
    """Builder for one page whose sections are identified by HTML5 elements, class names, both or neither.

    In the ``unnamed`` style, only sections that have an HTML5 element are identified.
    """

    def __init__(self, rng: random.Random):
        self._rng = rng
        self._style = rng.choice(
            [
                "elements",
                "elements",
                "names",
                "names",
                "both",
                "unnamed",
                "opaque",
                "opaque",
            ]
        )
        self._has_names = self._style not in ("unnamed", "opaque")
        self._paragraph_tag = rng.choice(["p"] * 7 + ["div"])
        self.main_blocks: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        letters = "etaoinshrdlu"
        count = self._rng.randint(min_words, max_words)
        words = (
            "".join(self._rng.choices(letters, k=self._rng.randint(2, 8)))
            for _ in range(count)
        )
        return " ".join(words).capitalize()

    def _prose(self) -> str:
        min_words, max_words = self._rng.choice([(1, 4), (5, 20), (15, 50), (30, 110)])
        return self._words(min_words, max_words) + self._rng.choice([*"......?:", ""])

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._rng.random() < probability else ""

    def _part(self, section: str, content: str) -> str:
        element, names = PAGE_PARTS[section]
        if element and self._style in ("elements", "unnamed"):
            return f"<{element}>{content}</{element}>"
        if not self._has_names:
            tag = "form" if section == "form" else "div"
            return f"<{tag}{self._maybe(0.7, f' class={self._words(1, 1)}')}>{content}</{tag}>"
        tags = ["div", "div", "div", "section"] + ["p"] * 3 * ("<" not in content)
        tag = element if element and self._style == "both" else self._rng.choice(tags)
        return f'<{tag} {self._rng.choice(["class", "id"])}="{self._rng.choice(names.split())}">{content}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self._rng.randint(2, 6))
        ]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._rng.choice(
            [list_html, list_html, " | ".join(links), " ".join(links)]
        )

    def _blurb(self) -> str:
        text = (
            self._words(3, 14) + self._maybe(0.5, ".")
            if self._style == "opaque"
            else self._prose()
        )
        text = self._maybe(0.3, self._rng.choice(BOILERPLATE_PHRASES) + " ") + text
        return self._rng.choice(
            [
                text,
                f"<p>{text}</p>",
                f'<p>{text} <a href="/">{self._words(1, 3)}</a></p>',
            ]
        )

    def _heading(self) -> str:
        level = self._rng.randint(2, 4)
        return self._maybe(0.6, f"<h{level}>{self._words(1, 3)}</h{level}>")

    def _comments(self) -> str:
        tag = self._rng.choice(
            ["div", "div", "li", "article" if self._has_names else "div"]
        )
        class_name = self._rng.choice(PAGE_PARTS["comment"][1].split())
        class_attr = self._maybe(0.6 * self._has_names, f' class="{class_name}"')
        author_template = self._rng.choice(
            ["", "<b>{}</b>", "<h4>{}</h4>", '<div><a href="/">{}</a></div>']
        )
        return "".join(
            f"<{tag}{class_attr}>{author_template.format(self._words(1, 2))}<p>{self._prose()}</p></{tag}>"
            for _ in range(self._rng.randint(1, 5))
        )

    def _clutter(self, section: str) -> str:
        match section:
            case "menu" | "tools":
                content = (
                    self._links(2)
                    if section == "menu" or self._rng.random() < 0.5
                    else self._words(2, 8)
                )
            case "header":
                tag = self._rng.choice(["h1", "div", "a", "p"])
                content = f"<{tag}>{self._words(1, 3)}</{tag}>{self._maybe(0.4, self._blurb())}"
                content += self._maybe(0.6, self._clutter("menu"))
            case "sidebar":
                heading = self._heading()
                content = heading + self._rng.choice(
                    [self._links(8), self._blurb() + self._blurb(), self._blurb()]
                )
            case "footer":
                links = self._maybe(0.5, self._links(2))
                content = links + self._rng.choice(
                    [self._blurb(), f"&copy; {self._words(2, 14)}"]
                )
            case "form":
                controls = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
                content = self._heading() + self._maybe(0.7, self._blurb()) + controls
            case "comments":
                content = self._heading() + self._comments()
            case _:
                content = self._blurb() + self._maybe(
                    0.3, f"<button>{self._words(1, 2)}</button>"
                )
        return self._part(section, content)

    def _some(self, **section_probs: float) -> str:
        return "".join(
            self._clutter(section)
            for section, prob in section_probs.items()
            if self._rng.random() < prob
        )

    def _main(self, tag: str, text: str) -> str:
        text = self._maybe(0.02, self._rng.choice(BOILERPLATE_PHRASES) + " ") + text
        self.main_blocks.append(text)
        first_word, _, rest = text.partition(" ")
        content = (
            f'<a href="/">{first_word}</a> {rest}'
            if rest and self._rng.random() < 0.15
            else text
        )
        class_attr = self._maybe(0.1, f' class="{self._words(1, 1)}"')
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _passage(self) -> str:
        rng = self._rng
        match rng.choices(
            ["paragraph", "heading", "list", "quote", "code", "table"],
            [24, 3, 2, 2, 1, 1],
        )[0]:
            case "heading":
                heading = self._main(rng.choice(["h2", "h3", "h4"]), self._words(1, 7))
                template = rng.choice(["{}", "{}", "<section>{}</section>"])
                return template.format(heading + self._main("p", self._prose()))
            case "list":
                count = rng.randint(2, 4)
                items = (
                    self._main("li", rng.choice([self._words(1, 8), self._prose()]))
                    for _ in range(count)
                )
                return rng.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format("".join(items))
            case "quote" if rng.random() < 0.5:
                return f"<blockquote>{self._main('p', self._prose())}</blockquote>"
            case "quote" | "code" as kind:
                return self._main(
                    "blockquote" if kind == "quote" else "pre", self._prose()
                )
            case "table":
                rows = (
                    "".join(self._main(cell, self._words(1, 4)) for _ in range(2))
                    for cell in ("th", "td", "td")
                )
                return (
                    "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
                )
            case _:
                return self._main(self._paragraph_tag, self._prose())

    def _article(self) -> str:
        rng = self._rng
        is_semantic = self._style != "opaque"
        has_names = self._has_names
        header = ""
        if rng.random() < 0.85:
            header = self._main(
                rng.choice(["h1", "h1", "h1", "h2"]),
                self._words(1, 12) + self._maybe(0.3, "."),
            )
            header = rng.choice(["{}", "{}", "{}", "<header>{}</header>"]).format(
                header + self._some(tools=0.3 * has_names)
            )
        body = self._main(
            self._paragraph_tag,
            self._prose() if is_semantic else self._words(30, 110) + ".",
        )
        for _ in range(
            rng.choice([0, 1, 2, 4, 6, 9, 14]) if is_semantic else rng.randint(3, 12)
        ):
            body += self._some(
                advert=0.1 * has_names,
                notice=0.03 * has_names,
                sidebar=0.04 * is_semantic,
                form=0.02,
            )
            body += self._passage()
        body = self._part("body", body) if rng.random() < 0.35 else body
        footer = self._some(
            tools=0.25 * has_names, footer=0.1 * is_semantic, comments=0.12 * has_names
        )
        return self._part("article", header + body + footer)

    def markup(self) -> str:
        """Generate the HTML for the full page. About 5% of pages have no article."""
        rng = self._rng
        header = self._some(notice=0.3, header=0.6, menu=0.7, advert=0.35)
        main_column = (self._article() if rng.random() < 0.95 else "") + self._some(
            comments=0.4, form=0.15
        )
        columns = [
            self._some(sidebar=0.25),
            main_column,
            self._some(sidebar=0.5, advert=0.2),
        ]
        if rng.random() < 0.12:
            footer = f"{rng.choice([*BOILERPLATE_PHRASES, ''])} {self._words(2, 8)}"
            return f"<table><tr><td>{header}<tr><td>{'<td>'.join(columns)}<tr><td>{footer}</table>"
        content = rng.choice(
            ["".join(columns), self._part("wrapper", "".join(columns))]
        )
        body = header + content + self._some(form=0.15, footer=0.85, notice=0.15)
        return f"<html><body>{self._maybe(0.08, '<form>')}{body}</body></html>"


def generate_example_pages(count: int = 600, seed: int = 0) -> list[tuple[str, str]]:
    """Generate synthetic ``(html, main_text)`` rows."""
    rng = random.Random(seed)
    pages = (_PageBuilder(rng) for _ in range(count))
    return [(page.markup(), BLOCK_SEPARATOR.join(page.main_blocks)) for page in pages]


def create_labelled_pages(spark: SparkSession) -> DataFrame:
    """Return the output of ``generate_example_pages`` as a DataFrame for ``train_block_model``."""
    return create_text_table(spark, ("html", "main_text"), generate_example_pages())
