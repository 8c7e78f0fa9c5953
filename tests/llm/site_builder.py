"""Generate synthetic web pages in varied layouts, along with their expected article text blocks."""

from __future__ import annotations

import random
import zlib

from tests.llm.support import generate_text


class SyntheticSite:
    """A randomly generated page and its expected article text blocks.

    ``naming`` selects how containers are labelled: semantic ``tags``, descriptive class ``words``,
    opaque class ``codes`` or ``nothing``.
    """

    def __init__(self, seed: int, naming: str) -> None:
        self.dice = random.Random(seed)
        self.naming = naming
        self.blocks = []
        logo = self.dice.choice(["", f'<h1><a href="/">{self._words(2)}</a></h1>'])
        menu = self._box("menu", self._links(), "nav")
        main = self._box("main", self._article() + self._comments(), "main")
        self.html = "".join(
            [
                "<body>",
                self._box("header", f"{logo}<p>{self._words(5)}</p>{menu}", "header"),
                self._box("cookie", f"<p>{self._text(15, 30)}</p><button>OK</button>"),
                self._box("wrap", main + self._sidebar()),
                self._box(
                    "footer", f"<p>{self._text(8, 20)}</p>{self._links()}", "footer"
                ),
            ]
        )

    def _words(self, count: int) -> str:
        return generate_text(self.dice.randrange(10**9), count)

    def _text(self, min_words: int, max_words: int) -> str:
        return f"{self._words(self.dice.randint(min_words, max_words))}."

    def _wanted(self, text: str) -> str:
        self.blocks.append(text)
        return text

    def _box(self, class_name: str, inner_html: str, tag: str | None = None) -> str:
        if tag and self.naming == "tags":
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = {
            "codes": f"c{zlib.crc32(class_name.encode())}",
            "nothing": "",
        }.get(self.naming, class_name)
        return f'<div class="{class_name}">{inner_html}</div>'

    def _links(self) -> str:
        return f"<ul>{''.join(f'<li><a href=/more>{self._words(2)}</a>' for _ in range(5))}</ul>"

    def _paragraph(self, style: str) -> str:
        heading = (
            f"<h2>{self._wanted(self._words(3))}</h2>" if style == "section" else ""
        )
        text = self._wanted(self._text(25, 90))
        return {
            "plain": f"<p>{text}</p>",
            "box": self._box("para", text),
            "breaks": f"{text}<br><br>",
            "wrapped": self._box("chunk", f"<p>{text}</p>"),
            "section": f"<section>{heading}<p>{text}</p></section>",
        }[style]

    def _article(self) -> str:
        heading_tag = self.dice.choice(["h1", "h1", "h2", None])
        headline = (
            f"<{heading_tag}>{self._wanted(self._words(6))}</{heading_tag}>"
            if heading_tag
            else ""
        )
        style = self.dice.choice(["plain", "box", "breaks", "wrapped", "section"])
        body = "".join(
            self._paragraph(style) for _ in range(self.dice.choice([1, 3, 10]))
        )
        if self.dice.random() < 0.5:
            items = "".join(f"<li>{self._wanted(self._words(4))}" for _ in range(2))
            body += f"<ul>{items}</ul><blockquote>{self._wanted(self._text(8, 14))}</blockquote>"
        return self._box(
            "post",
            headline + self.dice.choice([body, self._box("text", body)]),
            "article",
        )

    def _comments(self) -> str:
        bylines = (
            f"<a href=/user>{self._words(1)}</a> <i>2 May</i>"
            for _ in range(self.dice.choice([0, 3, 12]))
        )
        comments = (
            self._box("comment", f"{self._box('by', byline)}<p>{self._text(8, 45)}</p>")
            for byline in bylines
        )
        return self._box("comments", "".join(comments))

    def _sidebar(self) -> str:
        about_html = (
            f"<h3>{self._words(2)}</h3><p>{self._text(15, 40)}</p>{self._links()}"
        )
        teasers = (
            f"<h4><a href=/next>{self._words(5)}</a></h4><p>{self._text(12, 25)}</p>"
            for _ in range(5)
        )
        teasers_html = "".join(self._box("teaser", teaser) for teaser in teasers)
        return self._box(
            "sidebar", self.dice.choice(["", about_html, teasers_html]), "aside"
        )
