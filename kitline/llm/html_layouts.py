"""Generate synthetic training pages for the block labeller by placing corpus text in varied layouts.

A sample of real pages covers only a limited set of layouts. Synthetic pages extend that coverage, and their
markup identifies all boilerplate explicitly, so every leaf has an unambiguous label.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random


class LayoutComposer:
    """Generates random HTML pages from contiguous spans of ``words``."""

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words, self._random = words, rng

    def page(self) -> str:
        """Generate an article page with boilerplate before, inside and after the main content."""
        rng = self._random
        boilerplate_prob = rng.choice([0, 0.3, 0.5, 0.5, 0.7, 0.7, 0.9])
        before = self._some(
            [self._notice, self._header, self._menu, self._advert, self._form],
            boilerplate_prob,
        )
        after = self._some(
            [self._advert, self._form, self._menu, self._footer, self._notice],
            boilerplate_prob,
        )
        main_column = self._some(
            [self._menu, self._advert], boilerplate_prob / 3
        ) + self._article(boilerplate_prob)
        main_column += self._some(
            [self._trimmings, self._advert, self._sidebar], boilerplate_prob / 2
        )
        main_column += self._some([self._comments], boilerplate_prob)
        columns = [
            self._maybe_in(rng.choice(["main", "div"]), main_column),
            self._some([self._sidebar], boilerplate_prob),
        ]
        rng.shuffle(columns)
        if rng.random() < 0.1:
            columns = [
                _render_element(
                    "table",
                    _render_element(
                        "tr",
                        "".join(_render_element("td", column) for column in columns),
                    ),
                )
            ]
        return self._maybe_in(
            "div", before + self._maybe_in("div", "".join(columns)) + after
        )

    def _article(self, boilerplate_prob: float) -> str:
        rng = self._random
        parts = [self._paragraph()]
        rich_block_prob = rng.choice([0, 0.2, 0.5])
        inline_boilerplate_prob = rng.choice([0, boilerplate_prob / 3])
        for _ in range(rng.choice([0, 1, 2, 3, 4, 6, 9, 14, 25])):
            if rng.random() < inline_boilerplate_prob:
                parts.append(
                    rng.choice(
                        [
                            self._advert,
                            self._aside,
                            self._sidebar,
                            self._form,
                            self._notice,
                        ]
                    )()
                )
            parts.append(
                self._rich_block()
                if rng.random() < rich_block_prob
                else self._paragraph()
            )
        body = "".join(parts)
        if rng.random() < 0.3:
            body = _render_element(
                rng.choice(["div", "section", 'div class="entry"']), body
            )

        title = _render_element(
            rng.choice(["h1", "h1", "h1", "h1", "h2"]), self._phrase(1, 12)
        )
        title *= rng.random() < 0.88
        if rng.random() < 0.15:
            return title + body
        if rng.random() < 0.25:
            title = _render_element(
                "header", title + self._some([self._trimmings], boilerplate_prob)
            )
        inner_html = (
            title
            + body
            + self._some(
                [self._trimmings, self._comments, self._footer], boilerplate_prob / 4
            )
        )
        return _render_element(
            rng.choice(["article", "article", 'div class="post"']), inner_html
        )

    def _paragraph(self) -> str:
        rng = self._random
        text = self._sentence(1, rng.choice([4, 20, 60, 60, 150]))
        while rng.random() < 0.25:
            inline_element = _render_element(
                rng.choice(["a", "a", "b", "em", "span", "code"]), self._phrase(1, 4)
            )
            text += f" {inline_element} {self._sentence(0, 20)}"
        if rng.random() < 0.08:
            text = _render_element(rng.choice(["b", "em", "span"]), text)
        return _render_element("p" if rng.random() < 0.9 else "div", text)

    def _rich_block(self) -> str:
        def render_row() -> str:
            return _render_element(
                "tr",
                self._repeat(lambda: _render_element("td", self._phrase(1, 5)), 2, 3),
            )

        builders = [
            lambda: _render_element("h2", self._phrase(1, 8)) + self._paragraph(),
            lambda: _render_element(
                "section",
                _render_element("h2", self._phrase(1, 8))
                + self._repeat(self._paragraph, 1, 3),
            ),
            lambda: _render_element(
                "ul",
                self._repeat(
                    lambda: _render_element("li", self._sentence(1, 25)), 1, 4
                ),
            ),
            lambda: _render_element(
                "blockquote", self._maybe_in("p", self._sentence(3, 50))
            ),
            lambda: _render_element("pre", self._phrase(3, 40)),
            lambda: _render_element("table", self._repeat(render_row, 1, 3)),
            lambda: _render_element(
                "figure", _render_element("figcaption", self._sentence(2, 14))
            ),
        ]
        return self._random.choice(builders)()

    def _comments(self) -> str:
        def render_comment() -> str:
            author = _render_element(
                self._random.choice(["b", "span", "a", "div", "h4"]), self._phrase(1, 3)
            )
            text = self._repeat(
                lambda: self._maybe_in("p", self._sentence(3, 60)), 1, 2
            )
            reply = self._some([lambda: _render_element("a", self._phrase(1, 1))], 0.3)
            return _render_element(wrapper_tag, author * has_author + text + reply)

        wrapper_tag = self._random.choice(["div", "div", "li", "article"])
        has_author = self._random.random() < 0.7
        return _render_element(
            'section id="comments"',
            self._heading() + self._repeat(render_comment, 1, 5),
        )

    def _menu(self) -> str:
        return _render_element("nav", self._links(2, 8, 2))

    def _header(self) -> str:
        site_name = _render_element(
            self._random.choice(["div", "div", "h1", "p"]),
            self._maybe_in("a", self._phrase(1, 4)),
        )
        return _render_element(
            "header", site_name + self._some([self._remark, self._menu], 0.4)
        )

    def _footer(self) -> str:
        return _render_element(
            "footer", self._some([self._menu], 0.4) + self._repeat(self._remark, 1, 2)
        )

    def _sidebar(self) -> str:
        def render_widget() -> str:
            return self._maybe_in(
                "div",
                self._heading()
                + self._random.choice([self._links(2, 5, 9), self._remark()]),
            )

        return _render_element("aside", self._repeat(render_widget, 1, 2))

    def _advert(self) -> str:
        return _render_element(
            'div class="ad"',
            self._remark() + self._some([lambda: self._links(1, 1, 5)], 0.4),
        )

    def _aside(self) -> str:
        """Generate a boilerplate paragraph that differs from content only in its attributes."""
        start_tag = self._random.choice(
            ["p hidden", 'p class="ad"', 'p class="notice"', 'p class="comment"']
        )
        return _render_element(start_tag, self._sentence(3, 80))

    def _notice(self) -> str:
        button = self._some(
            [lambda: _render_element("button", self._phrase(1, 2))], 0.5
        )
        return _render_element(
            self._random.choice(['div class="notice"'] * 3 + ["div hidden"]),
            self._remark() + button,
        )

    def _form(self) -> str:
        controls = (
            _render_element("label", self._phrase(1, 5))
            + "<input>"
            + _render_element("button", self._phrase(1, 2))
        )
        return _render_element("form", self._some([self._remark], 0.4) + controls)

    def _trimmings(self) -> str:
        return _render_element(
            'div class="share"', self._phrase(0, 4) + self._links(1, 4, 2)
        )

    def _links(self, min_links: int, max_links: int, words: int) -> str:
        links = [
            _render_element("a", self._phrase(1, words))
            for _ in range(self._random.randint(min_links, max_links))
        ]
        if self._random.random() < 0.6:
            return _render_element(
                "ul", "".join(_render_element("li", link) for link in links)
            )
        return self._random.choice([" ", " | "]).join(links)

    def _heading(self) -> str:
        return self._some([lambda: _render_element("h3", self._phrase(1, 3))], 0.6)

    def _remark(self) -> str:
        return self._maybe_in("p", self._sentence(2, self._random.choice([10, 20, 40])))

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._phrase(min_words, max_words) + "." * (self._random.random() < 0.85)

    def _phrase(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        count = self._random.randint(min_words, max_words)
        return escape(
            " ".join(
                self._words[(start + offset) % len(self._words)]
                for offset in range(count)
            )
        )

    def _maybe_in(self, tag: str, inner_html: str) -> str:
        return (
            _render_element(tag, inner_html)
            if self._random.random() < 0.5
            else inner_html
        )

    def _some(self, builders: Sequence[Callable[[], str]], probability: float) -> str:
        return "".join(
            builder() for builder in builders if self._random.random() < probability
        )

    def _repeat(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )


def _render_element(start_tag: str, inner_html: str) -> str:
    return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
