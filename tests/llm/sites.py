"""Synthetic websites with varied layouts and ground-truth article text for each page."""

import random
from dataclasses import dataclass

from tests.llm.support import SYLLABLES

# How a site labels its sections: semantic tags, descriptive classes, opaque classes, or not at all.
NAMING_STYLES = ("tags", "telling", "opaque", "bare")

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_SEMANTIC_TAGS |= {"story": "article", "column": "main"}


def _random_words(rng, min_words, max_words):
    count = rng.randint(min_words, max_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)
    )


@dataclass(frozen=True)
class Site:
    """Page generator for one host. ``seed`` determines which sections appear and their layout."""

    naming: str
    seed: int

    def _has(self, feature):
        return random.Random(f"{self.seed} {feature}").random() < 0.5

    def _fixed(self, section, min_words, max_words):
        return _random_words(
            random.Random(f"{self.seed} {section}"), min_words, max_words
        )

    def _box(self, role, *children):
        tag, class_attr = "div", f' class="{role}"'
        if self.naming == "tags" and role in _SEMANTIC_TAGS:
            tag, class_attr = _SEMANTIC_TAGS[role], ""
        elif self.naming == "opaque":
            class_attr = (
                f' class="c{random.Random(f"{self.seed} {role}").randrange(10**5)}"'
            )
        elif self.naming == "bare":
            class_attr = ""
        return f"<{tag}{class_attr}>{''.join(children)}</{tag}>"

    def _body(self, rng):
        """Yield (markup, expected text lines) for each block of the article body."""
        for index in range(rng.choice((1, 2, 3, 5, 9))):
            first = _random_words(rng, 10, 40)
            link = _random_words(rng, 1, 3)
            rest = _random_words(rng, 5, 40)
            markup = f'<p>{first}\n <a href="/a">{link}</a> &amp; <b>{rest}</b>.</p>'
            yield markup, [f"{first} {link} & {rest}."]
            block_type, lines = rng.randrange(8), [
                _random_words(rng, 3, 9) for _ in range(3)
            ]
            if block_type == 0:
                yield f"<ul>{''.join(f'<li>{line}</li>' for line in lines)}</ul>", lines
            elif block_type == 1:
                yield f"<h2>{lines[0]}</h2>", lines[:1]
            elif block_type == 2:
                yield f"<blockquote><p>{lines[0]}</p></blockquote>", lines[:1]
            elif block_type == 3:
                yield self._box("listing", f"<pre>{lines[0]}</pre>"), lines[:1]
            elif block_type == 4:
                cells = "".join(f"<td>{line}</td>" for line in lines)
                yield self._box("figures", f"<table><tr>{cells}</tr></table>"), lines
            if index == 0 and self._has("advert"):
                slogan = self._fixed(f"advert {rng.randrange(3)}", 8, 14)
                slogan_with_link = f'{slogan} <a href="/buy">Buy</a>'
                yield self._box(
                    "advert",
                    slogan_with_link if self._has("links") else f"<p>{slogan}</p>",
                ), []
        for _ in range(rng.randrange(4) * self._has("chapters")):
            heading = _random_words(rng, 2, 6)
            text = _random_words(rng, 20, 80)
            yield f"<section><h2>{heading}</h2><p>{text}</p></section>", [heading, text]

    def _comments(self, rng):
        def render_comment():
            author = self._box("author", _random_words(rng, 2, 2))
            return self._box("comment", author, f"<p>{_random_words(rng, 5, 90)}</p>")

        comments = [render_comment() for _ in range(rng.choice((0, 1, 2, 4, 8)))]
        return self._box("comments", f"<h3>{len(comments)} comments</h3>", *comments)

    def _sidebar(self, rng):
        def render_teaser():
            link = f'<h4><a href="/b">{_random_words(rng, 3, 7)}</a></h4>'
            blurb = (
                f"<p>{_random_words(rng, 10, 25)}</p>" if self._has("blurbs") else ""
            )
            return self._box("teaser", link, blurb)

        about = f"<p>{self._fixed('about', 30, 50)}</p>"
        return self._box("sidebar", about, *(render_teaser() for _ in range(4)))

    def page(self, page_number):
        """Return the URL, HTML and expected article text of one page."""
        rng = random.Random(f"{self.seed} page {page_number}")
        title = _random_words(rng, 3, 8)
        blocks = list(self._body(rng))
        body = "".join(markup for markup, _ in blocks)
        story = [
            f"<h1>{title}</h1>",
            self._box("body", body) if self._has("wrapper") else body,
        ]
        comments = self._comments(rng)
        if self._has("comments inside"):
            column = self._box("column", self._box("story", *story, comments))
        else:
            column = self._box("column", self._box("story", *story), comments)
        content = [column, self._sidebar(rng)][
            :: 1 if self._has("sidebar last") else -1
        ]
        if self._has("table") and self._has("old"):
            content = [
                "<table><tr>",
                *(f"<td>{section}</td>" for section in content),
                "</tr></table>",
            ]
        links = (
            f'<li><a href="/{n}">{self._fixed(n, 1, 2)}</a></li>' for n in range(6)
        )
        html = [
            f"<html><head><title>{title}</title><script>let p = '<p>';</script></head><body>",
            self._box(
                "notice", f"<p>{self._fixed('notice', 25, 40)}</p><button>OK</button>"
            ),
            self._box("header", f"<h2>{self._fixed('name', 1, 2)}</h2>"),
            self._box("menu", "<ul>", *links, "</ul>"),
            *content,
            f"<form><p>{self._fixed('form', 8, 20)}</p><input name=mail></form>",
            self._box(
                "footer", f"<p>{self._fixed('footer', 20, 30)} {page_number}</p>"
            ),
            "</body></html>",
        ]
        article = "\n".join([title, *(line for _, lines in blocks for line in lines)])
        return (
            f"https://{self.naming}{self.seed}.example/{page_number}",
            "".join(html),
            article,
        )
