"""Generate labelled synthetic training pages by placing prose in random layouts.

Crawled pages can only be labelled automatically if they use semantic markup. Synthetic pages also present the
same components with weak or missing hints, so the model learns to rely on structure and context.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from footfall.llm.html.blocks import CUES, Block, parse_blocks

# Sentinel (a Unicode private-use character) prefixed to each main-content block during generation.
_MARK = "\ue000"

_LANDMARKS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "content": "article",
}


def compose_page(prose: Sequence[str], rng: Random) -> tuple[list[Block], list[bool]]:
    """Generate a page from word spans in ``prose`` and return its blocks and their main-content labels."""
    blocks = parse_blocks(_Layout(prose, rng).page())
    labels = [block.text.startswith(_MARK) for block in blocks]
    return [
        block._replace(text=block.text.removeprefix(_MARK)) for block in blocks
    ], labels


class _Layout:
    def __init__(self, prose: Sequence[str], rng: Random) -> None:
        self.prose, self.random = prose, rng
        self.landmark_rate = rng.choice([0, 0, 0.7, 1])
        self.cue_rate = rng.choice([0, 0.5, 0.9, 1])
        self.paragraph_form = rng.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "<div><p>{}</p></div>", "{}<br>"]
        )

    def page(self) -> str:
        article = self.article()
        comments = self.some(0.4, self.comments)
        after_article = self.some(0.25, self.related, self.advert, self.form) + comments
        if self.chance(0.3):
            main_column = self.part("content", self.box(article) + after_article)
        else:
            main_column = self.part("content", article) + after_article
        columns = [
            self.some(0.2, self.sidebar),
            main_column,
            self.some(0.4, self.sidebar),
        ]
        if self.chance(0.1):
            middle = (
                "<table><tr>"
                + "".join(f"<td>{cell}</td>" for cell in columns)
                + "</tr></table>"
            )
        elif self.chance(0.4 * self.landmark_rate):
            middle = f"<main>{''.join(columns)}</main>"
        elif self.chance(0.3 * self.cue_rate):
            middle = f'<div id="content" class="{self.random.choice(["", "with-sidebar"])}">{"".join(columns)}</div>'
        else:
            middle = self.maybe_box("".join(map(self.maybe_box, columns)))
        top = (
            self.some(0.2, self.notice)
            + self.some(0.7, self.header, self.menu)
            + self.some(0.3, self.advert)
        )
        bottom = (
            self.some(0.15, self.advert, self.form)
            + self.some(0.85, self.footer)
            + self.some(0.2, self.notice)
        )
        return self.wrapper(top + middle + bottom)

    def wrapper(self, inner_html: str) -> str:
        """Optionally wrap the page, mimicking sites that use a page-wide form or a class named after a component."""
        if self.chance(0.04):
            return f"<form>{inner_html}</form>"
        if self.chance(0.15 * self.cue_rate):
            return f'<div class="has-{self.cue(self.random.choice(list(CUES)))}">{inner_html}</div>'
        return self.maybe_box(inner_html)

    def article(self) -> str:
        title = self.some(
            0.85,
            lambda: f"<h1>{'<a>' * self.chance(0.1)}{_MARK}{self.words(1, 12)}</h1>",
        )
        byline = self.some(
            0.3 * self.cue_rate, lambda: f'<div class="byline">{self.words(2, 6)}</div>'
        )
        header = (
            f"<header>{title}{byline}</header>"
            if self.chance(0.2 * self.landmark_rate)
            else title + byline
        )
        body = [self.paragraph()]
        for _ in range(self.random.choice([0, 1, 2, 3, 5, 8, 12, 20])):
            body.append(
                self.random.choices(
                    [self.paragraph, self.inset, self.intrusion], [16, 3, 1]
                )[0]()
            )
        text = (
            self.part("content", "".join(body), landmark=False)
            if self.chance(0.25)
            else "".join(body)
        )
        footer = self.some(
            0.15, lambda: self.part("extras", self.links(2, 5)), self.intrusion
        )
        return header + text + footer

    def paragraph(self) -> str:
        text = self.words(1, 4) if self.chance(0.15) else self.sentences(5, 90)
        if self.chance(0.2):
            text = f"{self.sentences(2, 30)} {self.link(1, 4)} {text}"
        elif self.chance(0.02):
            return f"<p><a>{_MARK}{text}</a></p>"
        return self.paragraph_form.format(_MARK + text)

    def inset(self) -> str:
        """Generate article content other than a plain paragraph, such as a subsection, list or table."""

        def render_items(tag: str, most_words: int) -> str:
            return self.several(
                2, 4, lambda: f"<{tag}>{_MARK}{self.sentences(1, most_words)}</{tag}>"
            )

        builders = [
            lambda: f"<h2>{_MARK}{self.words(1, 9)}</h2>{self.paragraph()}",
            lambda: f"<section><h2>{_MARK}{self.words(1, 9)}</h2>{self.several(1, 3, self.paragraph)}</section>",
            lambda: f"<ul>{render_items('li', 40)}</ul>",
            lambda: f"<table>{self.several(1, 2, lambda: '<tr>' + render_items('td', 12))}</table>",
            lambda: f"<blockquote>{self.random.choice(['', '<p>'])}{_MARK}{self.sentences(3, 50)}</blockquote>",
            lambda: f"<pre>{_MARK}{self.words(3, 40)}</pre>",
            lambda: f"<figure><figcaption>{_MARK}{self.sentences(3, 15)}</figcaption></figure>",
        ]
        return self.random.choice(builders)()

    def intrusion(self) -> str:
        """Generate boilerplate embedded in the article. Without markup hints, it is always links or a form."""
        kind = self.random.choice(
            ["advert", "advert", "sidebar", "notice", "extras", "footer"]
        )
        if self.chance(self.cue_rate):
            return f'<div class="{self.cue(kind)}">{self.blurb()}</div>'
        if self.chance(self.landmark_rate):
            tag = self.random.choice(["aside", "aside", "footer", "nav"])
            return f"<{tag}>{self.blurb()}</{tag}>"
        return self.random.choice(
            [self.related, self.form, lambda: self.box(self.link(3, 14))]
        )()

    def header(self) -> str:
        tag = self.random.choice(["h1", "h2", "div", "p"])
        site_name = self.random.choice([self.link, self.words])(1, 4)
        return self.part(
            "header",
            f"<{tag}>{site_name}</{tag}>"
            + self.some(0.35, self.blurb, self.menu, self.form),
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2, 8))

    def related(self) -> str:
        return self.part(
            "sidebar", self.some(0.6, self.heading) + self.links(2, 5, most_words=10)
        )

    def sidebar(self) -> str:
        def render_teaser() -> str:
            return self.maybe_box(
                self.some(0.7, self.heading) + self.several(1, 2, self.blurb)
            )

        widgets = [render_teaser, render_teaser, self.related, self.advert, self.form]
        return self.part(
            "sidebar", self.several(1, 3, lambda: self.random.choice(widgets)())
        )

    def advert(self) -> str:
        return self.part("advert", self.blurb())

    def notice(self) -> str:
        return self.part("notice", self.blurb() + self.some(0.6, self.button))

    def form(self) -> str:
        label = f"<label>{self.words(1, 6)}</label><input>"
        form = f"<form>{self.some(0.4, self.heading, self.blurb)}{label}{self.button()}</form>"
        return self.part("form", form) if self.chance(0.4) else form

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.landmark_rate else "div"]
        )
        render_author = self.random.choice([self.link, self.words])
        author_template = self.random.choice(
            [
                "<div>{}</div>",
                "<b>{}</b>",
                "<h4>{}</h4>",
                "" if self.cue_rate == 1 else "{}",
            ]
        )
        comment_attr, body_attr = (
            f' class="{self.cue(kind)}"' * self.chance(self.cue_rate)
            for kind in ("comments", "content")
        )
        reply_link = self.some(0.4, lambda: self.link(1, 1))

        def render_comment() -> str:
            text = f"<p{body_attr * bool(comment_attr)}>{self.sentences(3, 70)}</p>"
            return f"<{tag}{comment_attr}>{author_template.format(render_author(1, 4))}{text}{reply_link}</{tag}>"

        thread = self.several(1, 5, render_comment)
        return self.part(
            "comments",
            self.some(0.7, self.heading)
            + (f"<ol>{thread}</ol>" if tag == "li" else thread),
        )

    def footer(self) -> str:
        notice = f"&copy; {self.sentences(2, 25)}"
        notice = f"<p>{notice}</p>" if self.chance(0.6) else notice
        return self.part(
            "footer", self.some(0.3, self.blurb, lambda: self.links(2, 6)) + notice
        )

    def part(self, kind: str, inner_html: str, landmark: bool = True) -> str:
        """Wrap a page component in an element, randomly including or omitting its landmark tag and class cue."""
        tag = (
            _LANDMARKS.get(kind, "div")
            if landmark and self.chance(self.landmark_rate)
            else "div"
        )
        if self.chance(0.15):
            tag = {"article": "main", "div": "section"}.get(tag, tag)
        class_name = self.cue(kind) if self.chance(self.cue_rate) else ""
        return f'<{tag} class="{class_name}">{self.box(inner_html) if self.chance(0.15) else inner_html}</{tag}>'

    def links(self, min_count: int, max_count: int, most_words: int = 2) -> str:
        if self.chance(0.3):
            separator = self.random.choice([" ", " | ", " &gt; "])
            return self.box(
                self.several(
                    min_count, max_count, lambda: self.link(1, most_words) + separator
                )
            )
        return f"<ul>{self.several(min_count, max_count, lambda: '<li>' + self.link(1, most_words))}</ul>"

    def blurb(self) -> str:
        text = self.sentences(3, 45) + " " + self.some(0.3, lambda: self.link(1, 3))
        return self.random.choice(
            ["{} ", "<p>{}</p>", "<p>{}</p>", "<p><a>{}</a></p>"]
        ).format(text)

    def heading(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def button(self) -> str:
        return f"<button>{self.words(1, 2)}</button>"

    def link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self.words(min_words, max_words)}</a>"

    def sentences(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + "." * self.chance(0.85)

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        start = self.random.randrange(max(1, len(self.prose) - count))
        return escape(" ".join(self.prose[start : start + count]))

    def cue(self, kind: str) -> str:
        return self.random.choice(CUES[kind].split())

    def box(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>"

    def maybe_box(self, inner_html: str) -> str:
        return self.box(inner_html) if self.chance(0.4) else inner_html

    def several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
