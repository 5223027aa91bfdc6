"""Synthetic labelled pages for bootstrapping the main-content extractor.

Pages contain filler text in common site layouts: semantic tags, ``div`` elements with a class or
id, and plain ``div`` elements. Add labelled pages from your own crawl to improve accuracy on it.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.expressions import ALL_STOP_WORDS

# Maps each page section to its semantic tag and common class names.
PAGE_SECTIONS = {
    "article": (
        "article",
        ["post", "entry-content", "article-body", "story", "content"],
    ),
    "main": ("main", ["main", "content", "container", "site-content"]),
    "header": ("header", ["header", "masthead", "site-header", "topbar"]),
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts", "side"]),
    "footer": ("footer", ["footer", "site-footer", "copyright"]),
    "form": ("form", ["newsletter", "search", "login"]),
    "notice": ("div", ["cookie-notice", "consent", "popup", "notice"]),
    "advert": ("div", ["ad", "advert", "promo", "sponsored-content", "share"]),
    "comments": ("section", ["comments", "comment-list", "replies", "discussion"]),
}
WRAPPER_CLASSES = ["", "", "wrap", "page", "row", "layout has-sidebar"]
# Section ids derived from heading text.
SECTION_IDS = """results methods search-strategy dark-side immune-responses market-share
    social-impact related-species informed-consent general-discussion""".split()
# Attributes of inline elements that are not part of the surrounding sentence.
NOISE_ATTRIBUTES = [
    "hidden",
    'style="display: none"',
    'class="ad"',
    'class="sponsored-link"',
]


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of page ``html``, labelled with its main-content ``blocks``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([example(rng) for _ in range(n_pages)])
    )


def example(rng: random.Random) -> dict:
    generator = _PageGenerator(rng)
    return {"html": generator.write(), "blocks": generator.blocks}


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.chance, self.blocks = rng, []
        self.style = rng.choice(["semantic", "named", "bare"])
        # Probability that a section has a site-specific class name, so only structure identifies it.
        self.own_names = rng.choice([0, 0, 0.2, 0.7])

    def write(self) -> str:
        top = self.some(self.header, self.menu, self.notice, self.advert)
        content = self.some(self.article, odds=0.95) + self.some(
            self.comments, odds=0.4
        )
        content = self.some(self.sidebar, self.advert, odds=0.2) + self.wrapped(
            content, "main"
        )
        content = self.wrapped(content + self.some(self.sidebar, odds=0.4))
        bottom = self.some(self.form, self.notice, odds=0.2) + self.some(
            self.footer, odds=0.8
        )
        return f"<html><body>{self.wrapped(self.wrapped(top + content + bottom))}</body></html>"

    def article(self) -> str:
        title = self.some(
            lambda: self.kept(self.chance.choice(["h1"] * 6 + ["h2"]), 12), odds=0.9
        )
        if self.chance.random() < 0.2 and title.startswith("<h1"):
            title = self.part("header", title + self.some(self.links, odds=0.3))
        tag = self.chance.choice(["p"] * 8 + ["div", "span"])
        body = ""
        for _ in range(
            1 if tag == "span" else self.chance.choice([1, 1, 2, 3, 5, 8, 14])
        ):
            body += self.wrapped(self.kept(tag, 300), odds=0.05) + self.some(
                self.inset, odds=0.15
            )
        body += self.some(self.section, self.section, self.section, odds=0.1)
        suffix = self.some(
            self.comments, self.footer, self.menu, odds=0.15 * self.is_well_named()
        )
        return self.part("article", title + self.wrapped(body) + suffix)

    def is_well_named(self) -> bool:
        """Return whether the markup distinguishes in-article boilerplate from main content."""
        return self.style != "bare" and not self.own_names

    def wrapped(self, html: str, section: str | None = None, odds: float = 0.3) -> str:
        if self.chance.random() >= odds:
            return html
        class_name = self.chance.choice(WRAPPER_CLASSES) if "<article" in html else ""
        return (
            self.part(section, html)
            if section
            else f'<div class="{class_name}">{html}</div>'
        )

    def inset(self) -> str:
        def generate_blocks(tag: str) -> str:
            return "".join(self.kept(tag, 15) for _ in range(self.chance.randint(2, 4)))

        builders = [
            lambda: self.kept("h2", 8),
            lambda: self.kept("pre", 40),
            lambda: f"<blockquote>{self.kept('p', 60)}</blockquote>",
            lambda: f"<section>{generate_blocks('p')}</section>",
            lambda: f"<ul>{generate_blocks('li')}</ul>",
            lambda: f"<table><tr>{generate_blocks('td')}</tr></table>",
            lambda: f"<div hidden><p>{self.words(40)}</p></div>",
            self.section,
            self.interrupted,
        ]
        if self.is_well_named():
            builders += self.advert, self.sidebar, self.form
        return self.chance.choice(builders)()

    def section(self) -> str:
        tag, section_id = map(
            self.chance.choice, (["section", "section", "div"], SECTION_IDS)
        )
        heading = self.some(
            lambda: self.kept("h2", 4), odds=0.8 if tag == "section" else 1
        )
        paragraphs = "".join(self.kept("p", 300) for _ in range(self.count(3)))
        return f'<{tag} id="{section_id}">{heading}{paragraphs}</{tag}>'

    def interrupted(self) -> str:
        noise_span = (
            f"<span {self.chance.choice(NOISE_ATTRIBUTES)}>{self.words(12)}</span>"
        )
        return f"<p>{self.kept('span', 100)} {noise_span} {self.kept('span', 100)}</p>"

    def header(self) -> str:
        tag = self.chance.choice(["h1", "div", "p"])
        return self.part(
            "header", f"<{tag}>{self.words(8)}</{tag}>{self.some(self.menu)}"
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def sidebar(self) -> str:
        text = self.some(
            lambda: f"<p>{self.words(30 if self.style == 'bare' else 150)}</p>"
        )
        return self.part(
            "sidebar", f"<h3>{self.words(4)}</h3>{text}{self.some(self.links)}"
        )

    def footer(self) -> str:
        return self.part("footer", self.loose(30) + self.some(self.links, odds=0.3))

    def form(self) -> str:
        return self.part(
            "form", f"{self.loose(20)}<input><button>{self.words(2)}</button>"
        )

    def notice(self) -> str:
        return self.part("notice", self.loose(50))

    def advert(self) -> str:
        return self.part("advert", self.loose(30))

    def comments(self) -> str:
        start_tags = ["div", "li", 'div class="comment"', "article", 'li class="text"']
        start_tag = self.chance.choice(
            start_tags[:2] if self.style == "bare" else start_tags
        )
        author_template = self.chance.choice(
            ["", "<b>{}</b>", "<p>{}</p>", '<a href="/">{}</a>']
        )
        reply = self.chance.choice(["", '<a href="#">reply</a>'])
        items = (
            f"<{start_tag}>{author_template.format(self.words(5))}<p>{self.words(100)}</p>{reply}"
            f"</{start_tag.split()[0]}>"
            for _ in range(self.count(6))
        )
        return self.part(
            "comments", self.some(lambda: f"<h3>{self.words(3)}</h3>") + "".join(items)
        )

    def links(self) -> str:
        links = [f'<a href="/">{self.words(6)}</a>' for _ in range(1 + self.count(5))]
        if self.chance.random() < 0.4:
            return " | ".join(links)
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def part(self, section: str, html: str) -> str:
        tag, classes = PAGE_SECTIONS[section]
        if self.style == "bare":
            return f"<div>{html}</div>"
        if self.style == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{html}</{tag}>"
        attr_value = (
            "box"
            if self.chance.random() < self.own_names
            else self.chance.choice(classes)
        )
        return f'<div {self.chance.choice(["class", "id"])}="{attr_value}">{html}</div>'

    def kept(self, tag: str, max_words: int) -> str:
        """Generate a main-content block, sometimes with a link, and record its text as a label."""
        words = self.words(max_words).split()
        self.blocks.append(" ".join(words))
        if self.chance.random() < 0.2:
            link_index = self.chance.randrange(len(words))
            words[link_index] = f'<a href="/">{words[link_index]}</a>'
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def loose(self, max_words: int) -> str:
        return self.chance.choice(["{}", "<p>{}</p>"]).format(self.words(max_words))

    def some(self, *builders, odds: float = 0.6) -> str:
        return "".join(builder() for builder in builders if self.chance.random() < odds)

    def count(self, max_count: int) -> int:
        """Sample an integer log-uniformly from 1 to ``max_count``."""
        return round(max_count ** self.chance.random())

    def words(self, max_words: int) -> str:
        """Generate filler text, ending in a random CJK character to make duplicate blocks rare."""
        suffix = chr(self.chance.randrange(0x4E00, 0x9FA0))
        return " ".join(
            [*self.chance.choices(ALL_STOP_WORDS, k=self.count(max_words) - 1), suffix]
        )
